"""Reports on raw JSON members: made-up lines with known answers."""

from __future__ import annotations

from probelake.operators.raw_members import blocked_sites_report, json_member_catalog

CONTENT = "object_key string, line_no int, line string"


def content(spark, *lines, key="a"):
    return spark.createDataFrame([(key, i + 1, x) for i, x in enumerate(lines)], CONTENT)


def test_members_of_every_depth_and_kind(spark):
    first = content(
        spark,
        '{"test_name":"tor","n":1,"keys":{"runs":[{"ok":true},{"ok":null},3]}}',
        '[{"test_name":7,"n":1.5},4]',
        '{"test_name":"tor"} junk',
        '{"test_name":NaN}',
        "",
        None,
    )
    second = content(spark, '{"test_name":"tor","n":"x"}', '{"test_name":"tor","n":2}', '{"test_name":"tor","n":2}', key="b")
    got = {tuple(x) for x in json_member_catalog(first.unionByName(second)).collect()}
    assert got == {
        ("tor", "test_name", "string", 4, 2),
        ("tor", "n", "number", 3, 2),
        ("tor", "n", "string", 1, 1),
        ("tor", "keys", "object", 1, 1),
        ("tor", "keys.runs", "array", 1, 1),
        ("tor", "keys.runs[]", "object", 1, 1),
        ("tor", "keys.runs[]", "number", 1, 1),
        ("tor", "keys.runs[].ok", "boolean", 1, 1),
        ("tor", "keys.runs[].ok", "null", 1, 1),
        (None, "test_name", "number", 1, 1),
        (None, "n", "number", 1, 1),
    }


def test_members_of_no_lines_and_odd_names(spark):
    assert json_member_catalog(content(spark, "{}")).collect() == []
    assert json_member_catalog(spark.createDataFrame([], CONTENT)).collect() == []
    (row,) = json_member_catalog(content(spark, r'{"\ud800":%s}' % ("9" * 5000))).collect()
    assert row["kind"] == "number"


def test_blocked_sites_read_the_type_of_blocking(spark):
    line = '{"id":"%s","test_name":"web_connectivity","probe_cc":"DE","probe_asn":"AS%s","bucket_date":"%s","input":%s,"test_keys":{"blocking":%s}}'
    lines = content(
        spark,
        line % (1, 5, "2024-01-02", '"https://A.example/x"', '"dns"'),
        line % (1, 5, "2024-01-02", '"https://A.example/x"', '"dns"'),
        line % (2, 6, "nope", '"http://a.example?q"', '"tcp_ip"'),
        line % (3, 7, "2024-01-01", '"http://a.example"', "false"),
        line % (4, 7, "2024-01-01", '"http://a.example"', "null"),
        line % (5, 7, "2024-01-01", '"http://a.example"', "true"),
        line % (6, 7, "2024-01-01", '["http://a.example"]', '"dns"'),
        line % (7, 7, "2024-01-01", '"http://works.example"', "false"),
    )
    (row,) = blocked_sites_report(lines).collect()
    assert (row.site, row.measurements, row.known, row.blocked, row.means, row.networks) == (
        "a.example", 5, 3, 2, ["dns", "tcp_ip"], 2,
    )
    assert str(row.first_day) == str(row.last_day) == "2024-01-02"
