"""Tolerant JSON-lines parsing on hand-written edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from probelake.functions.json_lines import is_blank
from probelake.schemas import BASE_SCHEMA, VANILLA_TOR_SCHEMA
from probelake.sources.scans import parse_measurements

# Deliberately damaged lines, made up for the test.
BASE_LINES = [
    '{"id":"ok","bucket_date":"2020-05-28","probe_cc":"DE","test_name":"tor","x":1}',
    '{"id":"missing","test_name":"tor"}',
    '{"id":"baddate","bucket_date":"nope","probe_cc":"US","test_name":"tor"}',
    '{"id":"trunc","test_name":"tor"',
    "",
    "   ",
    "\t\r",
    "[]",
    '[{"id":"a1","test_name":"tor"},{"id":"a2","test_name":"tor"}]',
    '{"id":7,"probe_cc":{"a":1},"test_name":"tor"}',
    '{"id":"case","test_name":"Tor"}',
    '{"id":"keycase","TEST_NAME":"tor"}',
    "null",
    "{}",
    '{"id":"sep inside","test_name":"tor"}',
]


def _lines(spark, lines):
    return spark.createDataFrame([(f"k{i}", i + 1, s) for i, s in enumerate(lines)], "object_key string, line_no int, line string")


def test_base_parse_edge_cases(spark):
    rows = parse_measurements(_lines(spark, BASE_LINES), BASE_SCHEMA, keep=["line_no"]).collect()
    by_line: dict[int, list] = {}
    for r in rows:
        by_line.setdefault(r["line_no"], []).append(r)
    d = dt.date(2020, 5, 28)
    assert [tuple(r)[1:] for r in by_line[1]] == [("ok", d, "DE", "tor")]
    assert [tuple(r)[1:] for r in by_line[2]] == [("missing", None, None, "tor")]
    assert [tuple(r)[1:] for r in by_line[3]] == [("baddate", None, "US", "tor")]
    assert [tuple(r)[1:] for r in by_line[4]] == [(None, None, None, None)]
    for blank in (5, 6, 7, 8):
        assert blank not in by_line
    assert sorted(r["id"] for r in by_line[9]) == ["a1", "a2"]
    assert [tuple(r)[1:] for r in by_line[10]] == [("7", None, '{"a":1}', "tor")]
    assert by_line[11][0]["test_name"] == "Tor"
    assert by_line[12][0]["test_name"] is None and by_line[12][0]["id"] == "keycase"
    assert [tuple(r)[1:] for r in by_line[13]] == [(None, None, None, None)]
    assert [tuple(r)[1:] for r in by_line[14]] == [(None, None, None, None)]
    assert by_line[15][0]["id"] == "sep inside"
    assert len(rows) == 12


def test_vanilla_tor_types_and_timestamps(spark):
    lines = [
        '{"id":"n","annotations":null,"test_keys":{"success":"true","timeout":300.5,"error":"x"},"test_runtime":3}',
        '{"id":"t1","measurement_start_time":"2020-05-28 04:01:04"}',
        '{"id":"t2","measurement_start_time":"2020-05-28T04:01:04Z"}',
        '{"id":"t3","measurement_start_time":1590638464}',
        '{"id":"t4","measurement_start_time":"20200528T040104Z"}',
        '{"id":"arr","options":["--a",null,5],"input_hashes":null}',
    ]
    df = parse_measurements(_lines(spark, lines), VANILLA_TOR_SCHEMA)
    assert df.schema == VANILLA_TOR_SCHEMA
    rows = {r["id"]: r for r in df.collect()}
    n = rows["n"]
    assert n["annotations"] is None
    assert n["test_keys"]["success"] is None and n["test_keys"]["timeout"] is None and n["test_keys"]["error"] == "x"
    assert n["test_runtime"] == 3.0
    want = dt.datetime(2020, 5, 28, 4, 1, 4)
    assert rows["t1"]["measurement_start_time"] == want
    assert rows["t2"]["measurement_start_time"] == want
    assert rows["t3"]["measurement_start_time"] == want
    assert rows["t4"]["measurement_start_time"] is None
    assert rows["arr"]["options"] == ["--a", None, "5"]


def test_timestamps_ignore_session_zone(spark):
    lines = ['{"id":"t","measurement_start_time":"2020-05-28 04:01:04"}']
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = parse_measurements(_lines(spark, lines), VANILLA_TOR_SCHEMA)
        secs = df.select(F.unix_seconds("measurement_start_time")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert secs == 1590638464


def test_blank_only_json_whitespace(spark):
    df = spark.createDataFrame([("",), (" \t\r\n",), (" ",), ("x",)], "line string")
    assert [r[0] for r in df.select(is_blank("line")).collect()] == [True, True, False, False]


def test_validity_needs_one_complete_value(spark):
    from probelake.functions.json_lines import is_valid_json

    # Made-up lines: trailing text after a value, two values, truncated text, duplicates.
    cases = {
        '{"a":1}': True,
        ' [1, {"b": null}] ': True,
        '"s"': True,
        "null": True,
        '{"id":"x","id":"y"}': True,
        '{"a":1} junk': False,
        "7 8": False,
        '{"a":1}{"b":2}': False,
        '{"a":1': False,
        "NaN": False,
        "{'a':1}": False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r["line"]: r["ok"] for r in df.select("line", is_valid_json("line").alias("ok")).collect()}
    assert got == cases


def test_non_standard_json_is_unparsable(spark):
    # Made-up lines in JSON dialects the archive format does not use.
    lines = ["{'id':'single','test_name':'tor'}", '{"id":"nan","test_runtime":NaN}', '{"id":"std","test_runtime":1.5}']
    rows = parse_measurements(_lines(spark, lines), BASE_SCHEMA, keep=["line_no"]).collect()
    by_line = {r["line_no"]: r for r in rows}
    assert by_line[1]["id"] is None and by_line[2]["id"] is None and by_line[3]["id"] == "std"


# Made-up lines and the rows that they give: an array with other elements, text after a value,
# a stray bracket, a repeated member name.
ODD_LINES = {
    '[{"id":"a","test_name":"tor"},5,null]': [("a", "tor"), (None, None), (None, None)],
    '{"id":"a","test_name":"tor"} junk': [(None, None)],
    '{"id":"a","test_name":"tor"}]': [(None, None)],
    '{"id":"a","id":"b","test_name":"tor"}': [("b", "tor")],
    "[]": [],
    "null": [(None, None)],
    '["{\\"id\\":\\"x\\",\\"test_name\\":\\"tor\\"}", {"id":"a","id":"b"}]': [(None, None), ("b", None)],
    '[ "{\\\\", {"id":"[\\",\\"]"} ]': [(None, None), ('[","]', None)],
    '{"id":"a"},{"id":"b"}]': [(None, None)],
    '{"id":"a"},{"id":"b"}': [(None, None)],
    '{"id":"a"}}': [(None, None)],
    '"{}"': [(None, None)],
}


def test_odd_lines_give_whole_rows(spark):
    from collections import Counter

    from pyspark.sql import types as T

    from probelake.functions.json_lines import id_text, parse_lines
    from probelake.operators.line_stats import line_verdicts

    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "test_name")])
    lines = spark.createDataFrame([(x,) for x in ODD_LINES], "line string")
    got = Counter((r.line, r.id, r.test_name) for r in parse_lines(lines, schema, keep=["line"]).collect())
    assert got == Counter((line, *row) for line, rows in ODD_LINES.items() for row in rows)
    ids = lines.select("line", id_text("line").alias("ids")).collect()
    assert {r.line: r.ids for r in ids} == {line: [x for x, _ in rows] for line, rows in ODD_LINES.items()}
    assert [r.reason for r in line_verdicts(lines).collect()] == [
        *("not_object", "invalid_json", "invalid_json", None, None, "not_object"),
        *("not_object", "not_object", "invalid_json", "invalid_json", "invalid_json", "not_object"),
    ]


def test_only_the_known_timestamp_forms_are_read(spark):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from probelake.functions.json_lines import parse_lines

    forms = ['"2024-01-05 10:10:10"', '"2024-01-05T10:10:10Z"', "1704449410", '"2024"', '"2024-01-05"', '"2024-01-05T10:10:10+02:00"']
    lines = spark.createDataFrame([(i, f'{{"t":{x}}}') for i, x in enumerate(forms)], "n int, line string")
    rows = parse_lines(lines, T.StructType([T.StructField("t", T.TimestampType())]), keep=["n"])
    assert [r.s for r in rows.orderBy("n").select(F.unix_seconds("t").alias("s")).collect()] == [1704449410] * 3 + [None] * 3


def test_plain_line_is_parsed_once(spark):
    """Only lines that start an array reach the branch with more than one parse."""
    from probelake.functions.json_lines import parse_lines

    parsed = parse_lines(_lines(spark, ['{"id":"a"}']), BASE_SCHEMA)
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("CASE WHEN RLIKE") == 1
    assert plan.rpartition(" ELSE transform(")[2].count("from_json") == 1
