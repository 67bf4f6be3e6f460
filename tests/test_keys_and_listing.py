"""Key filter, prefixes, globs, shards and listing of a file archive."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from probelake.functions.keys import day_glob, glob_to_regex, stamped_day_glob
from probelake.operators.filters import filter_keys, filter_tests
from probelake.sources.archive import list_files, list_objects, list_shards, read_object_files, read_object_lines

ROOT = "autoclaved/jsonl/"
# Made-up object keys for the test.
KEYS = [
    ROOT + "2024-01-05/20240105T000000Z-DE-AS1-tor-AbcdeZ-0.2.0-probe.json",
    ROOT + "2024-01-05/20240105T000000Z-NL-AS1-web_connectivity-AbtorZ-0.2.0-probe.json",
    ROOT + "2024-01-05/20240104T000000Z-RU-AS1-vanilla_tor-AbcdeZ-0.2.0-probe.json",
    ROOT + "2024-01-15/20240115T000000Z-US-AS1-psiphon-AbcdeZ-0.2.0-probe.json",
    ROOT + "2024-01-15/with space-tor.json",
    "autoclaved/index/2024-01-05/tor.json",
    ROOT + "2024-02-01/20240201T000000Z-DE-AS1-Tor-AbcdeZ-0.2.0-probe.json",
]


@pytest.fixture()
def listing(spark):
    return spark.createDataFrame([(k, 10, None) for k in KEYS], "key string, size_bytes bigint, last_modified timestamp")


def _keys(df):
    return sorted(r["key"] for r in df.collect())


def test_key_filter_is_loose_substring_relative_to_root(listing):
    kept = _keys(filter_keys(listing, ["tor"]))
    assert KEYS[0] in kept and KEYS[1] in kept and KEYS[2] in kept and KEYS[4] in kept
    assert KEYS[3] not in kept and KEYS[5] not in kept and KEYS[6] not in kept


def test_empty_name_list_keeps_every_key_under_root(listing):
    assert _keys(filter_keys(listing, [])) == sorted(k for k in KEYS if k.startswith(ROOT))


def test_names_are_literal(spark):
    df = spark.createDataFrame([(ROOT + "a.b",), (ROOT + "axb",)], "key string")
    assert _keys(filter_keys(df, ["a.b"])) == [ROOT + "a.b"]


def test_filter_tests_exact(spark):
    df = spark.createDataFrame([("tor",), ("Tor",), (" tor",), (None,), ("vanilla_tor",)], "test_name string")
    assert sorted(r[0] for r in filter_tests(df, ["tor", "vanilla_tor"]).collect()) == ["tor", "vanilla_tor"]
    assert filter_tests(df, []).count() == 0


def test_prefix_is_a_string_and_no_match_is_empty(listing):
    assert len(_keys(list_objects(listing, ROOT + "2024-01-0"))) == 3
    assert list_objects(listing, ROOT + "1999-").count() == 0


def test_shards_overlap_and_empty_shards(spark, listing):
    shards = spark.createDataFrame(
        [("2024-01-0", ROOT), ("2024-01", ROOT), ("2030-01-0", ROOT)], "shard string, prefix_root string"
    )
    rows = sorted(tuple(r) for r in list_shards(listing, shards).collect())
    assert len([r for r in rows if r[0] == "2024-01"]) == 5
    assert len([r for r in rows if r[0] == "2024-01-0"]) == 3
    assert not [r for r in rows if r[0] == "2030-01-0"]


def test_glob_translation():
    rx = glob_to_regex(stamped_day_glob("2024-01-05", "tor"))
    import re

    assert re.match(rx, KEYS[0])
    assert not re.match(rx, KEYS[2])
    assert not re.match(glob_to_regex(day_glob("2024-01-05", "tor")), KEYS[2].replace("vanilla_tor", "x"))
    assert re.match(glob_to_regex(day_glob("2024-01-05", "vanilla_tor")), KEYS[2])


def test_missing_object_fails_the_job(spark, listing):
    keys = spark.createDataFrame([(KEYS[0],), (ROOT + "nope.json",)], "key string")
    content = spark.createDataFrame([(KEYS[0], 1, "{}")], "object_key string, line_no int, line string")
    with pytest.raises(Exception, match="object not found"):
        read_object_lines(keys, listing, content).collect()


def test_key_listed_twice_yields_lines_twice(spark, listing):
    keys = spark.createDataFrame([(KEYS[0],), (KEYS[0],)], "key string")
    content = spark.createDataFrame([(KEYS[0], 1, "{}"), (KEYS[0], 2, "")], "object_key string, line_no int, line string")
    assert read_object_lines(keys, listing, content).count() == 4


def test_file_archive_listing_and_reading_match_tables(spark, tmp_path):
    root = tmp_path / "store with tor"
    # Made-up object content: JSON lines with CRLF, a U+2028 inside a string, and a blank line.
    objects = {
        KEYS[0]: '{"id":"a"}\r\n{"id":"b c"}\n\n',
        KEYS[3]: '{"id":"d"}',
        ROOT + "2024-01-05/_hidden": "x",
        ROOT + "2024-01-05/zero.json": "",
    }
    for key, text in objects.items():
        p = root / key
        os.makedirs(p.parent, exist_ok=True)
        p.write_bytes(text.encode("utf-8"))
    listing = list_files(spark, str(root), ROOT + "2024-")
    keys = _keys(listing)
    assert keys == sorted([KEYS[0], KEYS[3]])
    assert list_files(spark, str(root), ROOT + "1999-").count() == 0
    # Keys relative to a root containing "tor" still filter on their own text only.
    assert _keys(filter_keys(listing, ["psiphon"])) == [KEYS[3]]
    lines = read_object_files(listing, f"file://{root}", partitions=2)
    got = sorted(tuple(r) for r in lines.collect())
    assert got == sorted([(KEYS[0], 1, '{"id":"a"}'), (KEYS[0], 2, '{"id":"b c"}'), (KEYS[0], 3, ""), (KEYS[3], 1, '{"id":"d"}')])
    missing = spark.createDataFrame([(ROOT + "absent.json",)], "key string")
    with pytest.raises(Exception):
        read_object_files(missing, f"file://{root}").collect()
    assert listing.where(F.col("size_bytes") == 0).count() == 0


@pytest.mark.parametrize("chunk", [1, 2, 3, 7, 1 << 20])
def test_line_splitting_across_chunks(chunk):
    import io

    from probelake.sources.archive import iter_lines

    text = 'a\r\nb\rc\n\n{"x":" "}\r\nlast'.encode("utf-8")
    assert list(iter_lines(io.BytesIO(text), chunk)) == [b"a", b"b", b"c", b"", '{"x":" "}'.encode("utf-8"), b"last"]
    assert list(iter_lines(io.BytesIO(b"x\r\n"), chunk)) == [b"x"]
    assert list(iter_lines(io.BytesIO(b"x\r"), chunk)) == [b"x"]
    assert list(iter_lines(io.BytesIO(b""), chunk)) == []


def test_many_names_give_the_same_filter(spark, listing):
    names = ["tor"] + [f"name{i}" for i in range(100)]
    assert _keys(filter_keys(listing, names)) == _keys(filter_keys(listing, ["tor"]))
