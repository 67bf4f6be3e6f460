"""Sinks rerun as documented, and streaming jobs survive restarts without loss or repeats."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from probelake.plans.line_jobs import compact_lines, upsert_lines
from probelake.schemas import STORED_MEASUREMENT_SCHEMA
from probelake.plans.manifest_jobs import refresh_manifests
from probelake.sources.sinks import read_key_manifests, read_report_csv, write_key_manifests, write_report_csv
from probelake.streaming import streams

ROOT = "autoclaved/jsonl/"


def test_manifests_overwrite_only_written_shards(spark, tmp_path):
    path = str(tmp_path / "manifests")
    first = spark.createDataFrame([("2024-01-0", ROOT + "a"), ("2024-01-1", ROOT + "b")], "shard string, key string")
    write_key_manifests(first, path)
    write_key_manifests(first, path)
    assert sorted(tuple(r) for r in read_key_manifests(spark, path).collect()) == sorted(tuple(r) for r in first.collect())
    second = spark.createDataFrame([("2024-01-0", ROOT + "c with space")], "shard string, key string")
    write_key_manifests(second, path)
    got = sorted(tuple(r) for r in read_key_manifests(spark, path).collect())
    assert got == [("2024-01-0", ROOT + "c with space"), ("2024-01-1", ROOT + "b")]
    write_key_manifests(second, path, mode="append")
    assert read_key_manifests(spark, path).where(F.col("shard") == "2024-01-0").count() == 2
    assert dict(read_key_manifests(spark, path).dtypes)["shard"] == "string"


def test_report_csv_overwrites_and_reads_back(spark, tmp_path):
    path = str(tmp_path / "report")
    schema = "country string, platform string, success boolean, avg_test_runtime double"
    big = spark.createDataFrame([("DE", "linux", True, 1.5), (None, "", None, None)], schema).repartition(2)
    write_report_csv(big, path)
    small = spark.createDataFrame([("RU", None, False, 2.0)], schema).coalesce(1)
    write_report_csv(small, path)
    parts = [p for p in os.listdir(path) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0])) as f:
        assert "country" not in f.read()
    back = read_report_csv(spark, path, small.schema)
    assert [tuple(r) for r in back.collect()] == [("RU", None, False, 2.0)]
    write_report_csv(big, path)
    back = sorted(read_report_csv(spark, path, big.schema).collect(), key=lambda r: r["country"] or "")
    assert [tuple(r) for r in back] == [(None, None, None, None), ("DE", "linux", True, 1.5)]


def test_compacted_table_rerun_replaces_its_partitions(spark, tmp_path):
    path = str(tmp_path / "table")
    # Made-up measurement lines for the test.
    lines = spark.createDataFrame(
        [
            ("k1", 1, '{"id":"a","bucket_date":"2024-01-01","test_name":"tor"}'),
            ("k1", 2, '{"id":"b","bucket_date":"2024-01-02","test_name":"tor"}'),
            ("k2", 1, "not json"),
        ],
        "object_key string, line_no int, line string",
    )
    compact_lines(lines, path)
    compact_lines(lines, path)
    table = spark.read.parquet(path)
    assert table.count() == 3
    assert {"annotations", "test_keys", "bucket_date", "test_name"} <= set(table.columns)
    compact_lines(lines.where(F.col("line_no") == 1).where(F.col("object_key") == "k1"), path)
    assert sorted(r["id"] or "-" for r in spark.read.parquet(path).collect()) == ["-", "a", "b"]


def test_upsert_is_idempotent(spark, tmp_path):
    schema_cols = "object_key string, line_no int, line string"
    # Made-up lines: a revision of a stored id, a new id, and a line without id.
    lines = spark.createDataFrame(
        [
            ("k1", 1, '{"id":"old","bucket_date":"2024-01-03","probe_cc":"DE","test_runtime":9}'),
            ("k1", 2, '[{"id":"new","probe_cc":"US"},{"id":"new","probe_cc":"RU"}]'),
            ("k2", 1, '{"probe_cc":"NL"}'),
        ],
        schema_cols,
    )
    listing = spark.createDataFrame(
        [("k1", 1, dt.datetime(2024, 1, 3)), ("k2", 1, dt.datetime(2024, 1, 4))],
        "key string, size_bytes bigint, last_modified timestamp",
    )
    stored = spark.createDataFrame([], STORED_MEASUREMENT_SCHEMA).unionByName(
        spark.createDataFrame([("old", dt.date(2024, 1, 1), "DE", 5)], "id string, bucket_date date, probe_cc string, batch_id bigint"),
        allowMissingColumns=True,
    ).unionByName(
        spark.createDataFrame([("kept", dt.date(2024, 1, 1), "IT", 7)], "id string, bucket_date date, probe_cc string, batch_id bigint"),
        allowMissingColumns=True,
    )
    first = upsert_lines(lines, listing, stored, str(tmp_path / "t1"), str(tmp_path / "q1"))
    rows = {r["id"]: r for r in first.collect()}
    assert rows["old"]["test_runtime"] == 9.0 and rows["old"]["batch_id"] == 8 and rows["old"]["from_batch"]
    assert rows["new"]["probe_cc"] == "RU"
    assert rows["kept"]["batch_id"] == 7 and not rows["kept"]["from_batch"]
    assert spark.read.parquet(str(tmp_path / "q1")).count() == 1
    first = spark.createDataFrame(first.collect(), first.schema)
    again = upsert_lines(lines, listing, stored, str(tmp_path / "t1"), str(tmp_path / "q2"))
    cols = [c for c in first.columns if c != "from_batch"]
    assert sorted(map(tuple, again.select(cols).collect())) == sorted(map(tuple, first.select(cols).collect()))


def test_upsert_rewrites_only_the_parts_of_its_ids(spark, tmp_path):
    """Two made-up lines touch at most two parts of a table of 500 measurements."""
    stored = spark.range(500).selectExpr("concat('m', id) AS id", "5L AS batch_id", "'DE' AS probe_cc")
    stored = spark.createDataFrame([], STORED_MEASUREMENT_SCHEMA).unionByName(stored, allowMissingColumns=True)
    listing = spark.createDataFrame([("k", dt.datetime(2024, 1, 3))], "key string, last_modified timestamp")
    nothing = spark.createDataFrame([], LINE_SCHEMA)
    table = str(tmp_path / "table")
    assert upsert_lines(nothing, listing, stored, table, str(tmp_path / "q0")).where("not from_batch").count() == 500
    files = lambda: {x: x.stat().st_mtime_ns for x in (tmp_path / "table").rglob("part-*.parquet")}
    before = files()
    upsert_lines(nothing, listing, stored, table, str(tmp_path / "q1"))
    assert files() == before
    lines = spark.createDataFrame([("k", 1, '{"id":"m7","probe_cc":"US"}'), ("k", 2, '{"id":"new"}')], LINE_SCHEMA)
    rows = {r["id"]: r for r in upsert_lines(lines, listing, stored, table, str(tmp_path / "q2")).collect()}
    assert len(rows) == 501 and (rows["m7"]["probe_cc"], rows["m7"]["batch_id"], rows["m8"]["batch_id"]) == ("US", 6, 5)
    assert {x for x, r in rows.items() if r["from_batch"]} == {"m7", "new"}
    kept = {x for x, changed in files().items() if before.get(x) == changed}
    assert len({x.parent for x in before} - {x.parent for x in kept}) <= 2


def test_manifest_refresh_restartable(spark, tmp_path):
    path = str(tmp_path / "manifests")
    existing = spark.createDataFrame([("2024-01-0", ROOT + "2024-01-01/x-tor")], "shard string, key string")
    candidates = spark.createDataFrame(
        [("2024-01-0", ROOT + "2024-01-01/x-tor"), ("2024-01-0", ROOT + "2024-01-02/y-tor"), ("2024-02-1", ROOT + "2024-02-11/z-tor")],
        "shard string, key string",
    )
    new = refresh_manifests(candidates, existing, path)
    assert sorted(r["key"] for r in new.collect()) == [ROOT + "2024-01-02/y-tor", ROOT + "2024-02-11/z-tor"]
    assert refresh_manifests(candidates, existing, path).count() == 0
    assert read_key_manifests(spark, path).count() == 2


def _write_batch(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


LINE_SCHEMA = "object_key string, line_no int, line string"


@pytest.fixture()
def landing(tmp_path):
    path = tmp_path / "landing"
    path.mkdir()
    return str(path)


def _line_stream(spark, folder):
    return streams.parquet_stream(spark, folder + "/*", spark.createDataFrame([], LINE_SCHEMA).schema, max_files=1)


def test_ingest_and_dedup_survive_restart(spark, landing, tmp_path):
    # Made-up lines arriving in two batches, with a repeated id across them.
    _write_batch(spark, landing, "b1", [("k1", 1, '{"id":"a"}'), ("k1", 2, '[{"id":"b"},{"id":"c"}]'), ("k1", 3, "")], LINE_SCHEMA)
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    ids, ck2 = str(tmp_path / "ids"), str(tmp_path / "ck2")
    streams.ingest_lines(_line_stream(spark, landing), table, ck)
    streams.dedup_ids(_line_stream(spark, landing), ids, ck2)
    streams.ingest_lines(_line_stream(spark, landing), table, ck)
    assert spark.read.parquet(table).count() == 3
    _write_batch(spark, landing, "b2", [("k2", 1, '{"id":"a"}'), ("k2", 2, '{"id":"d"}'), ("k2", 3, "bad")], LINE_SCHEMA)
    streams.ingest_lines(_line_stream(spark, landing), table, ck)
    streams.dedup_ids(_line_stream(spark, landing), ids, ck2)
    assert spark.read.parquet(table).count() == 6
    assert sorted(r["id"] for r in spark.read.parquet(ids).collect()) == ["a", "b", "c", "d"]


def test_running_counts_continue_after_restart(spark, landing, tmp_path):
    schema = "bucket_date date, test_name string"
    d = dt.date(2024, 1, 1)
    _write_batch(spark, landing, "b1", [(d, "tor"), (d, "tor"), (None, None)], schema)
    result, ck = str(tmp_path / "counts"), str(tmp_path / "ck")

    def src():
        return streams.parquet_stream(spark, landing + "/*", spark.createDataFrame([], schema).schema, max_files=1)

    streams.running_counts(src(), ["bucket_date", "test_name"], result, ck)
    _write_batch(spark, landing, "b2", [(d, "tor"), (d, "Tor")], schema)
    streams.running_counts(src(), ["bucket_date", "test_name"], result, ck)
    got = sorted((r["test_name"] or "", r["count"]) for r in spark.read.parquet(result).collect())
    assert got == [("", 1), ("Tor", 1), ("tor", 3)]


def test_key_manifest_stream_writes_each_key_once(spark, landing, tmp_path):
    schema = "key string, size_bytes bigint, last_modified timestamp"
    k1 = ROOT + "2024-01-05/20240105T000000Z-DE-AS1-tor-AbcdeZ-0.2.0-probe.json"
    k2 = ROOT + "2024-02-15/20240215T000000Z-DE-AS1-psiphon-AbcdeZ-0.2.0-probe.json"
    k3 = ROOT + "2024-02-15/20240215T000000Z-DE-AS1-ndt-AbcdeZ-0.2.0-probe.json"
    _write_batch(spark, landing, "b1", [(k1, 1, None), (k3, 1, None)], schema)
    out, ck = str(tmp_path / "manifests"), str(tmp_path / "ck")

    def src():
        return streams.parquet_stream(spark, landing + "/*", spark.createDataFrame([], schema).schema, max_files=1)

    streams.key_manifest_stream(src(), ["tor", "psiphon"], out, ck)
    _write_batch(spark, landing, "b2", [(k1, 1, None), (k2, 1, None)], schema)
    streams.key_manifest_stream(src(), ["tor", "psiphon"], out, ck)
    streams.key_manifest_stream(src(), ["tor", "psiphon"], out, ck)
    got = sorted(tuple(r) for r in read_key_manifests(spark, out).collect())
    assert got == [("2024-01-0", k1), ("2024-02-1", k2)]


def test_watermark_drops_rows_later_than_two_days(spark, landing, tmp_path):
    schema = "measurement_start_time timestamp, probe_cc string, test_name string"
    t0 = dt.datetime(2024, 1, 10, 12, 0)

    def src():
        return streams.parquet_stream(spark, landing + "/*", spark.createDataFrame([], schema).schema, max_files=1)

    out, ck = str(tmp_path / "windows"), str(tmp_path / "ck")
    # Made-up arrivals: on time, then the clock jumps five days, then a row three days late
    # (dropped) and one a day late (kept), then a far-future row that closes every window.
    batches = [
        [(t0, "DE", "tor"), (t0 + dt.timedelta(minutes=10), "DE", "tor")],
        [(t0 + dt.timedelta(days=5), "DE", "tor")],
        [(t0 + dt.timedelta(days=2), "DE", "tor"), (t0 + dt.timedelta(days=4), "DE", "tor")],
        [(t0 + dt.timedelta(days=30), "DE", "tor")],
    ]
    for i, rows in enumerate(batches):
        _write_batch(spark, landing, f"b{i}", rows, schema)
        streams.windowed_counts(src(), "measurement_start_time", ["probe_cc", "test_name"], out, ck)
    got = {r["window_start"]: r["count"] for r in spark.read.parquet(out).collect()}
    assert got == {
        dt.datetime(2024, 1, 10, 12): 2,
        dt.datetime(2024, 1, 14, 12): 1,
        dt.datetime(2024, 1, 15, 12): 1,
    }


def test_dedup_within_watermark_keeps_state_bounded(spark, landing, tmp_path):
    t = "2024-01-10 12:00:00"
    later = "2024-01-20 12:00:00"
    # Made-up lines: a copy within the delay is dropped; the same id far later is emitted again
    # because its first sighting has left the bounded state.
    batches = [
        [("k1", 1, '{"id":"a","measurement_start_time":"%s"}' % t), ("k1", 2, '{"id":"b","measurement_start_time":"%s"}' % t)],
        [("k2", 1, '{"id":"a","measurement_start_time":"2024-01-10 13:00:00"}')],
        [("k3", 1, '{"id":"c","measurement_start_time":"%s"}' % later)],
        [("k4", 1, '{"id":"a","measurement_start_time":"2024-01-20 13:00:00"}')],
    ]
    out, ck = str(tmp_path / "ids"), str(tmp_path / "ck")
    for i, rows in enumerate(batches):
        _write_batch(spark, landing, f"b{i}", rows, LINE_SCHEMA)
        streams.dedup_ids(_line_stream(spark, landing), out, ck, event_time="measurement_start_time", delay="2 days")
    got = sorted(r["id"] for r in spark.read.parquet(out).collect())
    assert got == ["a", "a", "b", "c"]
