"""Jobs on tables of several files and partitions, and values that need care when written."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import folder
from probelake.operators.archive_stats import key_layout_parse
from probelake.operators.dedup import duplicate_id_summary
from probelake.operators.reports import with_position
from probelake.sources.archive import wanted_in_shards
from probelake.sources.sinks import read_report_csv, write_report_csv
from probelake.streaming import jobs


def test_positions_of_a_large_report(spark):
    rows = spark.range(500_000).select((F.col("id") * 7919 % 500_000).alias("k"), F.repeat(F.lit("x"), 40).alias("text"))
    got = with_position(rows, ["k"])
    assert got.where("position = k + 1 and length(text) = 40").count() == 500_000 == got.count()


def test_streams_read_tables_of_several_files(spark, tmp_path):
    source = spark.read.parquet(folder("sf0.001") + "/measurements.parquet")
    source.repartition(5).write.parquet(f"{tmp_path}/measurements.parquet")
    got = {tuple(r) for r in jobs.stream_daily_counts(spark, str(tmp_path)).collect()}
    assert got == {tuple(r) for r in source.groupBy("bucket_date", "test_name").count().collect()}


def test_report_csv_keeps_spaces_and_line_breaks(spark, tmp_path):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("n", T.IntegerType())])
    rows = [(" DE", 1), ("two\nlines ", 2), (None, 3)]
    write_report_csv(spark.createDataFrame(rows, schema), f"{tmp_path}/report")
    assert sorted(map(tuple, read_report_csv(spark, f"{tmp_path}/report", schema).collect()), key=lambda r: r[1]) == rows


def test_nested_prefix_roots(spark):
    """The name of a root isn't part of the text that must name a test."""
    listing = spark.createDataFrame([("store/tor/2024-a-web",), ("store/tor/2024-b-tor",)], "key string")
    shards = spark.createDataFrame([("tor/", "store/"), ("2024", "store/tor/")], "shard string, prefix_root string")
    got = {tuple(r) for r in wanted_in_shards(listing, shards, ["tor"]).collect()}
    assert got == {("tor/", "store/tor/2024-a-web"), ("tor/", "store/tor/2024-b-tor"), ("2024", "store/tor/2024-b-tor")}


def test_versions_differ_by_a_microsecond(spark):
    times = [dt.datetime(2024, 1, 1, 0, 0, 0, us) for us in (1, 2, 2)]
    rows = [("a", t, dt.date(2024, 1, 1), 1) for t in times]
    table = spark.createDataFrame(rows, "id string, t timestamp, bucket_date date, batch_id long")
    got = duplicate_id_summary(table).first()
    assert (got.copies, got.versions) == (3, 2)


def test_keys_must_match_to_their_end(spark):
    key = "autoclaved/jsonl/2024-01-05/20240105T1010{}Z-DE-AS1-tor-r1-0.2.0-probe.json{}"
    listing = spark.createDataFrame([(key.format("10", ""),), (key.format("10", "\n"),), (key.format("60", ""),)], "key string")
    got = {r.key: r for r in key_layout_parse(listing).collect()}
    assert [got[k].file_stamp is None for k in (key.format("10", ""), key.format("60", ""))] == [False, True]
    assert got[key.format("10", "\n")].file_stamp is None
