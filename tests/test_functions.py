"""Column helpers: UTC time arithmetic and key segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from probelake.functions.keys import file_name, folder_date, key_test_segment, relative_key, shard_of
from probelake.functions.time import utc_date, utc_hour, utc_hour_of_day


def test_utc_helpers_ignore_the_session_zone(spark):
    df = spark.createDataFrame([(1704846600,), (-1,)], "s long").select(F.timestamp_seconds("s").alias("t"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = df.select(
            F.unix_seconds(utc_hour("t")).alias("h"), utc_date("t").alias("d"), utc_hour_of_day("t").alias("hod")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # 1704846600 is 2024-01-10 00:30:00 UTC (06:00 in Kolkata); -1 is 1969-12-31 23:59:59 UTC.
    assert rows[0]["h"] == 1704844800 and rows[0]["d"] == dt.date(2024, 1, 10) and rows[0]["hod"] == 0
    assert rows[1]["h"] == -3600 and rows[1]["d"] == dt.date(1969, 12, 31) and rows[1]["hod"] == 23


def test_key_segments(spark):
    keys = [
        "autoclaved/jsonl/2024-01-05/20240105T000000Z-DE-AS1-tor-AbcdeZ-0.2.0-probe.json",
        "autoclaved/jsonl/2024-02-30/x-y.json",
        "autoclaved/jsonl/notadate/a-b-c-d-e",
        "autoclaved/jsonl/top.json",
        "raw/2024-01-05/x.yaml",
    ]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    rows = df.select(
        relative_key("key").alias("rel"),
        folder_date("key").alias("d"),
        key_test_segment(file_name("key")).alias("t"),
        shard_of("key").alias("s"),
    ).collect()
    assert [r["d"] for r in rows] == [dt.date(2024, 1, 5), None, None, None, None]
    assert [r["t"] for r in rows] == ["tor", None, "d", None, None]
    assert [r["s"] for r in rows] == ["2024-01-0", "2024-02-3", "notadate/", "top.json", None]
    assert rows[4]["rel"] is None
