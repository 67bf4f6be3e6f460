"""Daily summaries answer every period within their error; fragments are found wherever they stand."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import folder
from probelake.operators.fragments import texts_with_fragments
from probelake.operators.summaries import distinct_by_period, store_daily_summaries
from probelake.plans.measurement_jobs import distinct_measurements_by_period

PERIODS = """
WITH days AS (SELECT DISTINCT probe_cc, bucket_date AS last_day FROM measurements)
SELECT d.probe_cc, last_day, days, count(*) AS n, count(DISTINCT id) AS ids
FROM days d, (VALUES (7), (28)) p(days), measurements m
WHERE m.probe_cc IS NOT DISTINCT FROM d.probe_cc AND bucket_date BETWEEN last_day - days + 1 AND last_day
GROUP BY ALL
"""


@pytest.mark.parametrize("warehouse", ["odd", "sf0.1"])
def test_every_period_is_within_five_percent(spark, warehouse):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW measurements AS FROM read_parquet('{folder(warehouse)}/measurements.parquet')")
    want = {tuple(r[:3]): r[3:] for r in con.sql(PERIODS).fetchall()}
    got = {(r.probe_cc, r.last_day, r.days): (r.rows, r.estimate) for r in distinct_measurements_by_period(spark, folder(warehouse)).collect()}
    assert got.keys() == want.keys()
    for key, (rows, ids) in want.items():
        assert got[key][0] == rows and abs(got[key][1] - ids) <= 0.05 * ids


def test_a_new_day_only_adds_its_own_summaries(spark, tmp_path):
    rows = spark.range(60).selectExpr("'DE' AS probe_cc", "date_add('2024-01-01', cast(id % 3 AS int)) AS bucket_date", "cast(id % 20 AS string) AS id")
    path = str(tmp_path / "daily")
    files = lambda: {x: x.stat().st_mtime_ns for x in (tmp_path / "daily").rglob("part-*")}
    store_daily_summaries(rows.where("bucket_date < '2024-01-03'"), path)
    before = files()
    store_daily_summaries(rows.where("bucket_date = '2024-01-03'"), path)
    assert before.items() <= files().items()
    last = distinct_by_period(spark.read.parquet(path), [2, 7]).where("last_day = '2024-01-03'").collect()
    assert {r.days: (r.rows, round(r.estimate)) for r in last} == {2: (40, 20), 7: (60, 20)}


def test_fragments_are_found_anywhere(spark):
    """Made-up keys and fragments: short, long, with wildcards, unknown, at both ends, repeated."""
    texts = ["autoclaved/a_b%c-0123456789abcdef.json", "0123456789abcdef", "xx", "aXb", "é%", "", "0123456789abcdeF-a_b"]
    fragments = ["0123456789abcdef", "x", "xx", "a_b", "%", "", "nowhere", "é", "89abcdeF-a_b", "autoclaved/a_b%c-0", None]
    found = texts_with_fragments(
        spark.createDataFrame([(x,) for x in texts * 2], "t string"), spark.createDataFrame([(x,) for x in fragments], "f string")
    )
    assert sorted(map(tuple, found.collect())) == sorted((f, t) for f in fragments if f for t in texts if f in t)
    assert texts_with_fragments(found.select("text"), found.select("fragment").where(F.lit(False))).count() == 0
