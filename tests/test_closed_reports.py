"""Reports close once, at their first long gap, however the arrivals are cut into batches."""

from __future__ import annotations

import datetime as dt

import pytest

from probelake.streaming.replay import replay
from probelake.streaming.reports import ARRIVED, close_reports

START = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
DAY = 24.0


@pytest.mark.parametrize("step", ["month", "day"])
def test_reports_close_at_the_first_gap(spark, tmp_path, step):
    """Made-up arrivals in hours after START: exactly a day apart, a gap, late ones after it, and a row that ends the stream."""
    hours = {"steady": [0, DAY, 2 * DAY], "late": [0, 1, 1 + DAY + 0.001, 3 * DAY], "open": [3 * DAY], None: [20 * DAY]}
    rows = [
        (report, f"m{i // 2}", f"k{i}", i, START + dt.timedelta(hours=at)) for report, times in hours.items() for i, at in enumerate(times)
    ]
    at = lambda name: f"{tmp_path}/{name}"
    run = lambda: close_reports(spark, at("landing"), at("reports"), at("late"), at("checkpoint"))
    replay(spark.createDataFrame(rows, ARRIVED).repartition(3), "arrived_at", str(tmp_path), run, step)
    got = {r.report_id: r for r in spark.read.parquet(at("reports/*")).selectExpr("*", "unix_seconds(last_arrival) AS last").collect()}
    since = lambda r: (r.last - START.timestamp()) / 3600
    assert {x: (since(r), r.measurements, r.objects) for x, r in got.items()} == {
        "steady": (2 * DAY, 2, 3),
        "late": (1, 1, 2),
        "open": (3 * DAY, 1, 1),
    }
    late = spark.read.parquet(at("late/*")).collect()
    assert sorted((r.report_id, r.line_no) for r in late) == [("late", 2), ("late", 3)]
    run()
    assert spark.read.parquet(at("reports/*")).count() == 3
