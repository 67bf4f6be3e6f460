"""The watermark job against an exact count of the rows that were on time."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from probelake.streaming.jobs import stream_windowed_counts_watermark

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_late_rows_are_dropped_and_others_counted(spark, tmp_path):
    """Made-up lines: each week brings new measurements and one from three weeks before."""
    arrivals, lines, week_of = [], [], []
    for week in range(5):
        for n, days in enumerate([*range(7), *range(7), -21]):
            at = START + dt.timedelta(weeks=week, days=days, hours=1, minutes=n)
            row = {"id": f"{week}-{n}", "probe_cc": "DE", "test_name": "tor", "measurement_start_time": f"{at:%Y-%m-%d %H:%M:%S}"}
            lines.append((f"k{week}", n, json.dumps(row)))
            arrivals.append((f"k{week}", n, START + dt.timedelta(weeks=week, days=6)))
            week_of.append((week, at))
    spark.createDataFrame(arrivals, "object_key string, line_no int, arrived_at timestamp").write.parquet(f"{tmp_path}/line_arrivals.parquet")
    spark.createDataFrame(lines, "object_key string, line_no int, line string").repartition(4).write.parquet(f"{tmp_path}/measurement_lines.parquet")
    want: Counter = Counter()
    passed = START - dt.timedelta(days=365)
    for week in range(5):
        times = [t for w, t in week_of if w == week]
        ends = {t: t.replace(minute=0) + dt.timedelta(hours=1) for t in times}
        want.update(ends[t] for t in times if ends[t] > passed)
        passed = max(passed, max(times) - dt.timedelta(days=2))
    want = {end: n for end, n in want.items() if end <= passed}
    rows = stream_windowed_counts_watermark(spark, str(tmp_path)).selectExpr("unix_seconds(window_end) AS e", "count").collect()
    assert {r.e: r["count"] for r in rows} == {int(end.timestamp()): n for end, n in want.items()}
    assert len(rows) == sum(1 for _ in want)
