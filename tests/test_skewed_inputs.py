"""Operators built to split hot keys give exact results on skewed, made-up inputs."""

from __future__ import annotations

import datetime as dt

from probelake.operators.components import connected_components
from probelake.operators.dedup import latest_per_id
from probelake.operators.reports import with_position
from probelake.operators.sessions import report_sessions


def _brute_sessions(rows, gap=dt.timedelta(minutes=30)):
    want = {}
    for rep in sorted({r[0] for r in rows}):
        ts = sorted(r[2] for r in rows if r[0] == rep)
        no, start, prev, cnt = 0, None, None, 0
        for x in ts:
            if prev is None or x - prev > gap:
                if prev is not None:
                    want[(rep, no)] = (start, prev, cnt)
                no, start, cnt = no + 1, x, 0
            cnt, prev = cnt + 1, x
        want[(rep, no)] = (start, prev, cnt)
    return want


def test_sessions_of_a_report_spanning_many_partitions(spark):
    base = dt.datetime(2024, 1, 1)
    rows, t = [], base
    for i in range(3000):
        t += dt.timedelta(minutes=30 if i % 5 == 0 else (20 if i % 3 else 45))
        rows.append(("hot", f"id{i}", t))
    rows += [("hot", "id5", base - dt.timedelta(days=1))]  # a repeated id keeps its earliest start
    rows += [("small", "a", base), ("small", "b", base + dt.timedelta(minutes=30)), ("small", "c", base + dt.timedelta(minutes=61))]
    df = spark.createDataFrame(rows, "report_id string, id string, measurement_start_time timestamp")
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in report_sessions(df, partitions=9).collect()}
    firsts = {}
    for rep, i, ts in rows:
        firsts[(rep, i)] = min(ts, firsts.get((rep, i), ts))
    assert got == _brute_sessions([(rep, i, ts) for (rep, i), ts in firsts.items()])


def test_latest_version_of_a_hot_id(spark):
    rows = [("hot", b, dt.date(2024, 1, 1 + b % 20), f"v{b}") for b in range(5000)] + [("cold", 1, dt.date(2024, 1, 1), "only")]
    df = spark.createDataFrame(rows, "id string, batch_id bigint, bucket_date date, payload string").repartition(8)
    got = {r["id"]: (r["batch_id"], r["payload"]) for r in latest_per_id(df).collect()}
    assert got == {"hot": (4999, "v4999"), "cold": (1, "only")}


def test_components_on_a_long_chain(spark):
    # Object i shares an id with object i + 1, so one component spans the whole chain.
    n = 200
    nodes = spark.createDataFrame([(f"o{i:04d}",) for i in range(n)] + [("lonely",)], "node string")
    edges = spark.createDataFrame(
        [(f"o{i:04d}", f"x{i}") for i in range(n - 1)] + [(f"o{i + 1:04d}", f"x{i}") for i in range(n - 1)], "node string, link string"
    )
    got = {r["node"]: (r["component"], r["component_size"]) for r in connected_components(nodes, edges).collect()}
    assert got["lonely"] == ("lonely", 1)
    assert {v for k, v in got.items() if k != "lonely"} == {("o0000", n)}


def test_positions_follow_global_order(spark):
    rows = [(None, "b"), (dt.date(2024, 1, 2), None), (dt.date(2024, 1, 1), "tor"), (dt.date(2024, 1, 1), "Tor"), (None, None)]
    rows = rows * 3 + [(dt.date(2024, 1, d % 28 + 1), f"t{d}") for d in range(500)]
    df = spark.createDataFrame(rows, "bucket_date date, test_name string").repartition(6)
    out = with_position(df, ["bucket_date", "test_name"]).collect()
    assert [r["position"] for r in out] == list(range(1, len(rows) + 1))
    keys = [(r["bucket_date"] is not None, r["bucket_date"], r["test_name"] is not None, r["test_name"] or "") for r in out]
    assert keys == sorted(keys)
    assert out[0]["bucket_date"] is None and out[0]["test_name"] is None
