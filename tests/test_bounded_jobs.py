"""Jobs without exact reference SQL, checked against brute-force versions, stated bounds or held-out data."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import folder
from probelake.operators import models
from probelake.operators.quantiles import exact_median
from probelake.plans import line_jobs, measurement_jobs, model_jobs
from probelake.sources import tables
from probelake.sources.scans import scan_inferred


@pytest.fixture(scope="module")
def sf01():
    return folder("sf0.01")


@pytest.mark.parametrize("warehouse", ["odd", "sf0.01"])
def test_approx_distinct_within_five_percent(spark, warehouse):
    path = folder(warehouse)
    est = measurement_jobs.approx_distinct_measurements(spark, path)
    m = tables.measurements(spark, path)
    exact = m.groupBy("bucket_date", "test_name").agg(F.count_distinct("id").alias("d"), F.count(F.lit(1)).alias("r"))
    joined = est.join(exact, [est.bucket_date.eqNullSafe(exact.bucket_date), est.test_name.eqNullSafe(exact.test_name)])
    rows = joined.collect()
    assert len(rows) == est.count() == exact.count()
    for r in rows:
        assert r["rows"] == r["r"]
        assert abs(r["estimate"] - r["d"]) <= 0.05 * r["d"]


@pytest.mark.parametrize("warehouse", ["odd", "sf0.01"])
def test_approx_quantiles_rank_bounds(spark, warehouse):
    path = folder(warehouse)
    got = {r["test_name"]: r for r in measurement_jobs.approx_runtime_quantiles(spark, path).collect()}
    values = defaultdict(list)
    for r in tables.measurements(spark, path).select("test_name", "test_runtime").collect():
        if r["test_runtime"] is not None:
            values[r["test_name"]].append(r["test_runtime"])
    for name, row in got.items():
        xs = sorted(values.get(name, []))
        assert row["n"] == len(xs)
        if not xs:
            assert row["p50"] is None
            continue
        n = len(xs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo, hi = math.floor((q - 0.01) * n), math.ceil((q + 0.01) * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == row[col]]
            assert ranks and any(lo <= k <= hi for k in ranks), (name, col)


def test_sample_rate_and_membership(spark):
    path = folder("sf0.1")
    sample = measurement_jobs.sample_per_test(spark, path)
    m = tables.measurements(spark, path)
    per_test = {r["test_name"]: r["count"] for r in m.groupBy("test_name").count().collect()}
    sampled = {r["test_name"]: r["count"] for r in sample.groupBy("test_name").count().collect()}
    for name, n in per_test.items():
        if n >= 10_000:
            assert abs(sampled.get(name, 0) - n / 100) <= 0.25 * n / 100
    assert sample.join(m.select("id", "test_name", "bucket_date"), ["id", "test_name", "bucket_date"], "left_anti").count() == 0


def test_exact_median_matches_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [("a", float(x)) for x in rng.integers(0, 50, 4001)] + [("b", float(x)) for x in rng.normal(size=1000)]
    rows += [("c", 1.0), ("c", 2.0), ("d", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r["med"] for r in exact_median(df, ["g"], "x").collect()}
    for g in ("a", "b", "c"):
        xs = [x for k, x in rows if k == g and x is not None]
        assert got[g] == pytest.approx(float(np.median(xs)))
    assert "d" not in got


def test_components_match_union_find(spark):
    path = folder("odd")
    got = {r["object_key"]: (r["component"], r["component_size"]) for r in line_jobs.object_share_components(spark, path).collect()}
    lines = tables.measurement_lines(spark, path)
    from probelake.functions.json_lines import id_text, is_blank

    pairs = (
        lines.where(~is_blank("line")).select("object_key", F.explode(id_text("line")).alias("id")).where(F.col("id").isNotNull()).collect()
    )
    parent = {r["object_key"]: r["object_key"] for r in lines.select("object_key").distinct().collect()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for r in pairs:
        if r["id"] in first:
            a, b = find(first[r["id"]]), find(r["object_key"])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[r["id"]] = r["object_key"]
    groups = defaultdict(list)
    for k in parent:
        groups[find(k)].append(k)
    want = {k: (min(ks), len(ks)) for ks in groups.values() for k in ks}
    assert got == want


def test_failure_model_beats_majority_on_held_out(spark, sf01):
    scored = model_jobs.tor_failure_model(spark, sf01)
    test = scored.where(F.col("split") == "test").select("label", "prediction", "failure_probability").collect()
    assert len(test) > 50
    acc = sum(r["label"] == r["prediction"] for r in test) / len(test)
    majority = max(sum(r["label"] for r in test), sum(1 - r["label"] for r in test)) / len(test)
    assert acc >= majority - 0.02
    assert all(0.0 <= r["failure_probability"] <= 1.0 for r in test)


def test_failure_model_learns_from_runs_that_fail_for_a_reason(spark, sf01):
    scored = model_jobs.tor_run_failure_model(spark, sf01).where(F.col("split") == "test")
    test = scored.select("label", "prediction").collect()
    failed = sum(r["label"] for r in test) / len(test)
    accuracy = sum(r["label"] == r["prediction"] for r in test) / len(test)
    assert accuracy > max(failed, 1 - failed) + 0.04


def test_failure_model_trains_until_it_settles(spark, sf01):
    examples = models.run_examples(tables.read_table(spark, sf01, "tor_runs"))
    model = models.train_failure_model(examples, reg_grid=[0.1], first_rounds=2).stages[-1]
    assert 2 < model.summary.totalIterations < model.getMaxIter()


def test_clusters_are_a_lloyd_fixed_point(spark, sf01):
    out = model_jobs.network_behavior_clusters(spark, sf01)
    feats = ["success_rate", "log_runtime"] + [c for c in out.columns if c.startswith("error_share_")]
    rows = out.collect()
    x = np.array([[r[c] for c in feats] for r in rows])
    x = (x - x.mean(axis=0)) / np.where(x.std(axis=0, ddof=1) > 0, x.std(axis=0, ddof=1), 1.0)
    labels = np.array([r["cluster"] for r in rows])
    centres = {k: x[labels == k].mean(axis=0) for k in set(labels)}
    for i, k in enumerate(labels):
        d = {c: float(np.sum((x[i] - v) ** 2)) for c, v in centres.items()}
        assert d[k] <= min(d.values()) + 1e-6
    assert len({r["probe_asn"] for r in rows}) == len(rows)


def test_inferred_scan_counts_match_declared_parse(spark, sf01):
    out = {r["keyword"]: r for r in line_jobs.inferred_test_scans(spark, sf01).collect()}
    from probelake.functions.keys import day_glob
    from probelake.sources.scans import content_by_glob, parse_measurements

    listing, lines = tables.archive_objects(spark, sf01), tables.measurement_lines(spark, sf01)
    for kw, row in out.items():
        declared = parse_measurements(content_by_glob(listing, lines, day_glob(line_jobs.GLOB_DAY, kw)))
        assert row["row_count"] == declared.count()
        if row["row_count"]:
            assert "id:string" in row["inferred_schema"]


def test_inferred_scan_takes_repeated_members_and_names_that_differ_in_case(spark, tmp_path):
    # Made-up lines.
    lines = ['{"id":"a","ID":1,"t":{"x":1,"x":2}}', '{"id":\r"b","id":"c"}', " "]
    got = scan_inferred(spark.createDataFrame([(x,) for x in lines], "line string"), str(tmp_path / "staged"))
    assert got.schema.simpleString() == "struct<ID:bigint,id:string,t:struct<x:bigint>>"
    assert sorted(tuple(r) for r in got.collect() if r[0]) == [(1, "a", (2,))]
    assert sorted(r[1] for r in got.collect()) == ["a", "c"]
