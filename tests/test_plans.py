"""Physical plans: filters reach the scans, lines are reduced before any join, top-k stays top-k."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from conftest import folder
from probelake.plans import counting, report_jobs, tor_jobs


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_count_job_pushes_key_prefix_into_both_scans(spark):
    plan = _plan(counting.count_wanted_measurements(spark, folder("sf0.01")))
    pushed = re.findall(r"PushedFilters: \[(.*)\]", plan)
    assert any("StringStartsWith(object_key,autoclaved/jsonl/2024-)" in p for p in pushed)
    assert any("StringStartsWith(key,autoclaved/jsonl/2024-)" in p for p in pushed)


def test_count_job_joins_only_per_object_counts(spark):
    plan = _plan(counting.count_wanted_measurements(spark, folder("sf0.01")))
    tree = plan.split("\n\n")[0]
    join_line = next(i for i, line in enumerate(tree.splitlines()) if "Join" in line)
    below = "\n".join(tree.splitlines()[join_line + 1 :])
    # The lines side of the join is an aggregation; no line-level semi-join was pushed below it.
    assert re.match(r"\s*:- HashAggregate", below.splitlines()[0])
    assert "LeftSemi" not in tree


def test_measurement_filters_and_nested_pruning(spark):
    plan = _plan(tor_jobs.tor_error_breakdown(spark, folder("sf0.01")))
    assert "In(test_name, [bridge_reachability,tor,vanilla_tor])" in plan
    schema = re.search(r"ReadSchema: (struct<.*>)", plan).group(1)
    assert "tor_log" not in schema and "test_keys:struct<error:string,success:boolean>" in schema


def test_head_report_is_a_top_k(spark):
    plan = _plan(report_jobs.head_report(spark, folder("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_latest_version_is_combined_before_the_shuffle(spark):
    plan = _plan(tor_jobs.country_platform_success_rate(spark, folder("sf0.01")))
    # A partial maximum keyed by id runs before the exchange that hash-partitions by id.
    assert re.search(r"Keys \[1\]: \[id#\d+\]\nFunctions \[1\]: \[partial_max\(struct", plan)
    assert re.search(r"Arguments: hashpartitioning\(id#\d+", plan)
