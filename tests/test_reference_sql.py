"""Every job with reference SQL returns exactly the rows the SQL states, on three warehouses."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import folder
from probelake.plans import archive_jobs, counting, line_jobs, manifest_jobs, measurement_jobs, report_jobs, tor_jobs
from probelake.plans.oracle import flat_reference_sql, reference_sql
from probelake.streaming import jobs as stream_jobs

MODULES = (archive_jobs, counting, line_jobs, manifest_jobs, measurement_jobs, report_jobs, tor_jobs, stream_jobs)


def job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn) and fn.__module__ == m.__name__:
            return fn
    raise LookupError(name)


ORDERED = {
    "sort_report",
    "daily_test_counts_report",
    "head_report",
    "top_asns_by_failure_rate",
    "top_objects_by_lines",
    "vanilla_tor_outcome_report",
    "vanilla_tor_runtime_report",
}


@pytest.mark.parametrize("warehouse", ["odd", "sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, duck_cache, name, warehouse):
    path = folder(warehouse)
    df = job(name)(spark, path)
    assert_same_rows(df, duck_cache(path), reference_sql()[name], ordered=name in ORDERED)


def _flat_columns(df, names):
    cols = []
    for name in names:
        if name in df.columns:
            cols.append(F.col(name))
            continue
        for parent in df.columns:
            if name.startswith(parent + "_"):
                cols.append(F.col(f"{parent}.{name[len(parent) + 1:]}").alias(name))
                break
        else:
            raise KeyError(name)
    return df.select(*cols)


@pytest.mark.parametrize("warehouse", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(flat_reference_sql()))
def test_nested_job_matches_flat_reference_sql(spark, duck_cache, name, warehouse):
    path = folder(warehouse)
    con = duck_cache(path)
    sql = flat_reference_sql()[name]
    df = _flat_columns(job(name)(spark, path), con.sql(sql).columns)
    assert_same_rows(df, con, sql)
