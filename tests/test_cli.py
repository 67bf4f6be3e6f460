"""The command line runs a job and writes its result."""

from __future__ import annotations

from conftest import folder
from probelake.__main__ import available_jobs, main


def test_every_job_module_function_is_offered():
    jobs = available_jobs()
    assert {"count_wanted_measurements", "write_key_manifests", "vanilla_tor_outcome_report", "stream_daily_counts"} <= set(jobs)
    assert "upsert_lines" not in jobs and "count_wanted_in" not in jobs


def test_cli_writes_result(spark, tmp_path):
    out = str(tmp_path / "out")
    assert main(["daily_test_counts", folder("sf0.001"), "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["bucket_date", "test_name", "count"] and written.count() > 0
