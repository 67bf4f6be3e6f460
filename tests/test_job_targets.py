"""Jobs that write continue in the folder they are given, or replace what they wrote there."""

from __future__ import annotations

import os
import shutil

import pytest

from conftest import folder
from probelake.__main__ import main
from probelake.plans import manifest_jobs, report_jobs
from probelake.streaming import jobs as stream_jobs

STREAMS = {
    "stream_ingest_lines": "measurement_lines",
    "stream_dedup_ids": "measurement_lines",
    "stream_daily_counts": "measurements",
    "stream_outcome_counts": "measurements",
    "stream_key_manifests": "archive_objects",
}


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture
def growing(spark, tmp_path):
    """A warehouse whose tables first hold half of their files; the returned function adds the rest."""
    whole, half = tmp_path / "whole", tmp_path / "half"
    shutil.copytree(folder("odd"), half, copy_function=shutil.copyfile)
    os.chmod(half, 0o755)
    rest = []
    for name in set(STREAMS.values()):
        table = half / f"{name}.parquet"
        spark.read.parquet(str(table)).repartition(4).write.parquet(str(whole / table.name))
        table.unlink()
        table.mkdir()
        for i, part in enumerate(sorted((whole / table.name).glob("part-*"))):
            if i % 2:
                rest.append((part, table / part.name))
            else:
                shutil.copyfile(part, table / part.name)
    return str(half), lambda: [shutil.copyfile(*x) for x in rest]


def test_streams_and_refresh_go_on_where_they_stopped(spark, growing, tmp_path):
    half, add_rest = growing
    first = {name: getattr(stream_jobs, name)(spark, half, target=str(tmp_path / name)).count() for name in STREAMS}
    new_keys = rows(manifest_jobs.incremental_manifest_refresh(spark, half, target=str(tmp_path / "refresh")))
    add_rest()
    for name in STREAMS:
        job = getattr(stream_jobs, name)
        got = rows(job(spark, half, target=str(tmp_path / name)))
        assert len(got) >= first[name] > 0
        if name == "stream_dedup_ids":
            assert len(got) == len(set(got))
        assert got == rows(job(spark, half))
    later_keys = rows(manifest_jobs.incremental_manifest_refresh(spark, half, target=str(tmp_path / "refresh")))
    assert new_keys and later_keys and not set(new_keys) & set(later_keys)
    assert sorted(new_keys + later_keys) == rows(manifest_jobs.incremental_manifest_refresh(spark, half))


def test_reports_take_a_day_and_countries_from_the_command_line(spark, tmp_path):
    out, target = str(tmp_path / "out"), str(tmp_path / "target")
    options = ["--day", "2024-01-20", "--countries", "RU,DE", "--target", target, "--output", out]
    for _ in range(2):
        assert main(["vanilla_tor_outcome_report", folder("sf0.01"), *options]) == 0
    written = spark.read.parquet(out)
    assert {r["country"] for r in written.collect()} <= {"RU", "DE"}
    assert rows(written) == rows(report_jobs.vanilla_tor_outcome_report(spark, folder("sf0.01"), "2024-01-20", ["RU", "DE"]))
    assert sum(len(open(os.path.join(target, "report", x)).readlines()) for x in os.listdir(f"{target}/report") if x.startswith("part")) == written.count()


def test_an_option_that_a_job_lacks_is_refused(spark):
    with pytest.raises(SystemExit):
        main(["count_measurements", folder("odd"), "--day", "2024-01-20"])
