"""Run one job over a warehouse folder: ``python -m probelake JOB FOLDER [--output PATH] [--format FMT]``.

Jobs that take a prefix, day, tests, countries or target folder have an option for each; a job
run again with the same target replaces what it wrote there or goes on where it stopped.
With ``--output`` the result is written (Parquet by default, or CSV with a header);
without it the first rows are shown. Under ``spark-submit`` the submitted session is used.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from probelake.plans import (
    archive_jobs,
    counting,
    line_jobs,
    manifest_jobs,
    measurement_jobs,
    model_jobs,
    report_jobs,
    tor_jobs,
)
from probelake.session import RECOMMENDED_CONF
from probelake.streaming import jobs as stream_jobs

JOB_MODULES = (counting, archive_jobs, line_jobs, report_jobs, measurement_jobs, tor_jobs, manifest_jobs, model_jobs,
               stream_jobs)


OPTIONS = {
    "prefix": "key prefix of the objects to read",
    "day": "day to report, as YYYY-MM-DD",
    "tests": "test names, separated by commas",
    "countries": "country codes, separated by commas",
    "target": "folder that the job writes to",
}


def names(text: str) -> list[str]:
    return text.split(",")


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job function ``(spark, folder) -> DataFrame`` defined in the job modules, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters.values())
                required = [p.name for p in params if p.default is inspect.Parameter.empty]
                if required == ["spark", "folder"]:
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="probelake", description=__doc__)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder", help="warehouse folder holding the tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--ui", action="store_true", help="start the Spark web UI (off by default)")
    for name, about in OPTIONS.items():
        parser.add_argument(f"--{name}", help=about, type=names if name in ("tests", "countries") else str)
    args = parser.parse_args(argv)
    given = {name: getattr(args, name) for name in OPTIONS if getattr(args, name) is not None}
    if unknown := sorted(given.keys() - inspect.signature(jobs[args.job]).parameters.keys()):
        parser.error(f"{args.job} takes no option {', '.join(unknown)}")
    builder = SparkSession.builder.appName(f"probelake-{args.job}").config("spark.ui.enabled", str(args.ui).lower())
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    result = jobs[args.job](spark, args.folder, **given)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
