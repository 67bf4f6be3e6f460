"""The Vanilla Tor reports and the basic measurement counts, filters and sorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelake.functions.keys import stamped_day_glob
from probelake.operators import aggregates
from probelake.operators.filters import filter_countries as filter_countries_op
from probelake.operators.filters import filter_tests as filter_tests_op
from probelake.operators.filters import vanilla_tor_rows
from probelake.operators.flatten import flatten_vanilla_tor as flatten_op
from probelake.operators.flatten import outcome_columns
from probelake.operators.reports import head_report as head_report_op
from probelake.operators.reports import sort_report as sort_report_op
from probelake.operators.reports import with_position
from probelake.plans.common import Warehouse
from probelake.schemas import EXAMPLE_COUNTRIES, VANILLA_TOR_SCHEMA
from probelake.session import run_dir
from probelake.sources.scans import scan_by_glob
from probelake.sources.sinks import read_report_csv, write_report_csv as write_report_csv_op

REPORT_DAY = "2024-01-28"

AVG_RUNTIME_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("avg_test_runtime", T.DoubleType()),
    ]
)


def count_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Stored measurement rows of the wanted tests, as one row (0 when none)."""
    wh = Warehouse(spark, folder)
    return aggregates.count_measurements(filter_tests_op(wh.measurements, wh.wanted))


def daily_test_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored measurement rows per bucket date and test name."""
    return aggregates.daily_test_counts(Warehouse(spark, folder).measurements)


def outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Vanilla Tor attempts per country, platform and outcome."""
    m = vanilla_tor_rows(Warehouse(spark, folder).measurements)
    return aggregates.outcome_counts(outcome_columns(m))


def outcome_avg_runtime(spark: SparkSession, folder: str) -> DataFrame:
    """Mean Vanilla Tor runtime per country, platform and outcome."""
    m = vanilla_tor_rows(Warehouse(spark, folder).measurements)
    return aggregates.outcome_avg_runtime(outcome_columns(m))


def filter_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Base columns of the stored rows of the wanted tests."""
    wh = Warehouse(spark, folder)
    return filter_tests_op(wh.measurements, wh.wanted).select("id", "bucket_date", "probe_cc", "test_name")


def filter_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Vanilla Tor rows of the example countries (DE, RU, US), exact codes."""
    m = vanilla_tor_rows(Warehouse(spark, folder).measurements).select(
        "id",
        F.col("probe_cc").alias("country"),
        F.col("annotations.platform").alias("platform"),
        F.col("test_keys.success").alias("success"),
    )
    return filter_countries_op(m, EXAMPLE_COUNTRIES)


def flatten_vanilla_tor(spark: SparkSession, folder: str) -> DataFrame:
    """Stored Vanilla Tor rows as the ten-column flat report row."""
    return flatten_op(vanilla_tor_rows(Warehouse(spark, folder).measurements))


def sort_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily test counts in global key order (NULL first) with their 1-based position."""
    daily = aggregates.daily_test_counts(Warehouse(spark, folder).measurements)
    return with_position(daily, list(aggregates.DAILY_KEYS)).select("position", "bucket_date", "test_name", "count")


def head_report(spark: SparkSession, folder: str) -> DataFrame:
    """First 20 rows of the sorted Vanilla Tor outcome counts."""
    m = vanilla_tor_rows(Warehouse(spark, folder).measurements)
    return head_report_op(aggregates.outcome_counts(outcome_columns(m)), 20, list(aggregates.OUTCOME_KEYS))


def write_report_csv(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the mean-runtime report as headerless CSV and read the folder back."""
    m = vanilla_tor_rows(Warehouse(spark, folder).measurements)
    report = sort_report_op(aggregates.outcome_avg_runtime(outcome_columns(m)), list(aggregates.OUTCOME_KEYS))
    path = run_dir(spark, "write_report_csv", target) + "/report"
    write_report_csv_op(report, path)
    return read_report_csv(spark, path, AVG_RUNTIME_SCHEMA)


def day_flat_vanilla_tor(wh: Warehouse, day: str = REPORT_DAY, countries=None) -> DataFrame:
    """One day's Vanilla Tor files by stamped glob, parsed with the 22-field schema and flattened."""
    rows = scan_by_glob(wh.listing, wh.lines, stamped_day_glob(day, "vanilla_tor"), VANILLA_TOR_SCHEMA)
    return filter_countries_op(flatten_op(rows), countries)


def vanilla_tor_outcome_report(
    spark: SparkSession, folder: str, day: str = REPORT_DAY, countries: Sequence[str] | None = None, target: str | None = None
) -> DataFrame:
    """One day's Vanilla Tor outcome counts, sorted and exported as headerless CSV under the run folder."""
    wh = Warehouse(spark, folder)
    out = run_dir(spark, "vanilla_tor_outcome_report", target)
    report = sort_report_op(aggregates.outcome_counts(day_flat_vanilla_tor(wh, day, countries)), list(aggregates.OUTCOME_KEYS)).checkpoint()
    write_report_csv_op(report, out + "/report")
    return report


def vanilla_tor_runtime_report(
    spark: SparkSession, folder: str, day: str = REPORT_DAY, countries: Sequence[str] | None = None, target: str | None = None
) -> DataFrame:
    """One day's Vanilla Tor mean runtimes, sorted and exported as headerless CSV under the run folder."""
    wh = Warehouse(spark, folder)
    out = run_dir(spark, "vanilla_tor_runtime_report", target)
    report = sort_report_op(aggregates.outcome_avg_runtime(day_flat_vanilla_tor(wh, day, countries)), list(aggregates.OUTCOME_KEYS)).checkpoint()
    write_report_csv_op(report, out + "/report")
    return report
