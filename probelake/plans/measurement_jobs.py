"""Jobs over the stored measurement table: volumes, provenance, de-duplication and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.operators import history, summaries
from probelake.operators import measurement_stats as ms
from probelake.operators.dedup import duplicate_id_summary
from probelake.operators.quantiles import approx_quantiles, median_and_mad
from probelake.operators.sessions import report_sessions as report_sessions_op
from probelake.plans.common import Warehouse
from probelake.session import run_dir, work_dir

PERIOD_START = "2024-01-01"
PERIOD_END = "2024-02-29"
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def daily_counts_by_country_test(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct measurements and rows per bucket date, country and test."""
    return ms.daily_counts_by_country_test(Warehouse(spark, folder).measurements)


def hourly_measurement_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct measurements per UTC start hour and test."""
    return ms.hourly_measurement_volume(Warehouse(spark, folder).measurements)


def measurements_per_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct measurements, start-time span and bucket days of each report."""
    return ms.measurements_per_report(Warehouse(spark, folder).measurements)


def first_last_seen_networks(spark: SparkSession, folder: str) -> DataFrame:
    """First and last start time, active days, reports and measurements per network."""
    return ms.first_last_seen_networks(Warehouse(spark, folder).measurements)


def software_version_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of distinct measurements by probe software name and version."""
    return ms.software_version_adoption(Warehouse(spark, folder).measurements)


def options_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Uses and distinct measurements of each probe option string, per test."""
    return ms.options_usage(Warehouse(spark, folder).measurements)


def upload_lag_by_test(spark: SparkSession, folder: str) -> DataFrame:
    """Days from start time to bucket date per test, each measurement once."""
    return ms.upload_lag_by_test(Warehouse(spark, folder).measurements)


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days of January and February 2024 without a row for a (country, wanted test) pair seen in that period."""
    wh = Warehouse(spark, folder)
    return ms.coverage_gaps(wh.measurements, wh.wanted, PERIOD_START, PERIOD_END)


def duplicate_measurement_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids stored more than once, with copies, distinct versions, batches and bucket range."""
    return duplicate_id_summary(Warehouse(spark, folder).measurements)


def report_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of each report, split at start-time gaps of more than 30 minutes."""
    return report_sessions_op(Warehouse(spark, folder).measurements, 30)


def runtime_outlier_flags(spark: SparkSession, folder: str, k: float = 5.0) -> DataFrame:
    """Distinct (test, id, runtime) whose runtime exceeds the test's median by more than ``k`` MADs."""
    work_dir(spark)
    m = Warehouse(spark, folder).measurements
    pairs = (
        m.where(F.col("test_name").isNotNull() & F.col("test_runtime").isNotNull())
        .select("test_name", "id", "test_runtime")
        .distinct()
        .checkpoint()
    )
    stats = median_and_mad(pairs, ["test_name"], "test_runtime")
    flagged = pairs.join(stats, "test_name").where(
        (F.col("mad") > 0) & (F.col("test_runtime") > F.col("med") + F.lit(k) * F.col("mad"))
    )
    return flagged.select("test_name", "id", "test_runtime", "med", "mad")


def approx_distinct_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate (1% standard error) of distinct ids per bucket date and test, with exact rows."""
    m = Warehouse(spark, folder).measurements
    return m.groupBy("bucket_date", "test_name").agg(
        F.approx_count_distinct("id", 0.01).cast("double").alias("estimate"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_runtime_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 of test runtime per test (rank error 1e-4), with the exact count."""
    m = Warehouse(spark, folder).measurements
    return approx_quantiles(m, ["test_name"], "test_runtime", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def sample_per_test(spark: SparkSession, folder: str) -> DataFrame:
    """A Bernoulli 1% sample: every row kept independently, so each test is sampled at the same rate."""
    m = Warehouse(spark, folder).measurements
    return m.where(F.rand(SAMPLE_SEED) < F.lit(SAMPLE_FRACTION)).select("id", "test_name", "bucket_date")


def probe_ip_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements carrying a real probe address, per probe software name and version."""
    return ms.probe_ip_exposure(Warehouse(spark, folder).measurements)


def network_country_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Networks seen under more than one country code."""
    return ms.network_country_conflicts(Warehouse(spark, folder).measurements)


def measurement_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every loaded version of each measurement with the batches it was valid for.

    With ``target``, the history kept there takes in the folder's batches.
    """
    base = run_dir(spark, "measurement_history", target)
    versions = history.load_versions(Warehouse(spark, folder).measurements, f"{base}/history")
    return versions.select(
        "id", "version", "valid_from", "valid_to", "bucket_date", "test_name", "test_runtime", F.col("test_keys.success").alias("success")
    )


def distinct_measurements_by_period(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Distinct measurements per country over the last 7 and 28 days, from stored daily summaries.

    With ``target``, the summaries kept there take in the folder's days.
    """
    path = run_dir(spark, "distinct_measurements_by_period", target) + "/daily"
    summaries.store_daily_summaries(Warehouse(spark, folder).measurements, path)
    return summaries.distinct_by_period(spark.read.parquet(path))


def reachability_overview(spark: SparkSession, folder: str) -> DataFrame:
    """How each test fares in the world, per country and per network, with totals over all tests."""
    return summaries.reachability_overview(Warehouse(spark, folder).measurements)
