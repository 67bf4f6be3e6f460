"""Volume, coverage and provenance statistics over stored measurements.

Every function is a lazy aggregation over a measurements DataFrame. Distinct counts use
Spark's distinct aggregation, which de-duplicates (group, id) map-side and then shuffles by
the id as well as the group, so one large group is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.functions.time import utc_date, utc_hour
from probelake.operators.dedup import latest_per_id
from probelake.operators.filters import filter_tests


def daily_counts_by_country_test(m: DataFrame) -> DataFrame:
    """Distinct ids and rows per bucket date, country and test."""
    return m.groupBy("bucket_date", "probe_cc", "test_name").agg(
        F.count_distinct("id").alias("measurements"),
        F.count(F.lit(1)).alias("rows"),
    )


def hourly_measurement_volume(m: DataFrame) -> DataFrame:
    """Distinct ids per UTC hour of start time and test name; NULL start times form the NULL hour."""
    return (
        m.select(utc_hour("measurement_start_time").alias("hour"), "test_name", "id")
        .groupBy("hour", "test_name")
        .agg(F.count_distinct("id").alias("measurements"))
    )


def measurements_per_report(m: DataFrame) -> DataFrame:
    """Rows, distinct ids, first and last start time and distinct bucket dates per report."""
    return m.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("measurements"),
        F.min("measurement_start_time").alias("first_start"),
        F.max("measurement_start_time").alias("last_start"),
        F.count_distinct("bucket_date").alias("buckets"),
    )


def first_last_seen_networks(m: DataFrame) -> DataFrame:
    """First and last start time, active days, reports and measurements per country and network."""
    return m.groupBy("probe_cc", "probe_asn").agg(
        F.min("measurement_start_time").alias("first_seen"),
        F.max("measurement_start_time").alias("last_seen"),
        F.count_distinct("bucket_date").alias("active_days"),
        F.count_distinct("report_id").alias("reports"),
        F.count_distinct("id").alias("measurements"),
    )


def software_version_adoption(m: DataFrame) -> DataFrame:
    """Daily share of distinct measurements per probe software name and version.

    ``day_total`` counts distinct ids of the day over all software, so it is computed by a
    second aggregation and joined on the (small, per-day) result.
    """
    keys = ["bucket_date", "software_name", "software_version"]
    groups = m.groupBy(*keys).agg(F.count_distinct("id").alias("measurements"))
    days = m.groupBy("bucket_date").agg(F.count_distinct("id").alias("day_total"))
    return groups.join(days, groups["bucket_date"].eqNullSafe(days["bucket_date"])).select(
        groups["bucket_date"],
        "software_name",
        "software_version",
        "measurements",
        "day_total",
        F.when(F.col("day_total") > 0, F.col("measurements") / F.col("day_total")).alias("share"),
    )


def options_usage(m: DataFrame) -> DataFrame:
    """Uses and distinct measurements per test and option string; NULL elements are skipped."""
    used = m.select("test_name", "id", F.explode("options").alias("option")).where(F.col("option").isNotNull())
    return used.groupBy("test_name", "option").agg(
        F.count(F.lit(1)).alias("uses"),
        F.count_distinct("id").alias("measurements"),
    )


def upload_lag_by_test(m: DataFrame) -> DataFrame:
    """Days between UTC start date and bucket date, per test, each id once (latest version)."""
    started = m.where(F.col("measurement_start_time").isNotNull())
    latest = latest_per_id(started, ["test_name", "bucket_date", "measurement_start_time"])
    lag = latest.select(
        "test_name", F.datediff("bucket_date", utc_date("measurement_start_time")).alias("lag_days")
    )
    return lag.groupBy("test_name").agg(
        F.count(F.lit(1)).alias("measurements"),
        F.avg("lag_days").alias("avg_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
        F.count_if(F.col("lag_days") >= 2).alias("late_measurements"),
    )


def coverage_gaps(m: DataFrame, test_names: Iterable[str], start: str, end: str) -> DataFrame:
    """Period days on which a (country, wanted test) pair measured in the period has no row.

    Each pair collects its set of present days, bounded by the period length, and the gaps
    are the period's day sequence minus that set; no calendar join is needed.
    """
    in_period = filter_tests(m, test_names).where(
        F.col("probe_cc").isNotNull() & F.col("bucket_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )
    present = in_period.groupBy("probe_cc", "test_name").agg(F.collect_set("bucket_date").alias("_days"))
    period = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("INTERVAL 1 DAY"))
    return present.select(
        "probe_cc", "test_name", F.explode(F.array_except(period, F.col("_days"))).alias("missing_day")
    )


# The address probes write in place of their own (the scrubbed value).
SCRUBBED_PROBE_IP = "127.0.0.1"


def probe_ip_exposure(m: DataFrame) -> DataFrame:
    """Per probe software name and version: measurements that carry a real probe address.

    A stored address other than the scrubbed placeholder (NULL aside) would publish the
    volunteer's IP; the counts are of distinct ids, with the countries they come from.
    """
    exposed = F.col("probe_ip").isNotNull() & (F.col("probe_ip") != F.lit(SCRUBBED_PROBE_IP))
    rows = m.select("software_name", "software_version", "id", "probe_cc", exposed.alias("_exposed"))
    out = rows.groupBy("software_name", "software_version").agg(
        F.count_distinct("id").alias("measurements"),
        F.count_distinct(F.when(F.col("_exposed"), F.col("id"))).alias("exposed"),
        F.count_distinct(F.when(F.col("_exposed"), F.col("probe_cc"))).alias("exposed_countries"),
    )
    return out.withColumn(
        "exposed_share", F.when(F.col("measurements") > 0, F.col("exposed") / F.col("measurements"))
    )


def network_country_conflicts(m: DataFrame) -> DataFrame:
    """Networks measured from more than one country code, with the codes and distinct ids per code.

    A network normally sits in one country; several codes point at probe geolocation errors
    or at lower-case and placeholder codes, and affect every per-country report.
    """
    per_pair = (
        m.where(F.col("probe_asn").isNotNull() & F.col("probe_cc").isNotNull())
        .groupBy("probe_asn", "probe_cc")
        .agg(F.count_distinct("id").alias("measurements"))
    )
    per_asn = per_pair.groupBy("probe_asn").agg(
        F.count(F.lit(1)).alias("countries"),
        F.sum("measurements").alias("measurements"),
        F.array_sort(F.collect_list("probe_cc")).alias("country_codes"),
    )
    return per_asn.where(F.col("countries") > 1).select(
        "probe_asn", "countries", "measurements", F.concat_ws(",", "country_codes").alias("country_codes")
    )
