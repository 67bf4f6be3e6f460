"""Success and failure analytics of the Tor-family tests (vanilla_tor, tor, bridge_reachability)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelake.functions.time import day_number
from probelake.operators.dedup import latest_per_id
from probelake.operators.filters import filter_tests
from probelake.operators.reports import top_ranked

TOR_FAMILY = ("vanilla_tor", "tor", "bridge_reachability")



def _success() -> Column:
    return F.col("test_keys.success")


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den)


def normalized_error(error: Column) -> Column:
    """Error text with surrounding white space removed and lower-cased; NULL stays NULL."""
    return F.lower(F.regexp_replace(error, r"(?U)^\s+|\s+$", ""))


def latest_vanilla_tor(m: DataFrame, columns: Sequence[str | Column], where: Column | None = None) -> DataFrame:
    """Vanilla Tor rows (optionally filtered), each id once in its latest version."""
    rows = filter_tests(m, ["vanilla_tor"])
    if where is not None:
        rows = rows.where(where)
    return latest_per_id(rows, columns)


def country_platform_success_rate(m: DataFrame) -> DataFrame:
    """Attempts, known outcomes, successes and success rate per country and platform."""
    latest = latest_vanilla_tor(
        m,
        [
            F.col("probe_cc").alias("country"),
            F.col("annotations.platform").alias("platform"),
            _success().alias("success"),
        ],
    )
    return latest.groupBy("country", "platform").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count("success").alias("known"),
        F.count_if(F.col("success")).alias("successes"),
    ).withColumn("success_rate", _ratio(F.col("successes"), F.col("known")))


def tor_error_breakdown(m: DataFrame) -> DataFrame:
    """Failed Tor-family measurements per country, test and normalised error."""
    failed = filter_tests(m, TOR_FAMILY).where(_success() == F.lit(False))
    return (
        failed.select("probe_cc", "test_name", normalized_error(F.col("test_keys.error")).alias("error"))
        .groupBy("probe_cc", "test_name", "error")
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def tor_bootstrap_progress(m: DataFrame) -> DataFrame:
    """Failed Vanilla Tor bootstraps per country and last bootstrap phase, with mean progress and runtime."""
    failed = filter_tests(m, ["vanilla_tor"]).where(_success() == F.lit(False))
    return (
        failed.select(
            "probe_cc",
            F.col("test_keys.tor_progress_tag").alias("tag"),
            F.col("test_keys.tor_progress").alias("progress"),
            "test_runtime",
        )
        .groupBy("probe_cc", "tag")
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.avg("progress").alias("avg_progress"),
            F.avg("test_runtime").alias("avg_runtime"),
        )
    )


def timeout_rate_by_transport(m: DataFrame) -> DataFrame:
    """Attempts, failures, unknown outcomes, failure rate and timeouts per test and transport."""
    rows = filter_tests(m, TOR_FAMILY).select(
        "test_name",
        F.col("test_keys.transport_name").alias("transport"),
        _success().alias("success"),
        normalized_error(F.col("test_keys.error")).alias("error"),
    )
    failed = F.col("success") == F.lit(False)
    out = rows.groupBy("test_name", "transport").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(failed).alias("failures"),
        F.count_if(F.col("success").isNull()).alias("unknown"),
        F.count_if(failed & F.col("error").contains("timeout")).alias("timed_out"),
    )
    return out.select(
        "test_name",
        "transport",
        "attempts",
        "failures",
        "unknown",
        _ratio(F.col("failures"), F.col("attempts") - F.col("unknown")).alias("failure_rate"),
        "timed_out",
    )


def top_asns_by_failure_rate(m: DataFrame, n: int = 10, min_known: int = 30) -> DataFrame:
    """The ``n`` networks with the highest Vanilla Tor failure rate among those with ``min_known`` outcomes."""
    latest = latest_vanilla_tor(
        m, ["probe_asn", _success().alias("success")], F.col("probe_asn").isNotNull() & _success().isNotNull()
    )
    per_asn = (
        latest.groupBy("probe_asn")
        .agg(F.count(F.lit(1)).alias("known"), F.count_if(~F.col("success")).alias("failures"))
        .where(F.col("known") >= min_known)
        .withColumn("failure_rate", F.col("failures") / F.col("known"))
    )
    order = [F.desc("failure_rate"), F.desc("known"), F.asc("probe_asn")]
    return top_ranked(per_asn.select("probe_asn", "known", "failures", "failure_rate"), n, order).select(
        F.col("rank").cast("int").alias("rank"), "probe_asn", "known", "failures", "failure_rate"
    )


def daily_known_outcomes(m: DataFrame) -> DataFrame:
    """Per country and bucket date: known Vanilla Tor outcomes and successes, each id once."""
    latest = latest_vanilla_tor(
        m,
        ["probe_cc", "bucket_date", _success().alias("success")],
        F.col("probe_cc").isNotNull() & _success().isNotNull(),
    )
    return latest.groupBy("probe_cc", "bucket_date").agg(
        F.count(F.lit(1)).alias("known"), F.count_if(F.col("success")).alias("successes")
    )


def rolling_7day_success_rate(m: DataFrame) -> DataFrame:
    """Per country and day, the success rate over the seven calendar days ending on that day.

    Rows are first reduced to one per country and day; the range window then runs over
    that small daily table (at most one row per calendar day per country).
    """
    daily = daily_known_outcomes(m).withColumn("_day", day_number("bucket_date"))
    w = Window.partitionBy("probe_cc").orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        "probe_cc",
        "bucket_date",
        F.sum("known").over(w).alias("window_known"),
        F.sum("successes").over(w).alias("window_successes"),
    ).withColumn("rate", _ratio(F.col("window_successes"), F.col("window_known")))


def success_drop_alerts(
    m: DataFrame, min_known: int = 20, min_baseline_days: int = 3, drop: float = 0.2
) -> DataFrame:
    """Country-days whose success rate is at least ``drop`` below the mean daily rate of the week before."""
    daily = (
        daily_known_outcomes(m)
        .withColumn("rate", F.col("successes") / F.col("known"))
        .withColumn("_day", day_number("bucket_date"))
    )
    w = Window.partitionBy("probe_cc").orderBy("_day").rangeBetween(-7, -1)
    scored = daily.select(
        "probe_cc",
        "bucket_date",
        "known",
        "rate",
        F.avg("rate").over(w).alias("baseline"),
        F.count(F.lit(1)).over(w).cast("int").alias("baseline_days"),
    )
    return scored.where(
        (F.col("known") >= min_known)
        & (F.col("baseline_days") >= min_baseline_days)
        & (F.col("rate") <= F.col("baseline") - F.lit(drop))
    )


def cross_test_reachability_pivot(m: DataFrame, tests: Sequence[str] = ("tor", "vanilla_tor", "psiphon")) -> DataFrame:
    """Per country and day, the success rate of each test side by side, each id once."""
    latest = latest_per_id(
        filter_tests(m, tests).where(F.col("probe_cc").isNotNull()),
        ["probe_cc", "bucket_date", "test_name", _success().alias("success")],
    )
    aggs = []
    for t in tests:
        is_t = F.col("test_name") == F.lit(t)
        aggs.append(F.count_if(is_t & F.col("success")).alias(f"_{t}_ok"))
        aggs.append(F.count_if(is_t & F.col("success").isNotNull()).alias(f"_{t}_known"))
    aggs.append(F.count("success").alias("known_total"))
    per_day = latest.groupBy("probe_cc", "bucket_date").agg(*aggs)
    return per_day.select(
        "probe_cc",
        "bucket_date",
        *[_ratio(F.col(f"_{t}_ok"), F.col(f"_{t}_known")).alias(f"{t}_rate") for t in tests],
        "known_total",
    )


# Progress percentages at which Tor reports its bootstrap phases (conn_dir, handshake_dir,
# loading_status, requesting_descriptors, enough_dirinfo, ap_conn, circuit_create, done).
BOOTSTRAP_STEPS = (5, 10, 25, 45, 75, 85, 90, 100)


def bootstrap_phase_funnel(m: DataFrame, steps: Sequence[int] = BOOTSTRAP_STEPS) -> DataFrame:
    """Per country, the share of Vanilla Tor runs (each id once) whose bootstrap reached each phase.

    Where the funnel drops shows the phase at which a network stops Tor (directory fetches,
    relay handshakes, circuit building).
    """
    latest = latest_vanilla_tor(
        m,
        ["probe_cc", F.col("test_keys.tor_progress").alias("progress")],
        F.col("test_keys.tor_progress").isNotNull(),
    )
    per = latest.groupBy("probe_cc").agg(
        F.count(F.lit(1)).alias("runs"), *[F.count_if(F.col("progress") >= s).alias(f"_r{s}") for s in steps]
    )
    return per.select("probe_cc", "runs", *[(F.col(f"_r{s}") / F.col("runs")).alias(f"reached_{s}") for s in steps])


def transport_success_by_country(m: DataFrame) -> DataFrame:
    """Per country and pluggable transport over Tor-family tests (each id once): attempts, known, successes, rate."""
    latest = latest_per_id(
        filter_tests(m, TOR_FAMILY),
        ["probe_cc", F.col("test_keys.transport_name").alias("transport"), _success().alias("success")],
    )
    return latest.groupBy("probe_cc", "transport").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count("success").alias("known"),
        F.count_if(F.col("success")).alias("successes"),
    ).withColumn("success_rate", _ratio(F.col("successes"), F.col("known")))


def network_daily_success_rate(m: DataFrame) -> DataFrame:
    """Per network and bucket date: known Vanilla Tor outcomes, successes and rate, each id once.

    Blocking is usually decided per provider, so a network's daily rate shows where and when
    Tor became unreachable for its users.
    """
    latest = latest_vanilla_tor(
        m,
        ["probe_asn", "bucket_date", _success().alias("success")],
        F.col("probe_asn").isNotNull() & _success().isNotNull(),
    )
    per_day = latest.groupBy("probe_asn", "bucket_date").agg(
        F.count(F.lit(1)).alias("known"), F.count_if(F.col("success")).alias("successes")
    )
    return per_day.withColumn("success_rate", F.col("successes") / F.col("known"))


def blocking_onsets(m: DataFrame, min_known: int = 10, min_baseline_days: int = 3, drop: float = 0.5) -> DataFrame:
    """Per network, the first day its Vanilla Tor success rate falls ``drop`` below the week before.

    The baseline is the mean daily rate over the seven days before the day that have known
    outcomes (at least ``min_baseline_days`` of them); the day needs ``min_known`` outcomes.
    The range window runs over one row per network and day, and the first qualifying day is
    picked with an aggregation, not a sort.
    """
    daily = network_daily_success_rate(m).withColumn("_day", day_number("bucket_date"))
    w = Window.partitionBy("probe_asn").orderBy("_day").rangeBetween(-7, -1)
    scored = daily.select(
        "probe_asn",
        "bucket_date",
        "known",
        F.col("success_rate").alias("rate"),
        F.avg("success_rate").over(w).alias("baseline"),
        F.count(F.lit(1)).over(w).alias("_days"),
    )
    onsets = scored.where(
        (F.col("known") >= min_known)
        & (F.col("_days") >= min_baseline_days)
        & (F.col("rate") <= F.col("baseline") - F.lit(drop))
    )
    first = onsets.groupBy("probe_asn").agg(
        F.min_by(F.struct("bucket_date", "known", "rate", "baseline"), F.col("bucket_date")).alias("_f")
    )
    return first.select(
        "probe_asn",
        F.col("_f.bucket_date").alias("onset_day"),
        F.col("_f.known").alias("known"),
        F.col("_f.rate").alias("rate"),
        F.col("_f.baseline").alias("baseline"),
    )
