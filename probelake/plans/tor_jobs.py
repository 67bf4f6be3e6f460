"""Jobs on the reachability of Tor and its circumvention tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probelake.operators import networks, reachability, tor_stats
from probelake.plans.common import Warehouse


def country_platform_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Vanilla Tor success rate per country and platform, each measurement once."""
    return tor_stats.country_platform_success_rate(Warehouse(spark, folder).measurements)


def tor_error_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Failed Tor-family runs per country, test and normalised error text."""
    return tor_stats.tor_error_breakdown(Warehouse(spark, folder).measurements)


def tor_bootstrap_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Failed Vanilla Tor bootstraps per country and last phase, with mean progress."""
    return tor_stats.tor_bootstrap_progress(Warehouse(spark, folder).measurements)


def timeout_rate_by_transport(spark: SparkSession, folder: str) -> DataFrame:
    """Failure and timeout figures of Tor-family tests per test and transport."""
    return tor_stats.timeout_rate_by_transport(Warehouse(spark, folder).measurements)


def top_asns_by_failure_rate(spark: SparkSession, folder: str) -> DataFrame:
    """The ten networks with the highest Vanilla Tor failure rate (at least 30 outcomes)."""
    return tor_stats.top_asns_by_failure_rate(Warehouse(spark, folder).measurements, 10, 30)


def rolling_7day_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, the Vanilla Tor success rate over the seven days ending on each day."""
    return tor_stats.rolling_7day_success_rate(Warehouse(spark, folder).measurements)


def success_drop_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Country-days whose success rate falls 0.2 or more below the preceding week's mean."""
    return tor_stats.success_drop_alerts(Warehouse(spark, folder).measurements)


def cross_test_reachability_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Tor, Vanilla Tor and Psiphon success rates side by side per country and day."""
    return tor_stats.cross_test_reachability_pivot(Warehouse(spark, folder).measurements)


def bootstrap_phase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Share of Vanilla Tor runs reaching each bootstrap phase, per country."""
    return tor_stats.bootstrap_phase_funnel(Warehouse(spark, folder).measurements)


def transport_success_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Success rate per country and pluggable transport over Tor-family tests."""
    return tor_stats.transport_success_by_country(Warehouse(spark, folder).measurements)


def network_daily_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Vanilla Tor success rate per network and day, each measurement once."""
    return tor_stats.network_daily_success_rate(Warehouse(spark, folder).measurements)


def blocking_onsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per network, the first day its Vanilla Tor success rate collapses against the week before."""
    return tor_stats.blocking_onsets(Warehouse(spark, folder).measurements)


def bootstrap_phase_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Time that Vanilla Tor takes from one bootstrap phase to the next, per country."""
    return reachability.bootstrap_phase_timing(Warehouse(spark, folder).measurements)


def bridge_country_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Bridges blocked in one country told from dead ones, by how others reach them."""
    return reachability.bridge_country_matrix(Warehouse(spark, folder).measurements)


def tor_failure_context(spark: SparkSession, folder: str) -> DataFrame:
    """Per failed Vanilla Tor run, whether other tests worked on its network around that time."""
    return reachability.tor_failure_context(Warehouse(spark, folder).measurements)


def tor_log_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Kinds of messages in Tor logs, and how much more often runs with them fail."""
    return reachability.tor_log_messages(Warehouse(spark, folder).measurements)


def tor_run_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each Tor run against the last known state of its network: new, lasting and ended failures."""
    wh = Warehouse(spark, folder)
    return networks.tor_run_changes(wh.tor_runs, wh.measurements)
