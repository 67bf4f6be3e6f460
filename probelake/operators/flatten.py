"""Flattening of nested Vanilla Tor measurements into the report row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_vanilla_tor(df: DataFrame) -> DataFrame:
    """Ten-column flat row: five nested leaves lifted, five top-level fields kept, ``probe_cc`` as ``country``.

    A NULL struct gives NULL leaves; NULLs are never replaced.
    """
    return df.select(
        F.col("annotations.platform").alias("platform"),
        "measurement_start_time",
        F.col("probe_cc").alias("country"),
        "probe_city",
        F.col("test_keys.error").alias("error"),
        F.col("test_keys.success").alias("success"),
        F.col("test_keys.timeout").alias("timeout"),
        F.col("test_keys.tor_progress_summary").alias("tor_progress_summary"),
        "test_runtime",
        "test_start_time",
    )


def outcome_columns(df: DataFrame) -> DataFrame:
    """The three group keys of the outcome reports from a nested measurement row."""
    return df.select(
        F.col("probe_cc").alias("country"),
        F.col("annotations.platform").alias("platform"),
        F.col("test_keys.success").alias("success"),
        "test_runtime",
    )
