"""The grouped counts and means of the count job and the Vanilla Tor reports.

All are single ``groupBy`` aggregations: Spark computes partial aggregates map-side, so
only one row per group and input partition crosses the shuffle. NULL is its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTCOME_KEYS = ("country", "platform", "success")
DAILY_KEYS = ("bucket_date", "test_name")


def count_measurements(df: DataFrame) -> DataFrame:
    """Global row count as one row ``row_count``; 0 on empty input."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def daily_test_counts(df: DataFrame) -> DataFrame:
    """Rows per bucket date and test name; days without rows give no row."""
    return df.groupBy(*DAILY_KEYS).agg(F.count(F.lit(1)).alias("count"))


def outcome_counts(flat: DataFrame) -> DataFrame:
    """Attempts per country, platform and outcome; a NULL outcome stays apart from false."""
    return flat.groupBy(*OUTCOME_KEYS).agg(F.count(F.lit(1)).alias("count"))


def outcome_avg_runtime(flat: DataFrame) -> DataFrame:
    """Mean runtime per country, platform and outcome; NULL runtimes are skipped."""
    return flat.groupBy(*OUTCOME_KEYS).agg(F.avg("test_runtime").alias("avg_test_runtime"))
