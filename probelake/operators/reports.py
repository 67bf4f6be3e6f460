"""Ordering, top-k and ranking of report tables.

Sorts are ascending with NULL first, text by code point and ``false`` before ``true``,
which is Spark's natural order for ``asc_nulls_first``. A limit after a sort plans as
``TakeOrderedAndProject``: every partition keeps its own top ``n`` and only those rows
reach the final merge, so a top-k never sorts the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelake.session import work_dir


def _order(keys: Sequence[str | Column]) -> list[Column]:
    return [F.asc_nulls_first(k) if isinstance(k, str) else k for k in keys]


def sort_report(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Global ascending sort on the group keys, NULL first."""
    return df.orderBy(*_order(keys))


def head_report(df: DataFrame, n: int, keys: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows in key order, or any ``n`` rows when no keys are given."""
    if keys:
        return df.orderBy(*_order(keys)).limit(n)
    return df.limit(n)


def top_ranked(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``rank`` column.

    The top-k runs distributed; numbering happens on the at most ``n`` surviving rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), *df.columns)


def with_position(df: DataFrame, keys: Sequence[str | Column], position_col: str = "position") -> DataFrame:
    """Global sort with a 1-based position, numbered without moving all rows to one task.

    Rows are range-partitioned and sorted by the keys. A row's id from
    ``monotonically_increasing_id`` holds its partition in the upper bits and its place
    within the partition in the lower 33, so no second shuffle is needed: the position is the
    place within the partition plus the rows of all earlier partitions, taken from a small
    per-partition count table (one row per partition, broadcast). The sorted rows are stored
    first: sorting again for the counts could split them at other places.
    """
    order = _order(keys)
    work_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_local", (F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_local")).cast("long").alias(position_col), *df.columns
    )
    return numbered.orderBy(position_col)
