"""Approximate and exact per-group quantiles.

``approx_quantiles`` uses Spark's mergeable quantile summaries (bounded memory per group).

``exact_median`` never gathers a group's values in one place: it sorts all rows by group and
value over many tasks, numbers them, and looks up the middle numbers of each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.operators.reports import with_position


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Count of non-NULL values and approximate quantiles per group (relative rank error 1/accuracy)."""
    q = F.percentile_approx(value, list(probs), accuracy)
    out = df.groupBy(*keys).agg(F.count(value).alias("n"), q.alias("_q"))
    return out.select(*keys, "n", *[F.get(F.col("_q"), i).alias(nm) for i, nm in enumerate(names)])


def _join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "med") -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count); NULL values skipped.

    Returns one row per group with at least one non-NULL value: ``keys`` and ``out``.
    """
    values = df.select(*keys, F.col(value).alias("_x")).where(F.col("_x").isNotNull())
    # The last sort column lets several tasks share the rows of one very frequent value.
    placed = with_position(values.withColumn("_tie", F.monotonically_increasing_id()), [*keys, "_x", "_tie"], "_at")
    groups = placed.groupBy(*keys).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    middle = F.array(F.floor((F.col("_n") - 1) / 2), F.floor(F.col("_n") / 2))
    wanted = groups.select(*keys, F.explode(middle).alias("_rank"), "_first").select(
        *keys, (F.col("_first") + F.col("_rank")).alias("_at")
    )
    return wanted.join(placed.select("_at", "_x"), "_at").groupBy(*keys).agg(F.avg("_x").alias(out))


def median_and_mad(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Exact median ``med`` and median absolute deviation ``mad`` per group."""
    med = exact_median(df, keys, value, "med")
    d = df.alias("d")
    mm = med.alias("mm")
    dev = d.join(mm, _join_keys(d, mm, keys)).select(
        *[F.col(f"mm.{k}").alias(k) for k in keys], F.abs(F.col(f"d.{value}") - F.col("mm.med")).alias("_dev")
    )
    mad = exact_median(dev, keys, "_dev", "mad")
    a = med.alias("a")
    z = mad.alias("z")
    return a.join(z, _join_keys(a, z, keys)).select(*[F.col(f"a.{k}").alias(k) for k in keys], "med", "mad")
