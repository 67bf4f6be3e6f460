"""Summaries to drill down in and to add up: distinct measurements over any period, and reachability at every level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.operators.dedup import latest_per_id
from probelake.operators.quantiles import exact_median
from probelake.session import work_dir
from probelake.sources.sinks import write_partitioned_table

# Sketches of 2**14 counters: 0.8% standard error, also after any number of merges.
SKETCH_BITS = 14


def store_daily_summaries(m: DataFrame, path: str) -> None:
    """Write one summary per country and bucket day: its row count and a mergeable sketch of its ids.

    Only the folders of the days in ``m`` are written, so a new day adds its own summaries and a day loaded again
    replaces them. ``m`` must hold all rows of its days.
    """
    days = m.where("bucket_date is not null").groupBy("probe_cc", "bucket_date")
    summaries = days.agg(F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("id", SKETCH_BITS).alias("ids"))
    write_partitioned_table(summaries, path, ["bucket_date"])


def distinct_by_period(summaries: DataFrame, periods: Sequence[int] = (7, 28)) -> DataFrame:
    """Rows and estimated distinct ids per country in the ``periods`` (calendar days) ending on each of its days.

    Answered from the daily summaries alone. An id that occurs on several days counts once.
    """
    days = summaries.withColumn("_day", F.datediff("bucket_date", F.lit("1970-01-01")))
    parts = [
        days.selectExpr(
            "probe_cc",
            "bucket_date AS last_day",
            f"{n} AS days",
            f"sum(rows) OVER (PARTITION BY probe_cc ORDER BY _day RANGE BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS rows",
            "cast(hll_sketch_estimate(hll_union_agg(ids) OVER "
            f"(PARTITION BY probe_cc ORDER BY _day RANGE BETWEEN {n - 1} PRECEDING AND CURRENT ROW)) AS double) AS estimate",
        )
        for n in periods
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


LEVELS = {"world": [], "country": ["probe_cc"], "network": ["probe_cc", "probe_asn"]}
GROUP = ["level", "probe_cc", "probe_asn", "all_tests", "test_name"]


def at_every_level(rows: DataFrame) -> DataFrame:
    """Each row once per level of LEVELS, under its own test and under all tests together.

    Columns that a level doesn't group by are NULL; ``level`` and ``all_tests`` tell them from NULL values.
    """
    places = [
        F.struct(
            F.lit(level).alias("level"),
            *[(F.col(c) if c in kept else F.lit(None).cast("string")).alias(c) for c in ("probe_cc", "probe_asn")],
            F.lit(together).alias("all_tests"),
            (F.lit(None).cast("string") if together else F.col("test_name")).alias("test_name"),
        )
        for level, kept in LEVELS.items()
        for together in (False, True)
    ]
    others = [c for c in rows.columns if c not in GROUP]
    return rows.select(F.explode(F.array(*places)).alias("_at"), "probe_asn", *others).select(
        "_at.*", F.col("probe_asn").alias("network"), *others
    )


def reachability_overview(m: DataFrame) -> DataFrame:
    """Known outcomes per test and for all tests, in the world, each country and each network; each id counts once.

    Counts are added up per network and test before they are spread over the levels. Medians can't be added up:
    they are looked up by position in one distributed sort.
    """
    work_dir(m.sparkSession)
    columns = [F.col(c).alias(c) for c in ("probe_cc", "probe_asn", "test_name", "test_runtime")]
    known = latest_per_id(m, [*columns, F.col("test_keys.success").alias("success")]).where("success is not null").drop("id").checkpoint()
    sums = known.groupBy("probe_cc", "probe_asn", "test_name").agg(F.count(F.lit(1)).alias("n"), F.count_if("success").alias("worked"))
    counts = at_every_level(sums).groupBy(*GROUP).agg(
        F.sum("n").alias("measurements"), F.sum("worked").alias("successes"), F.count_distinct("network").alias("networks")
    )
    medians = exact_median(at_every_level(known.drop("success")), GROUP, "test_runtime", "median_runtime").toDF(*[f"_{c}" for c in GROUP], "median_runtime")
    same = [counts[c].eqNullSafe(medians[f"_{c}"]) for c in GROUP]
    return counts.join(medians, same, "left").select(*counts.columns, "median_runtime")
