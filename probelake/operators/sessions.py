"""Sessionisation of a report's measurements by gaps in start time.

A report can be very large, so its measurements are never put in one task. Rows are
range-partitioned by (report, start time): a large report spans several partitions. Gaps
and session starts are found inside each (partition, report) slice; a small per-slice
summary then links each slice to the previous slice of the same report (its last start
time and how many sessions began before it), which fixes the first row of every slice and
offsets the session numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probelake.session import work_dir


def report_sessions(m: DataFrame, gap_minutes: int = 30, partitions: int | None = None) -> DataFrame:
    """Split each report's measurements into sessions separated by gaps above ``gap_minutes``.

    Each distinct id of a report counts once, at its earliest start time. A gap of exactly
    ``gap_minutes`` stays in the session. Sessions are numbered from 1 in time order.
    """
    spark = m.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    gap = F.lit(gap_minutes * 60 * 1_000_000)
    firsts = (
        m.where(F.col("measurement_start_time").isNotNull())
        .groupBy("report_id", "id")
        .agg(F.min("measurement_start_time").alias("t"))
        .withColumn("_us", F.unix_micros("t"))
    )
    # The slice number comes from the physical partition, so the slicing is checkpointed once
    # and every later step (and any recomputation after a lost executor) sees the same slices.
    work_dir(spark)
    ranged = (
        firsts.repartitionByRange(n, "report_id", "_us", "id").withColumn("_part", F.spark_partition_id()).checkpoint()
    )
    w_slice = Window.partitionBy("_part", "report_id").orderBy("_us", "id")
    rows = (
        ranged.withColumn("_rn", F.row_number().over(w_slice))
        .withColumn("_prev", F.lag("_us").over(w_slice))
        .withColumn("_inner", F.when((F.col("_rn") > 1) & (F.col("_us") - F.col("_prev") > gap), 1).otherwise(0))
    )
    slices = rows.groupBy("_part", "report_id").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.sum("_inner").alias("_inner_starts")
    )
    w_report = Window.partitionBy("report_id").orderBy("_part")
    prev_last = F.lag("_last").over(w_report)
    linked = slices.withColumn(
        "_first_new", F.when(prev_last.isNull() | (F.col("_first") - prev_last > gap), 1).otherwise(0)
    ).withColumn("_starts", F.col("_first_new") + F.col("_inner_starts"))
    linked = linked.withColumn(
        "_offset",
        F.coalesce(F.sum("_starts").over(w_report.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "report_id", "_first_new", "_offset")
    numbered = rows.join(linked, ["_part", "report_id"]).withColumn(
        "session_no",
        (
            F.col("_offset")
            + F.col("_first_new")
            + F.sum("_inner").over(w_slice.rowsBetween(Window.unboundedPreceding, 0))
        ).cast("int"),
    )
    return numbered.groupBy("report_id", "session_no").agg(
        F.min("t").alias("session_start"),
        F.max("t").alias("session_end"),
        F.count(F.lit(1)).alias("measurements"),
    )
