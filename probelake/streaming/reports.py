"""Hand over reports whose upload has gone quiet, while lines keep arriving.

What a report needs to remember between batches is small: when its first and last line arrived, and whether it is closed. Its
measurements stay in the landing folder and are counted when it closes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from probelake.functions.json_lines import parse_lines
from probelake.operators.raw_members import text_of
from probelake.streaming.streams import parquet_stream, run_until_caught_up

ARRIVED = "report_id string, id string, object_key string, line_no int, arrived_at timestamp"
REPORT = "report_id string, opened_at timestamp, last_arrival timestamp, measurements long, objects long"
SPAN = "report_id string, first long, final long, until timestamp"
EVENT = "report_id string, kind string, first long, final long"


def report_measurements(lines: DataFrame) -> DataFrame:
    """The measurements of ``lines (object_key, line_no, line, arrived_at)`` that name their report in a text."""
    parsed = parse_lines(lines, "id string, report_id variant", keep=["object_key", "line_no", "arrived_at"])
    return parsed.withColumn("report_id", text_of(F.col("report_id"))).where("report_id is not null")


def arrival_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First and last arrival per report and hour, so that a report with very many lines sends few rows to its state."""
    for batch in batches:
        at = batch["arrived_at"].cast(pa.int64())
        rows = pa.table({"report_id": batch["report_id"], "hour": pc.divide(at, 3_600_000_000), "at": at})
        spans = rows.group_by(["report_id", "hour"]).aggregate([("at", "min"), ("at", "max")])
        columns = [spans["report_id"], spans["at_min"], spans["at_max"], spans["at_max"].cast(batch["arrived_at"].type)]
        yield from pa.table(columns, names=["report_id", "first", "final", "until"]).to_batches()


def close_reports(
    spark: SparkSession, landing: str, result: str, late: str, checkpoint: str, quiet_hours: int = 24, disorder: str = "0 seconds"
) -> StreamingQuery:
    """Follow the measurements (ARRIVED) that arrive in subfolders of ``landing``; write each report once, when it closes.

    A report closes at its first gap of more than ``quiet_hours``, which shows in a later arrival for it, or in those for others.
    Then ``result`` gets its row (REPORT). What arrives for it afterwards goes to ``late``. Arrivals may be out of order by
    ``disorder`` between batches. A row without report_id only tells the time. After a stop, a batch
    is repeated as a whole and replaces its own output.
    """
    quiet = quiet_hours * 3_600_000_000

    def follow(key: tuple, spans: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        opened, last, closed = state.get if state.exists else (None, None, False)
        events, after = [], []
        if state.hasTimedOut:
            closed = True
            events.append((key[0], "closed", opened, last))
        else:
            for span in sorted(x for part in spans for x in part[["first", "final"]].itertuples(index=False, name=None)):
                if last is not None and not closed and span[0] - last > quiet:
                    closed = True
                    events.append((key[0], "closed", opened, last))
                if closed:
                    after.append(span)
                else:
                    opened = span[0] if opened is None else min(opened, span[0])
                    last = span[1] if last is None else max(last, span[1])
        if key[0] is None:
            return
        if after:
            events.append((key[0], "late", min(x[0] for x in after), max(x[1] for x in after)))
        state.update((opened, last, closed))
        if not closed:
            state.setTimeoutTimestamp(max((last + quiet) // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame(events, columns=["report_id", "kind", "first", "final"], dtype=object)

    def publish(events: DataFrame, batch: int) -> None:
        events = events.persist()
        # Only files with arrivals in the time that the batch's events span are read.
        span = events.agg(F.timestamp_micros(F.min("first")), F.timestamp_micros(F.max("final"))).first()
        arrived = spark.read.schema(ARRIVED).parquet(f"{landing}/*").where(F.col("arrived_at").between(*map(F.lit, span)))
        inside = F.unix_micros("arrived_at").between(F.col("first"), F.col("final"))
        rows = arrived.join(events, "report_id").where(inside)
        times = [F.timestamp_micros(F.first(x)).alias(name) for x, name in (("first", "opened_at"), ("final", "last_arrival"))]
        counts = [F.count_distinct("id").alias("measurements"), F.count_distinct("object_key").alias("objects")]
        rows.where("kind = 'closed'").groupBy("report_id").agg(*times, *counts).write.mode("overwrite").parquet(f"{result}/batch={batch}")
        rows.where("kind = 'late'").select(*arrived.columns).write.mode("overwrite").parquet(f"{late}/batch={batch}")
        events.unpersist()

    events = (
        parquet_stream(spark, f"{landing}/*", spark.createDataFrame([], ARRIVED).schema, max_files=None)
        .select("report_id", "arrived_at")
        .mapInArrow(arrival_spans, SPAN)
        .withWatermark("until", disorder)
        .groupBy("report_id")
        .applyInPandasWithState(follow, EVENT, "opened long, last long, closed boolean", "append", GroupStateTimeout.EventTimeTimeout)
    )
    return run_until_caught_up(events.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint))
