"""Incremental processing of arriving lines, listings and measurements with Structured Streaming.

Every query keeps its progress and state in a checkpoint folder, so it can be stopped and
restarted without losing or repeating input:

* appends go through Spark's file sink, whose commit log makes each micro-batch land
  exactly once (``ingest_lines``, ``dedup_ids``, ``key_manifest_stream``);
* running aggregates keep their state in the state store and rewrite their (small, per
  group) result table each micro-batch, which is idempotent when a batch is replayed
  (``running_counts``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from probelake.functions.keys import key_names_wanted_test, shard_of
from probelake.functions.json_lines import parse_lines
from probelake.schemas import ARCHIVE_ROOT, MEASUREMENT_SCHEMA


def parquet_stream(
    spark: SparkSession, path: str, schema: T.StructType, file_glob: str | None = None, max_files: int | None = 1000
) -> DataFrame:
    """A stream of the Parquet files arriving under ``path`` (optionally only names matching ``file_glob``).

    Each micro-batch takes at most ``max_files`` new files, so a backlog is worked off in
    bounded batches rather than one huge one.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def run_until_caught_up(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as needed, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def ingest_lines(lines: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Parse arriving lines into an append-only nested measurement table (with source position)."""
    parsed = parse_lines(lines, MEASUREMENT_SCHEMA, keep=["object_key", "line_no"])
    writer = parsed.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
    return run_until_caught_up(writer.outputMode("append"))


def dedup_ids(
    lines: DataFrame, table_path: str, checkpoint: str, event_time: str | None = None, delay: str | None = None
) -> StreamingQuery:
    """Emit each measurement id of the arriving lines once; seen ids live in the state store.

    By default every id ever seen is remembered (exact over the whole stream; use the RocksDB
    state store at scale). With ``event_time`` and ``delay`` (such as ``"2 days"``), copies
    are dropped only within that delay of each other and older ids leave the state, which
    bounds it; the emitted rows then carry the event time too.
    """
    fields = [T.StructField("id", T.StringType())]
    if event_time:
        fields.append(T.StructField(event_time, T.TimestampType()))
    ids = parse_lines(lines, T.StructType(fields)).where(F.col("id").isNotNull())
    if event_time and delay:
        ids = ids.where(F.col(event_time).isNotNull()).withWatermark(event_time, delay).dropDuplicatesWithinWatermark(["id"])
    else:
        ids = ids.dropDuplicates(["id"])
    writer = ids.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
    return run_until_caught_up(writer.outputMode("append"))


def running_counts(
    rows: DataFrame, keys: Sequence[str | Column], result_path: str, checkpoint: str, count_col: str = "count"
) -> StreamingQuery:
    """Keep running row counts per group; after each micro-batch the result table holds the current counts."""
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return run_until_caught_up(writer)


def key_manifest_stream(
    listing: DataFrame, test_names: Sequence[str], manifest_path: str, checkpoint: str, root: str = ARCHIVE_ROOT
) -> StreamingQuery:
    """Append each newly listed wanted key once to its shard's text manifest."""
    keys = (
        listing.where(key_names_wanted_test("key", list(test_names), root))
        .select(shard_of("key", root).alias("shard"), "key")
        .dropDuplicates(["key"])
    )
    writer = (
        keys.select("key", "shard")
        .writeStream.format("text")
        .partitionBy("shard")
        .option("path", manifest_path)
        .option("checkpointLocation", checkpoint)
    )
    return run_until_caught_up(writer.outputMode("append"))


def windowed_counts(
    rows: DataFrame,
    event_time: str,
    keys: Sequence[str],
    result_path: str,
    checkpoint: str,
    window: str = "1 hour",
    watermark: str = "2 days",
) -> StreamingQuery:
    """Event-time window counts per group; rows later than the watermark are dropped.

    Windows are appended to the result table once the watermark passes their end, so each
    window is written once with its final count.
    """
    counts = (
        rows.where(F.col(event_time).isNotNull())
        .withWatermark(event_time, watermark)
        .groupBy(F.window(event_time, window).alias("window"), *keys)
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *keys, "count")
    )
    writer = counts.writeStream.format("parquet").option("path", result_path).option("checkpointLocation", checkpoint)
    return run_until_caught_up(writer.outputMode("append"))

