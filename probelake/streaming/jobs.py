"""Streaming jobs over a warehouse folder: each reads a table as a stream and returns the final result.

The table files of the folder are the stream's input (new files arriving in the folder
are picked up by a later run with the same checkpoint). Outputs and checkpoints live in the
``target`` folder, and a later run with that folder goes on where the last one stopped. Without
it each run starts anew in a folder of its own in the shared checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelake.functions.json_lines import parse_lines
from probelake.schemas import BASE_SCHEMA
from probelake.session import run_dir
from probelake.sources import tables
from probelake.sources.sinks import read_key_manifests
from probelake.streaming import reports, streams
from probelake.streaming.replay import replay


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = 1000) -> DataFrame:
    """One warehouse table of ``folder`` read as a file stream, whether it is a folder of parts or one file."""
    schema = tables.read_table(spark, folder, name).schema
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return streams.parquet_stream(spark, path.toString(), schema, max_files=max_files)
    return streams.parquet_stream(spark, folder, schema, file_glob=f"{name}.parquet", max_files=max_files)


def stream_ingest_lines(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Parse the landing-zone line stream into a nested table; the flat subset of the final table."""
    base = run_dir(spark, "stream_ingest_lines", target)
    streams.ingest_lines(table_stream(spark, folder, "measurement_lines"), f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table").select(
        "object_key",
        "line_no",
        "id",
        "bucket_date",
        "probe_cc",
        "test_name",
        "measurement_start_time",
        F.col("test_keys.success").alias("success"),
    )


def stream_dedup_ids(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Each measurement id of the parsed line stream, once."""
    base = run_dir(spark, "stream_dedup_ids", target)
    streams.dedup_ids(table_stream(spark, folder, "measurement_lines"), f"{base}/ids", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/ids").select("id")


def stream_daily_counts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Running counts per bucket date and test over the measurement stream; the final state."""
    base = run_dir(spark, "stream_daily_counts", target)
    rows = table_stream(spark, folder, "measurements")
    streams.running_counts(rows, ["bucket_date", "test_name"], f"{base}/counts", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/counts").select("bucket_date", "test_name", "count")


def stream_outcome_counts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Running Vanilla Tor outcome counts over the measurement stream; the final state."""
    base = run_dir(spark, "stream_outcome_counts", target)
    rows = table_stream(spark, folder, "measurements").where(F.col("test_name") == F.lit("vanilla_tor")).select(
        F.col("probe_cc").alias("country"),
        F.col("annotations.platform").alias("platform"),
        F.col("test_keys.success").alias("success"),
    )
    streams.running_counts(rows, ["country", "platform", "success"], f"{base}/counts", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/counts").select("country", "platform", "success", "count")


def stream_key_manifests(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Per-shard manifests kept current from the listing stream; the manifests as read back."""
    base = run_dir(spark, "stream_key_manifests", target)
    wanted = tables.wanted_test_names(tables.test_catalog(spark, folder))
    streams.key_manifest_stream(table_stream(spark, folder, "archive_objects"), wanted, f"{base}/manifests",
                                f"{base}/checkpoint")
    return read_key_manifests(spark, f"{base}/manifests")


def stream_windowed_counts_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly event-time counts per country and test, replayed in order of arrival with a two-day watermark.

    The lines arrive week by week. A row counts if no earlier week has moved the watermark past its window.
    """
    base = run_dir(spark, "stream_windowed_counts_watermark")
    schema = T.StructType(list(BASE_SCHEMA.fields) + [T.StructField("measurement_start_time", T.TimestampType())])
    lines = tables.arrived_lines(spark, folder)

    def count() -> None:
        arrived = parse_lines(streams.parquet_stream(spark, f"{base}/landing/*", lines.schema, max_files=None), schema)
        streams.windowed_counts(arrived, "measurement_start_time", ["probe_cc", "test_name"], f"{base}/counts", f"{base}/checkpoint")

    replay(lines, "arrived_at", base, count)
    return spark.read.parquet(f"{base}/counts")


def stream_closed_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Each report once, closed after a day without arrivals, replayed in order of arrival.

    A last row without a report, two weeks after all others, ends the stream: it closes what is still open.
    """
    base = run_dir(spark, "stream_closed_reports")
    rows = reports.report_measurements(tables.arrived_lines(spark, folder))
    end = tables.read_table(spark, folder, "line_arrivals").select((F.max("arrived_at") + F.expr("interval 14 days")).alias("arrived_at"))
    rows = rows.unionByName(end.where("arrived_at is not null"), allowMissingColumns=True)

    def close() -> None:
        reports.close_reports(spark, f"{base}/landing", f"{base}/reports", f"{base}/late", f"{base}/checkpoint")

    replay(rows, "arrived_at", base, close, step="month")
    return spark.read.schema(reports.REPORT).parquet(f"{base}/reports/*")
