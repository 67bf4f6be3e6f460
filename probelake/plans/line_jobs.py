"""Jobs that parse, validate and load raw landing-zone lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelake.functions.keys import day_glob, stamped_day_glob
from probelake.operators import fragments, line_stats, networks, raw_members, redaction
from probelake.operators.dedup import latest_per_id
from probelake.plans.common import Warehouse
from probelake.schemas import BASE_SCHEMA, MEASUREMENT_SCHEMA
from probelake.session import run_dir, work_dir
from probelake.sources.id_table import merge_into_id_table, parts_for, read_id_table, table_exists, write_id_table
from probelake.sources.scans import content_by_glob, parse_measurements, scan_by_glob as scan_by_glob_op
from probelake.sources.scans import scan_inferred
from probelake.sources.scans import scan_vanilla_tor as scan_vanilla_tor_op
from probelake.sources.packs import pack_objects
from probelake.sources.sinks import write_object_lines, write_partitioned_table

GLOB_DAY = "2024-01-28"
INFERRED_KEYWORDS = ("meek_fronted_requests", "tor", "bridge_reachability")


def parse_base_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line parsed into base rows (id, bucket_date, probe_cc, test_name)."""
    return parse_measurements(Warehouse(spark, folder).lines, BASE_SCHEMA)


def scan_by_glob(spark: SparkSession, folder: str) -> DataFrame:
    """Base rows of the 2024-01-28 ``tor`` files stamped on that day, chosen by file-name glob."""
    wh = Warehouse(spark, folder)
    return scan_by_glob_op(wh.listing, wh.lines, stamped_day_glob(GLOB_DAY, "tor"), BASE_SCHEMA)


def scan_vanilla_tor(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line parsed with the 22-field nested Vanilla Tor schema."""
    return scan_vanilla_tor_op(Warehouse(spark, folder).lines)


def parse_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Blank, invalid, array and empty lines per object, and the rows a tolerant parse yields."""
    return line_stats.parse_error_summary(Warehouse(spark, folder).lines)


def quarantine_bad_lines(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Set aside lines that cannot yield a usable measurement, with the first failed rule.

    Lines are judged once and written with their text to a folder per reason. Those without a
    reason are good and can be loaded from there. The returned table lists the bad ones.
    """
    path = run_dir(spark, "quarantine_bad_lines", target) + "/lines"
    judged = line_stats.line_verdicts(Warehouse(spark, folder).lines).where("reason is not null or not skip")
    judged.select("object_key", "line_no", "line", "reason").write.mode("overwrite").partitionBy("reason").parquet(path)
    schema = "object_key string, line_no int, reason string"
    return spark.read.schema(schema).parquet(path).where("reason is not null").select("object_key", "line_no", "reason")


def key_filter_false_positives(spark: SparkSession, folder: str) -> DataFrame:
    """Unwanted-test rows that the loose key filter lets through, by key test and row test."""
    wh = Warehouse(spark, folder)
    return line_stats.key_filter_false_positives(wh.listing, wh.lines, wh.wanted)


def wanted_rows_in_unmatched_files(spark: SparkSession, folder: str) -> DataFrame:
    """Wanted-test rows in objects whose key the key filter rejects."""
    wh = Warehouse(spark, folder)
    return line_stats.wanted_rows_in_unmatched_files(wh.listing, wh.lines, wh.wanted)


def bucket_date_key_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed rows whose bucket date matches, differs from or lacks their object's day folder."""
    return line_stats.bucket_date_key_mismatch(Warehouse(spark, folder).lines)


def object_share_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of objects linked, directly or transitively, by shared measurement ids."""
    return line_stats.object_share_components(Warehouse(spark, folder).lines)


def inferred_test_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and inferred schema of one day's meek, Tor and bridge reachability files (any stamp)."""
    wh = Warehouse(spark, folder)
    base = run_dir(spark, "inferred_test_scans")
    rows = []
    for keyword in INFERRED_KEYWORDS:
        lines = content_by_glob(wh.listing, wh.lines, day_glob(GLOB_DAY, keyword))
        df = scan_inferred(lines, f"{base}/{keyword}")
        rows.append((keyword, GLOB_DAY, df.count(), df.schema.simpleString()))
    schema = "keyword string, day string, row_count bigint, inferred_schema string"
    return spark.createDataFrame(rows, schema)


def flat_line_columns() -> list:
    """The flat subset of a parsed line: source position, base fields, runtime, platform, success."""
    return [
        "object_key",
        "line_no",
        "id",
        "bucket_date",
        "probe_cc",
        "test_name",
        "measurement_start_time",
        "test_runtime",
        F.col("annotations.platform").alias("platform"),
        F.col("test_keys.success").alias("success"),
    ]


COMPACT_SCHEMA = T.StructType(
    [T.StructField("object_key", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + list(MEASUREMENT_SCHEMA.fields)
)


def compact_lines(content: DataFrame, path: str) -> None:
    """Write every parsed line as a nested Parquet table in folders per bucket date and test name.

    The files keep both columns, as a folder name can't tell an empty test name from NULL. A
    rerun replaces only the partitions it writes.
    """
    parsed = parse_measurements(content, MEASUREMENT_SCHEMA, keep=["object_key", "line_no"])
    folders = {"bucket_day": F.col("bucket_date"), "test": F.col("test_name")}
    write_partitioned_table(parsed.withColumns(folders), path, list(folders))


def compact_lines_to_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Convert the landing zone's lines into a columnar nested table and read its flat subset back."""
    path = run_dir(spark, "compact_lines_to_table", target) + "/measurements"
    compact_lines(Warehouse(spark, folder).lines, path)
    return spark.read.schema(COMPACT_SCHEMA).parquet(path).select(*flat_line_columns())


def dedup_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """One row per id, the latest loaded version, written with all nested columns."""
    m = Warehouse(spark, folder).measurements
    path = run_dir(spark, "dedup_measurements") + "/measurements"
    latest_per_id(m).write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    return out.select(
        "id",
        "batch_id",
        "bucket_date",
        "probe_cc",
        "test_name",
        "test_runtime",
        F.col("test_keys.success").alias("success"),
        F.col("annotations.platform").alias("platform"),
    )


RECORD = [f.name for f in MEASUREMENT_SCHEMA.fields if f.name != "id"]


def latest_parsed(content: DataFrame, listing: DataFrame) -> DataFrame:
    """One parsed record ``p`` per id: from the object uploaded last, there the last line and array element.

    Copies within an object are dropped before the upload times are joined.
    """
    place = F.struct("line_no", "element")
    good = parse_measurements(content, MEASUREMENT_SCHEMA, keep=["object_key", "line_no"], position="element").where("id is not null")
    per_object = good.groupBy("object_key", "id").agg(F.max(F.struct(place.alias("place"), F.struct(*RECORD).alias("p"))).alias("last"))
    uploads = listing.select(F.col("key").alias("object_key"), F.unix_micros("last_modified").alias("uploaded"))
    # The object key breaks ties between objects uploaded at the same instant.
    order = F.struct(F.coalesce("uploaded", F.lit(-(1 << 62))), "last.place", "object_key")
    return per_object.join(uploads, "object_key", "left").groupBy("id").agg(F.max_by("last.p", order).alias("p"))


def upsert_lines(content: DataFrame, listing: DataFrame, existing: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Merge parsed lines by id into the measurement table at ``table_path``, which starts with the rows of ``existing``.

    * Lines are parsed with every measurement column; rows without id go to quarantine with
      their object key, line number and text.
    * A parsed row beats any stored row. Of the rows in ``existing`` the highest ``batch_id`` wins.
    * Parsed rows get a new ``batch_id`` (one above the stored maximum) unless they equal
      the stored row, which then stays as it is, so rerunning a batch changes nothing.
    * The table is split by id. Once it exists, only the parts that hold ids of the lines are read and rewritten.

    Returns the merged table as read back, with ``from_batch``: whether these lines held the row.
    """
    spark = content.sparkSession
    ids = parse_measurements(content, T.StructType([MEASUREMENT_SCHEMA["id"]]), keep=["object_key", "line_no", "line"], position="element")
    ids.where("id is null").drop("id").write.mode("overwrite").parquet(quarantine_path)
    known = table_exists(spark, table_path)
    run = uuid.uuid4().hex
    batches = (read_id_table(spark, table_path) if known else existing).agg(F.max("batch_id"), F.count(F.lit(1))).first()
    next_batch = F.lit((batches[0] or 0) + 1).cast("bigint")

    def merge(stored: DataFrame, parsed: DataFrame) -> DataFrame:
        held = stored.select("id", F.struct(*RECORD).alias("e"), "batch_id", "last_run")
        same = F.col("p").eqNullSafe(F.col("e"))
        row = F.when(F.col("p").isNull() | same, F.col("e")).otherwise(F.col("p"))
        return (
            parsed.join(held, "id", "full_outer")
            .withColumn("batch_id", F.when(F.col("p").isNull() | same, F.col("batch_id")).otherwise(next_batch))
            .withColumn("last_run", F.when(F.col("p").isNull(), F.col("last_run")).otherwise(F.lit(run)))
            .select("id", row.alias("row"), "batch_id", "last_run")
            .select("id", "row.*", "batch_id", "last_run")
        )

    parsed = latest_parsed(content, listing)
    if known:
        work_dir(spark)
        merge_into_id_table(parsed.checkpoint(), table_path, merge)
    else:
        first = latest_per_id(existing, [*RECORD, "batch_id"]).withColumn("last_run", F.lit(None).cast("string"))
        write_id_table(merge(first, parsed), table_path, parts_for(batches[1]))
    return read_id_table(spark, table_path).withColumn("from_batch", F.col("last_run").eqNullSafe(run)).drop("last_run")


def upsert_lines_into_measurements(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Parse the landing zone's lines, quarantine rows without id, and upsert them into the measurements by id.

    With the ``target`` of an earlier run, the table kept there takes in the folder's lines.
    """
    wh = Warehouse(spark, folder)
    base = run_dir(spark, "upsert_lines_into_measurements", target)
    merged = upsert_lines(wh.lines, wh.listing, wh.measurements, f"{base}/measurements", f"{base}/quarantine")
    return merged.select(
        "id",
        "bucket_date",
        "probe_cc",
        "probe_asn",
        "test_name",
        "measurement_start_time",
        "test_runtime",
        F.col("test_keys.success").alias("success"),
        "from_batch",
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landing-zone lines stored more than once verbatim, with copies and objects."""
    return line_stats.repeated_lines(Warehouse(spark, folder).lines)


def pending_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Landing-zone ids per day folder that the measurement table already holds, and those still to load."""
    wh = Warehouse(spark, folder)
    return line_stats.pending_measurements(wh.lines, wh.measurements)


def blocked_sites_report(spark: SparkSession, folder: str) -> DataFrame:
    """Web sites found blocked per country, with means, networks and days, from the raw results."""
    return raw_members.blocked_sites_report(Warehouse(spark, folder).lines)


def json_member_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every JSON member of the landing zone's measurements per test, with kinds and frequency."""
    return raw_members.json_member_catalog(Warehouse(spark, folder).lines)


def misplaced_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements stored in another report's object, with the listed objects they belong to."""
    wh = Warehouse(spark, folder)
    return fragments.misplaced_measurements(wh.lines, wh.listing)


def networks_blocking_alike(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of networks that block the same web sites, as a sign of shared block lists."""
    return networks.networks_blocking_alike(Warehouse(spark, folder).lines)


def redact_probe_addresses(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """A publishable copy of the raw lines without the probes' real addresses.

    Publishable lines are written as files under ``published``; lines that can't be judged go to ``withheld``, with their text.
    """
    base = run_dir(spark, "redact_probe_addresses", target)
    content = Warehouse(spark, folder).lines
    redaction.redact_probe_addresses(content).write.mode("overwrite").parquet(f"{base}/lines")
    lines = spark.read.parquet(f"{base}/lines")
    write_object_lines(lines.where("line is not null"), f"{base}/published")
    withheld = lines.where("status = 'withheld'").select("object_key", "line_no")
    content.join(withheld, ["object_key", "line_no"], "left_semi").write.mode("overwrite").parquet(f"{base}/withheld")
    return lines


def repack_archive(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Pack the archive's many small objects into few large files, with an index to restore each of them."""
    return pack_objects(Warehouse(spark, folder).lines, run_dir(spark, "repack_archive", target))
