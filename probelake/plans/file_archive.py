"""The core flows on an archive kept as files under a store root (local, HDFS or object store).

* :func:`count_wanted_files`: the count job as one lazy plan, a JSON scan of ``prefix*``
  with the key filter on each file's metadata path (files that fail it are never opened).
* :func:`count_files_by_shard`: the count job once per configured prefix, saved in a folder.
* :func:`shard_manifests_files`: list shard prefixes on the executors, keep wanted keys
  and write one text manifest per shard.
* :func:`vanilla_tor_reports_files`: one day's Vanilla Tor files by stamped glob, flattened
  and reported by country, platform and outcome, exported as headerless CSV.
* :func:`snapshot_archive`: the listing and lines of a prefix written as warehouse tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.functions.keys import key_names_wanted_test, stamped_day_glob
from probelake.operators import aggregates
from probelake.operators.filters import filter_countries, filter_tests
from probelake.operators.flatten import flatten_vanilla_tor
from probelake.operators.reports import sort_report
from probelake.schemas import ARCHIVE_ROOT, BASE_SCHEMA, VANILLA_TOR_SCHEMA
from probelake.session import work_dir
from probelake.sources.archive import (
    LISTING_SCHEMA,
    glob_escape,
    list_files_distributed,
    read_listed_lines,
    read_text_lines,
    wanted_in_shards,
)
from probelake.sources.scans import parse_measurements, scan_files
from probelake.sources.sinks import write_key_manifests, write_report_csv


def count_wanted_files(
    spark: SparkSession, store_root: str, prefix: str, names: Sequence[str], root: str = ARCHIVE_ROOT
) -> DataFrame:
    """Rows of wanted tests in the files under ``prefix`` whose key names a wanted test; one row ``row_count``."""
    rows = scan_files(spark, store_root, glob_escape(prefix) + "*", BASE_SCHEMA)
    kept = filter_tests(rows.where(key_names_wanted_test("object_key", names, root)), names)
    return kept.agg(F.count(F.lit(1)).alias("row_count"))


def count_files_by_shard(
    spark: SparkSession, store_root: str, shards: DataFrame, names: Sequence[str], out_dir: str
) -> DataFrame:
    """Per shard, the files whose key names a wanted test and their rows of wanted tests.

    Keys are listed from storage, names starting with ``.`` or ``_`` included, and each wanted file
    is read once, however many shards it lies in. The counts replace those saved in ``out_dir``.
    """
    work_dir(spark)
    listing = list_prefix_roots(spark, store_root, shards).checkpoint()
    wanted = wanted_in_shards(listing, shards, list(names)).checkpoint()
    files = listing.join(wanted.select("key").distinct(), "key")
    lines = read_listed_lines(files, store_root)
    rows = filter_tests(parse_measurements(lines, BASE_SCHEMA, keep=["key"]), names)
    found = wanted.join(rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")), "key", "left")
    per_shard = found.groupBy("shard").agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("row_count"))
    every = shards.select("shard").distinct().join(per_shard, "shard", "left")
    every.fillna(0, ["files", "row_count"]).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def list_prefix_roots(spark: SparkSession, store_root: str, shards: DataFrame) -> DataFrame:
    """Every object under the prefix roots of ``shards``, each listed once."""
    roots = shards.select("prefix_root").where("prefix_root is not null").distinct().orderBy("prefix_root")
    listing = spark.createDataFrame([], LISTING_SCHEMA)
    for (prefix_root,) in roots.collect():
        listing = listing.unionByName(list_files_distributed(spark, store_root, prefix_root))
    return listing.dropDuplicates(["key"])


def shard_manifests_files(
    spark: SparkSession, store_root: str, shards: DataFrame, names: Sequence[str], manifest_path: str, root: str = ARCHIVE_ROOT
) -> DataFrame:
    """List every shard prefix of the store, keep wanted keys, and write per-shard manifests.

    One listing per prefix root serves all its shards; folders are listed by executor tasks,
    and empty objects and names starting with ``.`` or ``_`` are kept. Returns the
    ``(shard, key)`` rows written.
    """
    listing = list_prefix_roots(spark, store_root, shards)
    keys = wanted_in_shards(listing, shards, list(names))
    write_key_manifests(keys, manifest_path, mode="overwrite")
    return keys


def vanilla_tor_reports_files(
    spark: SparkSession, store_root: str, day: str, out_dir: str, countries: Iterable[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Outcome counts and mean runtimes of one day's Vanilla Tor files, sorted and written as CSV.

    The flat rows are cached once since both reports read them.
    """
    glob = stamped_day_glob(day, "vanilla_tor")
    rows = scan_files(spark, store_root, glob, VANILLA_TOR_SCHEMA)
    flat = filter_countries(flatten_vanilla_tor(rows), countries).cache()
    keys = list(aggregates.OUTCOME_KEYS)
    counts = sort_report(aggregates.outcome_counts(flat), keys)
    runtimes = sort_report(aggregates.outcome_avg_runtime(flat), keys)
    write_report_csv(counts, f"{out_dir}/outcome_counts")
    write_report_csv(runtimes, f"{out_dir}/avg_runtime")
    return counts, runtimes


def snapshot_archive(spark: SparkSession, store_root: str, prefix: str, out_folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the listing and the lines of the objects under ``prefix`` as warehouse tables.

    ``<out_folder>/archive_objects.parquet`` gets ``(key, size_bytes, last_modified)`` from the
    executor-side listing and ``<out_folder>/measurement_lines.parquet`` gets
    ``(object_key, line_no, line)`` from the block-split reader, so every table job can then
    run on the snapshot. Returns both tables as read back.
    """
    base = out_folder.rstrip("/")
    listing = list_files_distributed(spark, store_root, prefix)
    listing.write.mode("overwrite").parquet(f"{base}/archive_objects.parquet")
    lines = read_text_lines(spark, store_root, glob_escape(prefix) + "*").select(
        F.col("key").alias("object_key"), "line_no", "line"
    )
    lines.write.mode("overwrite").parquet(f"{base}/measurement_lines.parquet")
    return spark.read.parquet(f"{base}/archive_objects.parquet"), spark.read.parquet(f"{base}/measurement_lines.parquet")
