"""Jobs over the archive listing and object content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probelake.operators import archive_stats
from probelake.operators.filters import filter_keys as filter_keys_op
from probelake.plans.common import Warehouse
from probelake.sources import archive

LIST_PREFIX = "autoclaved/jsonl/2024-01-0"
READ_PREFIX = "autoclaved/jsonl/2024-01-1"


def list_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed key starting with the prefix of the first nine days of January 2024."""
    return archive.list_objects(Warehouse(spark, folder).listing, LIST_PREFIX)


def list_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed key tagged with each configured shard whose prefix it starts with."""
    wh = Warehouse(spark, folder)
    return archive.list_shards(wh.listing, wh.shards)


def filter_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Listed keys under the archive root whose relative text names a wanted test."""
    wh = Warehouse(spark, folder)
    return filter_keys_op(wh.listing, wh.wanted).select("key")


def read_object_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every object listed under the 2024-01-1 prefix, verbatim and without de-duplication."""
    wh = Warehouse(spark, folder)
    keys = archive.list_objects(wh.listing, READ_PREFIX)
    return archive.read_object_lines(keys, wh.listing, wh.lines)


def key_layout_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Layout parts of every key under the archive root, with a validity flag."""
    return archive_stats.key_layout_parse(Warehouse(spark, folder).listing)


def object_size_by_day_test(spark: SparkSession, folder: str) -> DataFrame:
    """Object counts and byte totals per day folder and the test named in each key."""
    return archive_stats.object_size_by_day_test(Warehouse(spark, folder).listing)


def late_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Objects uploaded after their folder's day, and the largest upload delay, per day folder."""
    return archive_stats.late_uploads(Warehouse(spark, folder).listing)


def shard_volume_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Objects, bytes and wanted-test objects under each configured shard prefix."""
    wh = Warehouse(spark, folder)
    return archive_stats.shard_volume_summary(wh.listing, wh.shards, wh.wanted)


def top_objects_by_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 objects with the most lines, to see skew before reading."""
    return archive_stats.top_objects_by_lines(Warehouse(spark, folder).lines, 20)


def listing_content_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Listed sizes against the bytes of each object's lines, and lines of unlisted objects."""
    wh = Warehouse(spark, folder)
    return archive_stats.listing_content_reconciliation(wh.listing, wh.lines)


def glob_missed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per day folder and keyword, the files the timestamped glob skips and their lines."""
    wh = Warehouse(spark, folder)
    return archive_stats.glob_missed_files(wh.listing, wh.lines, wh.keywords)
