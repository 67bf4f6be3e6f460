"""Statistics over the archive listing and object content, used to plan and audit reads.

Content is always reduced to one row per object (partial aggregation, map-side) before it
meets the listing, so a skewed object with very many lines is never shuffled line by line.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.functions.json_lines import is_blank
from probelake.functions.keys import (
    KEY_LAYOUT_PATTERN,
    file_name,
    folder_date,
    folder_text,
    key_test_segment,
    names_any_substring,
    relative_key,
    under_root,
)
from probelake.functions.time import utc_date
from probelake.operators.reports import top_ranked
from probelake.schemas import ARCHIVE_ROOT
from probelake.sources.archive import keys_of_shards


def key_layout_parse(listing: DataFrame, root: str = ARCHIVE_ROOT) -> DataFrame:
    """Split keys under ``root`` into their layout parts; keys breaking the layout get NULL parts."""
    keys = listing.where(under_root("key", root)).select("key")
    valid = F.col("key").rlike(KEY_LAYOUT_PATTERN)

    def part(i: int):
        return F.when(valid, F.regexp_extract("key", KEY_LAYOUT_PATTERN, i))

    stamp = part(2)
    file_stamp = F.try_make_timestamp(
        stamp.substr(1, 4).cast("int"),
        stamp.substr(5, 2).cast("int"),
        stamp.substr(7, 2).cast("int"),
        stamp.substr(10, 2).cast("int"),
        stamp.substr(12, 2).cast("int"),
        F.when(stamp.substr(14, 2) < "60", stamp.substr(14, 2)).cast("decimal(16,6)"),
        F.lit("UTC"),
    )
    return keys.select(
        "key",
        valid.alias("valid"),
        F.try_to_date(part(1), "yyyy-MM-dd").alias("folder_date"),
        file_stamp.alias("file_stamp"),
        part(3).alias("country"),
        part(4).alias("asn"),
        part(5).alias("test_name"),
        part(6).alias("report_id"),
    )


def object_size_by_day_test(listing: DataFrame, root: str = ARCHIVE_ROOT) -> DataFrame:
    """Objects, bytes, largest object and zero-byte objects per day folder and test named in the key."""
    rel = relative_key("key", root)
    objs = listing.where(under_root("key", root) & rel.rlike(r"^[^/]*/[^/]*$")).select(
        folder_date("key", root).alias("folder_date"),
        key_test_segment(file_name("key")).alias("key_test"),
        "size_bytes",
    )
    return objs.groupBy("folder_date", "key_test").agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("size_bytes").alias("max_bytes"),
        F.count_if(F.col("size_bytes") == 0).alias("zero_byte_objects"),
    )


def late_uploads(listing: DataFrame, root: str = ARCHIVE_ROOT) -> DataFrame:
    """Per day folder: objects, objects uploaded after the folder's day, and the largest delay in days."""
    objs = listing.where(under_root("key", root)).select(
        folder_date("key", root).alias("folder_date"), utc_date("last_modified").alias("upload_day")
    ).where(F.col("folder_date").isNotNull())
    delay = F.datediff("upload_day", "folder_date")
    return objs.groupBy("folder_date").agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_if(delay > 0).alias("late_objects"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def shard_volume_summary(listing: DataFrame, shards: DataFrame, test_names: Iterable[str]) -> DataFrame:
    """Objects, bytes, empty objects and wanted-test objects under each shard prefix (every shard listed)."""
    below = F.substr("key", F.length("prefix_root") + 1)
    sized = keys_of_shards(listing.select("key", "size_bytes"), shards).withColumn(
        "_wanted", names_any_substring(below, list(test_names))
    )
    agg = sized.groupBy("shard").agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size_bytes").alias("total_bytes"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_objects"),
        F.count_if(F.col("_wanted")).alias("wanted_objects"),
        F.sum(F.when(F.col("_wanted"), F.col("size_bytes"))).alias("wanted_bytes"),
    )
    all_shards = shards.select("shard").distinct()
    out = all_shards.join(agg, "shard", "left")
    return out.select(
        "shard",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
          ("objects", "total_bytes", "empty_objects", "wanted_objects", "wanted_bytes")],
    )


def object_line_stats(content: DataFrame) -> DataFrame:
    """Lines and bytes (UTF-8 length plus one line break) per object."""
    return content.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + 1).alias("bytes"),
    )


def top_objects_by_lines(content: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` objects with the most lines, ranked by lines then key."""
    order = [F.desc("lines"), F.asc("object_key")]
    return top_ranked(object_line_stats(content), n, order).select(
        F.col("rank").cast("int").alias("rank"), "object_key", "lines", "bytes"
    )


def listing_content_reconciliation(listing: DataFrame, content: DataFrame, root: str = ARCHIVE_ROOT) -> DataFrame:
    """Compare listed sizes with the bytes of the lines; find lines of unlisted objects."""
    stats = object_line_stats(content).select(F.col("object_key").alias("key"), F.col("bytes").alias("_lb"))
    listed = listing.select("key", "size_bytes")
    both = listed.join(stats, "key", "full_outer").where(under_root("key", root) | F.col("_lb").isNotNull())
    line_bytes = F.coalesce(F.col("_lb"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("size_bytes").isNull(), F.lit("unlisted"))
        .when((F.col("size_bytes") == 0) & F.col("_lb").isNull(), F.lit("empty"))
        .when((F.col("size_bytes") > 0) & F.col("_lb").isNull(), F.lit("no_lines"))
        .when(F.col("size_bytes") == line_bytes, F.lit("match"))
        .otherwise(F.lit("size_mismatch"))
    )
    return both.select("key", status.alias("status"), F.col("size_bytes").alias("listed_bytes"), line_bytes.alias("line_bytes"))


def glob_missed_files(listing: DataFrame, content: DataFrame, keywords: Iterable[str], root: str = ARCHIVE_ROOT) -> DataFrame:
    """Per day folder and keyword: files of the day glob, those the timestamped glob keeps, and lines it misses.

    The day glob is ``<root><D>/*-<K>*-0.2.0-probe.json``; the timestamped glob puts
    ``<D without dashes>T????`` in front. Every key is matched against all keywords with
    literal patterns in one pass; line counts are reduced per object before the join.
    """
    kws = sorted({k for k in keywords if k is not None})
    if not kws:
        return listing.sparkSession.createDataFrame(
            [], "folder_date date, keyword string, files_all bigint, files_time_glob bigint, lines_missed bigint"
        )
    rel = relative_key("key", root)
    objs = listing.where(under_root("key", root) & rel.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}/[^/]*$")).select(
        "key", folder_text("key", root).alias("_day"), file_name("key").alias("_name")
    ).where(F.try_to_date("_day", "yyyy-MM-dd").isNotNull())

    def tail(k: str) -> str:
        return "^[^/]*-" + re.escape(k) + r"[^/]*-0\.2\.0-probe\.json$"

    # The day's stamp, a T and four more characters.
    stamped = F.col("_name").startswith(F.concat(F.regexp_replace("_day", "-", ""), F.lit("T"))) & (
        F.length("_name") >= 13
    )
    all_kw = F.array_compact(F.array(*[F.when(F.col("_name").rlike(tail(k)), F.lit(k)) for k in kws]))
    per_key = objs.select("key", "_day", all_kw.alias("_all"), stamped.alias("_kept")).select(
        "key",
        F.to_date("_day", "yyyy-MM-dd").alias("folder_date"),
        F.explode("_all").alias("keyword"),
        "_kept",
    )
    nonblank = content.groupBy("object_key").agg(F.count_if(~is_blank("line")).alias("_lines"))
    joined = per_key.join(nonblank, per_key["key"] == nonblank["object_key"], "left")
    return joined.groupBy("folder_date", "keyword").agg(
        F.count(F.lit(1)).alias("files_all"),
        F.count_if(F.col("_kept")).alias("files_time_glob"),
        F.coalesce(F.sum(F.when(~F.col("_kept"), F.col("_lines"))), F.lit(0)).cast("bigint").alias("lines_missed"),
    )
