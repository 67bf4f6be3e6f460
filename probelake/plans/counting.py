"""The count job and its variants: how many measurements of the wanted tests the archive holds.

Plan shape, chosen for very large archives: the key filter runs on the content's
``object_key`` inside the Parquet scan (prefix and substring predicates are pushed down),
lines are parsed and counted per object with map-side partial aggregation, and only those
per-object counts are joined with the distinct filtered listing keys. Lines never cross a shuffle,
so an object holding a large share of all lines costs one row in the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.functions.keys import key_names_wanted_test
from probelake.operators.aggregates import DAILY_KEYS
from probelake.operators.filters import filter_keys, filter_tests
from probelake.operators.reports import head_report
from probelake.plans.common import Warehouse
from probelake.schemas import ARCHIVE_ROOT, BASE_SCHEMA
from probelake.session import run_dir
from probelake.sources.archive import list_objects, restrict_to_objects
from probelake.sources.scans import parse_measurements

COUNT_PREFIX = "autoclaved/jsonl/2024-"


def selected_keys(listing: DataFrame, prefix: str, names: Sequence[str], root: str = ARCHIVE_ROOT) -> DataFrame:
    """Listed keys under ``prefix`` that pass the loose key filter."""
    return filter_keys(list_objects(listing, prefix), names, root=root)


def wanted_rows_per_object(
    content: DataFrame, names: Sequence[str], groups: Sequence[str] = (), key_condition=None
) -> DataFrame:
    """Rows of wanted tests per object (and ``groups``), counted map-side as ``n``."""
    lines = content if key_condition is None else content.where(key_condition)
    rows = filter_tests(parse_measurements(lines, BASE_SCHEMA, keep=["object_key"]), names)
    return rows.groupBy("object_key", *groups).agg(F.count(F.lit(1)).alias("n"))


def count_wanted_in(listing: DataFrame, content: DataFrame, names: Sequence[str], prefix: str = COUNT_PREFIX,
                    root: str = ARCHIVE_ROOT, groups: Sequence[str] = ()) -> DataFrame:
    """Per-object wanted-row counts restricted to the listed, selected objects."""
    keys = selected_keys(listing, prefix, names, root).select(F.col("key").alias("object_key"))
    cond = F.col("object_key").startswith(prefix) & key_names_wanted_test("object_key", names, root)
    per_obj = wanted_rows_per_object(content, names, groups, cond)
    return restrict_to_objects(per_obj, keys)


def count_wanted_measurements(
    spark: SparkSession, folder: str, prefix: str = COUNT_PREFIX, tests: Sequence[str] | None = None
) -> DataFrame:
    """Count wanted-test measurements in the archive objects under a prefix whose key names a wanted test."""
    wh = Warehouse(spark, folder)
    per_obj = count_wanted_in(wh.listing, wh.lines, tests or wh.wanted, prefix)
    return per_obj.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"))


def daily_test_counts_report(
    spark: SparkSession, folder: str, n: int = 100, prefix: str = COUNT_PREFIX, tests: Sequence[str] | None = None
) -> DataFrame:
    """First ``n`` (bucket date, test) groups of the counted rows, sorted by date (NULL first) then test."""
    wh = Warehouse(spark, folder)
    per_obj = count_wanted_in(wh.listing, wh.lines, tests or wh.wanted, prefix, groups=DAILY_KEYS)
    daily = per_obj.groupBy(*DAILY_KEYS).agg(F.sum("n").cast("bigint").alias("count"))
    return head_report(daily, n, list(DAILY_KEYS))


def manifest_driven_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count wanted-test rows in the objects named by saved manifests, each distinct key read once.

    Keys missing from the listing are skipped and written as a side output (one key per line)
    under the job's run folder.
    """
    wh = Warehouse(spark, folder)
    keys = wh.manifests.select("key").distinct()
    listed = wh.listing.select("key", F.lit(True).alias("_listed"))
    status = keys.join(listed, "key", "left")
    status.where(F.col("_listed").isNull()).select("key").write.mode("overwrite").text(
        run_dir(spark, "manifest_driven_count") + "/missing_keys"
    )
    named = wh.lines.join(keys.withColumnRenamed("key", "object_key"), "object_key", "left_semi")
    per_obj = wanted_rows_per_object(named, wh.wanted).withColumnRenamed("object_key", "key")
    joined = status.join(per_obj, "key", "left")
    return joined.agg(
        F.count_if(F.col("_listed").isNotNull()).alias("keys_read"),
        F.count_if(F.col("_listed").isNull()).alias("keys_missing"),
        F.coalesce(F.sum(F.when(F.col("_listed").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("row_count"),
    )

