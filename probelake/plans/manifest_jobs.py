"""Key manifest jobs: writing, auditing and refreshing saved key lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.functions.keys import key_names_wanted_test, shard_of
from probelake.plans.common import Warehouse
from probelake.schemas import ARCHIVE_ROOT
from probelake.session import run_dir
from probelake.sources.archive import wanted_in_shards
from probelake.sources.sinks import read_key_manifests
from probelake.sources.sinks import write_key_manifests as write_key_manifests_op

REFRESH_PREFIX = "autoclaved/jsonl/2024-"


def shard_manifest_keys(listing: DataFrame, shards: DataFrame, test_names: list[str]) -> DataFrame:
    """``(shard, key)`` of every listed key under a shard prefix that names a wanted test."""
    return wanted_in_shards(listing, shards, test_names)


def write_key_manifests(
    spark: SparkSession, folder: str, tests: Sequence[str] | None = None, target: str | None = None
) -> DataFrame:
    """Write one text manifest per configured shard and return the manifests as read back."""
    wh = Warehouse(spark, folder)
    path = run_dir(spark, "write_key_manifests", target) + "/manifests"
    write_key_manifests_op(shard_manifest_keys(wh.listing, wh.shards, tests or wh.wanted), path, mode="overwrite")
    return read_key_manifests(spark, path)


def manifest_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard: manifest rows, distinct keys, keys written more than once, and the most copies of one key."""
    per_key = Warehouse(spark, folder).manifests.groupBy("shard", "key").agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy("shard").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_n") > 1).alias("repeated_keys"),
        F.max("_n").alias("max_copies"),
    )


def stale_manifest_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest (shard, key) pairs whose object is no longer listed, with how often each was written."""
    wh = Warehouse(spark, folder)
    per_pair = wh.manifests.groupBy("shard", "key").agg(F.count(F.lit(1)).alias("written"))
    return per_pair.join(wh.listing.select("key"), "key", "left_anti").select("shard", "key", "written")


def refresh_candidates(listing: DataFrame, test_names: list[str], prefix: str = REFRESH_PREFIX,
                       root: str = ARCHIVE_ROOT) -> DataFrame:
    """``(shard, key)`` of listed keys under ``prefix`` that name a wanted test; shard = first nine characters."""
    keys = listing.where(F.col("key").startswith(prefix) & key_names_wanted_test("key", test_names, root))
    return keys.select(shard_of("key", root).alias("shard"), "key")


def _saved(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return read_key_manifests(spark, path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def refresh_manifests(candidates: DataFrame, existing: DataFrame, manifest_path: str) -> DataFrame:
    """Append to ``manifest_path`` only the candidates not yet in ``existing`` nor already appended there.

    The manifests themselves record progress: a stopped run repeated later skips what it had
    written, so each key lands once. The new rows are checkpointed before the append, so the
    returned table is exactly what this run wrote.
    """
    spark = candidates.sparkSession
    new = candidates.select("shard", "key").distinct().join(existing.select("shard", "key"), ["shard", "key"], "left_anti")
    saved = _saved(spark, manifest_path)
    if saved is not None:
        new = new.join(saved, ["shard", "key"], "left_anti")
    run_dir(spark, "manifest_refresh")
    new = new.checkpoint()
    write_key_manifests_op(new, manifest_path, mode="append")
    return new


def incremental_manifest_refresh(
    spark: SparkSession, folder: str, prefix: str = REFRESH_PREFIX, tests: Sequence[str] | None = None, target: str | None = None
) -> DataFrame:
    """Keys listed since the saved manifests, appended to a manifest folder; the appended rows."""
    wh = Warehouse(spark, folder)
    path = run_dir(spark, "incremental_manifest_refresh", target) + "/manifests"
    return refresh_manifests(refresh_candidates(wh.listing, tests or wh.wanted, prefix), wh.manifests, path)
