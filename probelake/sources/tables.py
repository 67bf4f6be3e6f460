"""Named Parquet tables of a measurement warehouse folder.

A folder holds one ``<name>.parquet`` per table:

* ``measurements``: nested measurement records loaded by earlier batches (``batch_id``).
* ``measurement_lines``: raw landing-zone lines ``(object_key, line_no, line)``.
* ``archive_objects``: the landing-zone listing ``(key, size_bytes, last_modified)``.
* ``key_manifests``: saved key lists ``(shard, key)``.
* ``test_catalog``: ``(test_name, glob_keyword, wanted, schema_name)``.
* ``prefix_shards``: ``(shard, prefix_root)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a warehouse folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def measurements(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "measurements")


def measurement_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "measurement_lines")


def arrived_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw lines with the time at which each reached the landing zone."""
    return measurement_lines(spark, folder).join(read_table(spark, folder, "line_arrivals"), ["object_key", "line_no"])


def archive_objects(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archive_objects")


def key_manifests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "key_manifests")


def test_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "test_catalog")


def prefix_shards(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prefix_shards")


def _distinct_values(df: DataFrame, column: str) -> list:
    """Distinct values of a configuration column, such as the test names."""
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)


def wanted_test_names(catalog: DataFrame) -> list[str]:
    """Names of the tests the count job keeps (``wanted`` true) from a test catalog."""
    return _distinct_values(catalog.where(F.col("wanted")), "test_name")


def glob_keywords(catalog: DataFrame) -> list[str]:
    """File-name glob keywords of a test catalog."""
    return _distinct_values(catalog, "glob_keyword")
