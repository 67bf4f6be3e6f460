"""A Parquet table split by id, so that a merge reads and rewrites only the parts its ids fall in.

The table lies in folders ``parts=<count>/part=<number>``; a row's part follows from its id. The count is
set when the table is first written and read from the folder names afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.sources.sinks import write_partitioned_table

LEAST_PARTS = 16
ROWS_PER_PART = 5_000_000
FOLDERS = ["parts", "part"]


def part_of(id_col: str, parts: int | Column) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(parts)).cast("int")


def table_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def read_id_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(*FOLDERS)


def write_id_table(rows: DataFrame, path: str, parts: int, id_col: str = "id") -> None:
    """Write ``rows`` as the whole content of every part that they fall in; other parts stay as they are."""
    write_partitioned_table(rows.withColumns({"parts": F.lit(parts), "part": part_of(id_col, parts)}), path, FOLDERS)


def merge_into_id_table(
    changes: DataFrame, path: str, merge: Callable[[DataFrame, DataFrame], DataFrame], id_col: str = "id"
) -> list[int]:
    """Merge ``changes`` into the table at ``path``; returns the numbers of the parts rewritten.

    ``merge(stored, changes)`` gives the new rows of the parts that hold ids of ``changes``; it gets the stored
    rows of those parts only. ``changes`` is computed twice, so store it first if that is costly.
    A part is replaced as a whole when its new files are complete. A merge that stops half way
    can be repeated.
    """
    spark = changes.sparkSession
    stored = spark.read.parquet(path)
    parts = stored.select("parts").first()["parts"]
    # At most one number per part reaches Spark's driver.
    touched = sorted(r["part"] for r in changes.select(part_of(id_col, parts).alias("part")).distinct().collect())
    if touched:
        inside = stored.where(F.col("part").isin(touched)).drop(*FOLDERS)
        write_id_table(merge(inside, changes), path, parts, id_col)
    return touched


def parts_for(rows: int) -> int:
    return max(LEAST_PARTS, rows // ROWS_PER_PART)
