"""Writers and their read-back: key manifests, headerless CSV reports, partitioned tables."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelake.sources.archive import filesystem

# Characters that Spark escapes in the names of partition folders.
UNSAFE = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_key_manifests(keys: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Save ``(shard, key)`` rows as one text manifest per shard (``shard=<value>/part-*``).

    ``overwrite`` replaces only the shards present in ``keys`` (dynamic partition overwrite)
    and leaves other shards' manifests alone; ``append`` adds files next to the old ones.
    """
    (
        keys.select("key", "shard")
        .hint("rebalance", "shard")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("shard")
        .text(path)
    )


def read_key_manifests(spark: SparkSession, path: str) -> DataFrame:
    """Read manifests back as ``(shard, key)`` with the shard kept as text."""
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("shard", T.StringType())])
    df = spark.read.schema(schema).text(path)
    return df.select("shard", df["value"].alias("key"))


def write_report_csv(df: DataFrame, path: str) -> None:
    """Overwrite a folder with the report as headerless CSV parts; no old part survives."""
    df.write.mode("overwrite").options(header=False, **KEEP_SPACES).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headerless CSV report back with its column names and types (empty text reads as NULL)."""
    return spark.read.schema(schema).options(header=False, multiLine=True, **KEEP_SPACES).csv(path)


def write_partitioned_table(df: DataFrame, path: str, partition_by: list[str], mode: str = "overwrite") -> None:
    """Write Parquet partitioned by ``partition_by``; a rerun replaces only the partitions it writes.

    Rows are rebalanced on the partition columns: adaptive execution groups each value's rows
    into few tasks (few files per folder) and splits a hot value over several tasks, so one
    large partition value never lands whole in one task.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def folder_name(key: str) -> str:
    """The folder of the partition ``object_key=<key>`` as Spark's writers name it."""
    return f"object_key={UNSAFE.sub(lambda m: f'%{ord(m[0]):02X}', key) or '__HIVE_DEFAULT_PARTITION__'}"


def write_object_lines(lines: DataFrame, path: str) -> None:
    """Write ``(object_key, line_no, line)`` as one text file per object, its lines in order, in a folder ``object_key=<key>``.

    Objects are many and small, so tasks write the files in place: Spark's own writer would
    move each of them again, all in its driver.
    """
    # A key that can't be NULL keeps the writer from sorting again by key alone.
    keyed = lines.select("line", F.coalesce("object_key", F.lit("")).alias("object_key"), "line_no")
    # Writing no rows replaces the files of an earlier run.
    keyed.limit(0).select("line", "object_key").write.mode("overwrite").partitionBy("object_key").text(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = filesystem(path)
        rows = ((k, x) for b in batches for k, x in zip(b["object_key"], b["line"].cast(pa.binary()), strict=True))
        for key, group in groupby(rows, lambda row: row[0].as_py()):
            folder = f"{base}/{folder_name(key)}"
            files.create_dir(folder)
            with files.open_output_stream(f"{folder}/part-0.txt") as file:
                for _, line in group:
                    file.write(line.as_py() + b"\n")
        yield from ()

    ordered = keyed.repartition("object_key").sortWithinPartitions("object_key", "line_no")
    ordered.mapInArrow(write, "object_key string").write.format("noop").mode("overwrite").save()
