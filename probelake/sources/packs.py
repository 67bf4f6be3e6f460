"""Pack many small objects into few large files, and restore any of them.

A pack is an uncompressed text file that holds whole objects of one folder, one after the other. The index tells for
every object the pack, its first byte there, its size and its digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probelake.session import work_dir
from probelake.sources.archive import filesystem

PACK_BYTES = 128 << 20
# Objects that one task deals to packs.
OBJECTS_PER_TASK = 100_000
READ_BYTES = 8 << 20
INDEX = "object_key string, pack string, start long, size_bytes long, sha256 string"


def fill_packs(rows: pd.DataFrame, half: int) -> pd.DataFrame:
    """Deal rows (``size_bytes`` up to ``half`` each) to packs in order; a pack is closed once it is half full, so only the last isn't."""
    packs, number, held = [], 0, 0
    for size in rows["size_bytes"]:
        packs.append(number)
        held += size
        if held >= half:
            number, held = number + 1, 0
    return rows.assign(number=packs, full=[x < number for x in packs])


def placed_objects(content: DataFrame, pack_bytes: int) -> DataFrame:
    """``(object_key, size_bytes, pack, start)`` with packs numbered over all folders.

    Objects over half a pack get their own. The others are dealt by many tasks, and the one pack that each task
    leaves less than half full is dealt again with those of the other tasks of its folder.
    """
    work_dir(content.sparkSession)
    half = pack_bytes // 2
    size = F.sum(F.octet_length("line") + 1).alias("size_bytes")
    objects = content.groupBy("object_key").agg(size).withColumn("folder", F.regexp_extract("object_key", "(?s)^(.*)/", 1)).checkpoint()
    tasks = F.lit(objects.count() // OBJECTS_PER_TASK + 1)
    small = objects.where(F.col("size_bytes") <= half).withColumn("task", F.pmod(F.xxhash64("object_key"), tasks))
    row = "folder string, task long, size_bytes long, number long, full boolean"

    def deal(rows: pd.DataFrame) -> pd.DataFrame:
        return fill_packs(rows.sort_values("object_key"), half)

    def deal_rest(rows: pd.DataFrame) -> pd.DataFrame:
        return fill_packs(rows.sort_values("task"), half)

    dealt = small.groupBy("folder", "task").applyInPandas(deal, f"object_key string, {row}").checkpoint()
    rest = dealt.where("not full").groupBy("folder", "task").agg(F.sum("size_bytes").alias("size_bytes"))
    rest = rest.groupBy("folder").applyInPandas(deal_rest, row).select("folder", "task", F.col("number").alias("shared"))
    joined = dealt.join(rest, ["folder", "task"], "left")
    shared = F.when(~F.col("full"), F.col("shared"))
    place = F.struct("folder", F.when(shared.isNull(), F.col("task")).alias("task"), F.coalesce(shared, "number").alias("number"), F.lit("").alias("alone"))
    alone = F.struct("folder", F.lit(None).cast("long").alias("task"), F.lit(None).cast("long").alias("number"), F.col("object_key").alias("alone"))
    placed = joined.select("object_key", "size_bytes", place.alias("place")).unionByName(
        objects.where(F.col("size_bytes") > half).select("object_key", "size_bytes", alone.alias("place"))
    )
    placed = placed.withColumn("place", F.to_json("place")).checkpoint()
    packs = placed.select("place").distinct().withColumn("pack", F.monotonically_increasing_id()).checkpoint()
    before = Window.partitionBy("pack").orderBy("object_key").rowsBetween(Window.unboundedPreceding, -1)
    return placed.join(packs, "place").select("object_key", "size_bytes", "pack", F.coalesce(F.sum("size_bytes").over(before), F.lit(0)).alias("start"))


def read_range(root: str, pack: str, start: int, size: int) -> Iterator[bytes]:
    """The bytes of one object, read from its pack in pieces."""
    files, base = filesystem(root)
    with files.open_input_file(f"{base}/{pack}") as file:
        file.seek(start)
        while size > 0:
            data = file.read(min(size, READ_BYTES))
            if not data:
                raise EOFError(f"{pack} ends before byte {start + size}")
            size -= len(data)
            yield data


def pack_objects(content: DataFrame, root: str, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """Write the objects of ``content (object_key, line_no, line)`` to packs and their index under ``root``; returns the index.

    An object's bytes are its lines in order, each with a newline. No pack mixes folders or is larger than ``pack_bytes``,
    unless it holds a single larger object, and per folder at most one is less than half full. A rerun
    replaces packs and index. Digests are taken from the packs as written.
    """
    spark = content.sparkSession
    placed = placed_objects(content, pack_bytes).checkpoint()
    lines = content.join(placed, "object_key").select("line", "pack", "start", "line_no")
    ordered = lines.repartition("pack").sortWithinPartitions("pack", "start", "line_no").select("line", "pack")
    ordered.write.mode("overwrite").partitionBy("pack").text(f"{root}/packs")
    name = F.regexp_extract("path", "(packs/pack=[0-9]+/[^/]+)$", 1)
    files = spark.read.format("binaryFile").load(f"{root}/packs").select("pack", name.alias("file"))
    wanted = placed.join(files.withColumn("pack", F.col("pack").cast("long")), "pack").select("object_key", F.col("file").alias("pack"), "start", "size_bytes")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = []
            for row in batch.select(["pack", "start", "size_bytes"]).to_pylist():
                sha = hashlib.sha256()
                for data in read_range(root, row["pack"], row["start"], row["size_bytes"]):
                    sha.update(data)
                digests.append(sha.hexdigest())
            yield batch.append_column("sha256", pa.array(digests, pa.string()))

    by_pack = wanted.repartition("pack", "start").sortWithinPartitions("pack", "start")
    by_pack.mapInArrow(digest, INDEX).write.mode("overwrite").parquet(f"{root}/index")
    return read_pack_index(spark, root)


def read_pack_index(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(f"{root}/index")


def restore_object(spark: SparkSession, root: str, object_key: str) -> Iterator[bytes]:
    """The bytes of one packed object, in pieces, from index and pack alone."""
    row = read_pack_index(spark, root).where(F.col("object_key") == object_key).first()
    if row is None:
        raise KeyError(object_key)
    return read_range(root, row["pack"], row["start"], row["size_bytes"])
