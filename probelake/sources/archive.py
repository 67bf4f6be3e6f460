"""The object archive as tables: listing, shard listing and object content.

An archive is seen through two DataFrames:

* a **listing** ``(key, size_bytes, last_modified)``, one row per object, and
* **content** ``(object_key, line_no, line)``, one row per physical line.

They come either from warehouse tables (``archive_objects`` and ``measurement_lines``) or,
for an archive kept as files, from :func:`list_files` and :func:`read_object_files`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelake.functions.keys import names_any_substring, relative_key

CONTENT_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def list_objects(listing: DataFrame, prefix: str) -> DataFrame:
    """Every listed key starting with ``prefix``; a prefix is a string, not a folder."""
    return listing.where(F.col("key").startswith(prefix)).select("key")


def list_shards(listing: DataFrame, shards: DataFrame, with_listing: bool = False) -> DataFrame:
    """``(shard, key)`` for every key under ``prefix_root + shard`` of each shard row.

    Overlapping shards repeat a key. Instead of a nested-loop join of keys and prefixes, each
    key is expanded into its prefixes of the configured prefix lengths and equi-joined with the
    shard table, so the work stays one pass over the listing.
    """
    keep = ["key", "size_bytes", "last_modified"] if with_listing else ["key"]
    return keys_of_shards(listing.select(*keep), shards).select("shard", *keep)


def keys_of_shards(listing: DataFrame, shards: DataFrame) -> DataFrame:
    """``listing`` with ``shard`` and ``prefix_root`` of each shard row whose prefix a key has."""
    table = (
        shards.where(F.col("shard").isNotNull() & F.col("prefix_root").isNotNull())
        .select(F.concat("prefix_root", "shard").alias("prefix"), "shard", "prefix_root")
        .distinct()
    )
    lengths = sorted(r[0] for r in table.select(F.length("prefix")).distinct().collect())
    cuts = F.array(*[F.col("key").substr(1, n) for n in lengths]).cast("array<string>")
    return listing.withColumn("prefix", F.explode(F.array_distinct(cuts))).join(table, "prefix").drop("prefix")


def wanted_in_shards(listing: DataFrame, shards: DataFrame, test_names: list[str]) -> DataFrame:
    """``(shard, key)`` of each shard's keys whose text after the shard's own prefix root names a wanted test."""
    found = keys_of_shards(listing.select("key"), shards)
    below = F.substr("key", F.length("prefix_root") + 1)
    return found.where(names_any_substring(below, test_names)).select("shard", "key")


def read_object_lines(keys: DataFrame, listing: DataFrame, content: DataFrame) -> DataFrame:
    """One row per line of every object in ``keys`` (column ``key``), without de-duplication.

    A key that is not in the listing fails the job when it runs, as a missing object would.
    A key given twice yields its lines twice.
    """
    listed = listing.select(F.col("key").alias("_listed")).distinct()
    checked = keys.select("key").join(listed, F.col("key") == F.col("_listed"), "left").where(
        F.when(F.col("_listed").isNull(), F.raise_error(F.concat(F.lit("object not found: "), F.col("key")))).otherwise(
            F.lit(True)
        )
    )
    return checked.join(content, checked["key"] == content["object_key"]).select(
        checked["key"], content["line_no"], content["line"]
    )


def restrict_to_objects(per_object: DataFrame, keys: DataFrame, key_col: str = "object_key") -> DataFrame:
    """Keep rows of a per-object aggregate whose object is in ``keys`` (a one-column key table).

    An inner join with the distinct keys rather than a semi-join: the optimizer would push a
    semi-join below the aggregation and join raw rows, while this keeps the join on the
    already reduced per-object rows.
    """
    distinct = keys.select(F.col(keys.columns[0]).alias(key_col)).distinct()
    return per_object.join(distinct, key_col)


def listed_content(listing_keys: DataFrame, content: DataFrame) -> DataFrame:
    """Content rows of the objects in a key table, each object once (semi-join)."""
    return content.join(listing_keys.select(F.col("key").alias("object_key")).distinct(), "object_key", "left_semi")


# ---------------------------------------------------------------------------------------------
# Archives kept as files (local, HDFS or object-store URIs).


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Listing of the files under ``root`` whose relative key starts with ``prefix``.

    Uses the binary-file source with only path, length and modification time selected, so
    no content is read. Spark's listing skips names starting with ``_`` or ``.``. No match
    gives an empty listing rather than an error.
    """
    base = root.rstrip("/") + "/"
    schema = "key string, size_bytes bigint, last_modified timestamp"
    pattern = base + glob_escape(prefix) + "*"
    try:
        raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(pattern)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
    # Paths come back fully qualified (``file:/...``, ``s3a://bucket/...``); cut at the root's path.
    from urllib.parse import unquote, urlsplit

    root_path = unquote(urlsplit(base).path) or base
    start = F.instr(F.col("path"), F.lit(root_path)) + F.lit(len(root_path))
    return raw.select(
        F.col("path").substr(start, F.lit(1 << 30)).alias("key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
    ).where(F.col("key").startswith(prefix))


def glob_escape(text: str) -> str:
    """Escape Hadoop glob characters so ``text`` matches itself."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", text)


_LINE_BREAK = re.compile(rb"\r\n|\r|\n")


def iter_lines(stream, chunk_bytes: int = 8 << 20) -> Iterator[bytes]:
    """Lines of a byte stream split on LF, CR and CRLF only (never on U+2028), read in chunks.

    A final line break ends the last line rather than starting an empty one. Memory stays
    bounded by the chunk size plus the longest line, whatever the object size.
    """
    carry = b""
    while True:
        chunk = stream.read(chunk_bytes)
        if not chunk:
            break
        data = carry + chunk
        # A CR at the very end may be the first half of a CRLF split across chunks.
        hold_cr = data.endswith(b"\r")
        if hold_cr:
            data = data[:-1]
        parts = _LINE_BREAK.split(data)
        carry = parts.pop() + (b"\r" if hold_cr else b"")
        yield from parts
    if carry.endswith(b"\r"):
        carry = carry[:-1]
        yield carry
    elif carry:
        yield carry


def filesystem(root: str):
    """A pyarrow file system and base path for a root URI or plain local path."""
    from urllib.parse import quote, unquote, urlsplit

    import pyarrow.fs as pafs

    parts = urlsplit(root)
    if parts.scheme in ("", "file"):
        return pafs.LocalFileSystem(), unquote(parts.path) if parts.scheme else root
    fs, path = pafs.FileSystem.from_uri(quote(root, safe=":/@"))
    return fs, unquote(path)


def read_object_files(keys: DataFrame, root: str, partitions: int | None = None, batch_lines: int = 10_000) -> DataFrame:
    """Open each object of a key table on the executors and emit ``(key, line_no, line)``.

    Keys are spread over ``partitions`` tasks; each task holds one file-system handle and
    emits Arrow batches of at most ``batch_lines`` lines, reading each object in bounded
    chunks, so a very large object streams through without being held in memory. A missing
    object fails the task, and so the job. Text is decoded as UTF-8.
    """
    base = root.rstrip("/")

    def read(batches: Iterator) -> Iterator:
        import pyarrow as pa

        fs, path = filesystem(base)

        def emit(key: str, first: int, chunk: list[bytes]):
            return pa.RecordBatch.from_pydict(
                {
                    "key": [key] * len(chunk),
                    "line_no": pa.array(range(first, first + len(chunk)), pa.int32()),
                    "line": [c.decode("utf-8") for c in chunk],
                }
            )

        for batch in batches:
            for key in batch.column("key").to_pylist():
                with fs.open_input_stream(f"{path}/{key}") as f:
                    chunk: list[bytes] = []
                    first = 1
                    for line in iter_lines(f):
                        chunk.append(line)
                        if len(chunk) == batch_lines:
                            yield emit(key, first, chunk)
                            first += len(chunk)
                            chunk = []
                    if chunk:
                        yield emit(key, first, chunk)

    src = keys.select("key")
    if partitions:
        src = src.repartition(partitions)
    return src.mapInArrow(read, CONTENT_SCHEMA)


def line_start(file, position: int, chunk_bytes: int = 1 << 16) -> int:
    """The first position from ``position`` on at which a line of an open file begins."""
    if position == 0:
        return 0
    at = position - 1
    file.seek(at)
    while chunk := file.read(chunk_bytes):
        found = chunk.find(b"\n")
        if found >= 0:
            return at + found + 1
        at += len(chunk)
    return at


def read_listed_lines(listing: DataFrame, root: str, block_bytes: int = 128 << 20, batch_lines: int = 10_000) -> DataFrame:
    """``(key, line)`` of every object of a listing ``(key, size_bytes)``, whatever its name.

    Large objects are read in blocks by several tasks; a line belongs to the block in which it
    begins. An object that can't be opened, an empty one included, fails the job. Bytes that aren't
    UTF-8 are replaced.
    """
    base = root.rstrip("/")
    blocks = listing.select(
        "key",
        F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size_bytes") - 1, F.lit(0)), F.lit(block_bytes))).alias("start"),
    )

    def read(batches: Iterator) -> Iterator:
        import pyarrow as pa

        fs, path = filesystem(base)
        for batch in batches:
            for key, start in zip(batch["key"].to_pylist(), batch["start"].to_pylist(), strict=True):
                with fs.open_input_file(f"{path}/{key}") as file:
                    first, end = line_start(file, start), line_start(file, min(start + block_bytes, file.size()))
                    lines = iter_lines(file.get_stream(first, max(0, end - first)))
                    while chunk := [x.decode("utf-8", "replace") for x in islice(lines, batch_lines)]:
                        yield pa.RecordBatch.from_pydict({"key": [key] * len(chunk), "line": chunk})

    return blocks.repartition("key", "start").mapInArrow(read, "key string, line string")


def read_text_lines(spark: SparkSession, store_root: str, pattern: str, line_numbers: bool = True) -> DataFrame:
    """``(key, line_no, line)`` of the files matching ``pattern`` under ``store_root``, split by block.

    Spark's text source splits large files into blocks read by different tasks (lines are
    split on LF, CR and CRLF), so one huge object does not serialise the read. Line numbers
    come from a small per-block table: each block's line count and first row position give
    the block's offset within its file, and a row's number is the offset plus its place in
    the block. The blocks table has one row per block and is joined back on (key, block).
    """
    from probelake.sources.scans import key_of_file

    base = store_root.rstrip("/")
    raw = spark.read.text(f"{base}/{pattern}").select(
        key_of_file(F.col("_metadata.file_path"), base).alias("key"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    if not line_numbers:
        return raw.select("key", F.lit(None).cast("int").alias("line_no"), "line")
    # Both uses of the scan see the same row positions: archive objects are immutable, and a
    # file scan splits and orders them the same way each time, so no copy of the lines is kept.
    blocks = raw.groupBy("key", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    per_file = Window.partitionBy("key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("key", "_block", "_first", F.coalesce(F.sum("_n").over(per_file), F.lit(0)).alias("_offset"))
    numbered = raw.join(offsets, ["key", "_block"])
    return numbered.select(
        "key", (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("int").alias("line_no"), "line"
    )


LISTING_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
    ]
)


def list_files_distributed(spark: SparkSession, store_root: str, prefix: str, partitions: int | None = None) -> DataFrame:
    """Listing of every object whose key starts with ``prefix``, listed on the executors.

    The driver lists only the folder that holds the prefix (one entry per day folder); each
    matching folder is then listed recursively by an executor task, so an archive with very
    many objects is never enumerated in one process. Unlike Spark's file index this keeps
    empty objects and names starting with ``.`` or ``_``, as a raw object listing does.
    """
    import pyarrow.fs as pafs

    fs, base = filesystem(store_root.rstrip("/"))
    parent, _, stem = prefix.rpartition("/")
    parent_path = f"{base}/{parent}" if parent else base
    entries = fs.get_file_info(pafs.FileSelector(parent_path, allow_not_found=True, recursive=False))

    def rel(path: str) -> str:
        return path[len(base) + 1 :]

    folders = [rel(e.path) for e in entries if e.type == pafs.FileType.Directory and e.base_name.startswith(stem)]
    files = [
        (rel(e.path), e.size, e.mtime)
        for e in entries
        if e.type == pafs.FileType.File and e.base_name.startswith(stem)
    ]
    root = store_root.rstrip("/")

    def list_folders(batches: Iterator) -> Iterator:
        import pyarrow as pa

        task_fs, task_base = filesystem(root)
        for batch in batches:
            for folder in batch.column("folder").to_pylist():
                infos = task_fs.get_file_info(pafs.FileSelector(f"{task_base}/{folder}", recursive=True))
                found = [i for i in infos if i.type == pafs.FileType.File]
                if found:
                    yield pa.RecordBatch.from_pydict(
                        {
                            "key": [i.path[len(task_base) + 1 :] for i in found],
                            "size_bytes": pa.array([i.size for i in found], pa.int64()),
                            "last_modified": pa.array([i.mtime for i in found], pa.timestamp("us", tz="UTC")),
                        },
                        schema=pa.schema(
                            [("key", pa.string()), ("size_bytes", pa.int64()), ("last_modified", pa.timestamp("us", tz="UTC"))]
                        ),
                    )

    folder_df = spark.createDataFrame([(f,) for f in folders], "folder string")
    if partitions or folders:
        folder_df = folder_df.repartition(partitions or max(1, min(len(folders), spark.sparkContext.defaultParallelism)))
    listed = folder_df.mapInArrow(list_folders, LISTING_SCHEMA)
    if files:
        listed = listed.unionByName(spark.createDataFrame(files, LISTING_SCHEMA))
    return listed.where(F.col("key").startswith(prefix))
