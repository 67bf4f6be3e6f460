"""Measurement scans: parsing object content with declared or inferred schemas.

Content is ``(object_key, line_no, line)``. Declared-schema scans parse with
:func:`probelake.functions.json_lines.parse_lines`; the inferred scan lets Spark's JSON
reader derive the schema from the selected lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelake.functions.json_lines import JSON_OPTIONS, is_blank, parse_lines
from probelake.functions.keys import glob_to_regex
from probelake.schemas import BASE_SCHEMA, VANILLA_TOR_SCHEMA
from probelake.sources.archive import listed_content


def parse_measurements(
    content: DataFrame,
    schema: T.StructType = BASE_SCHEMA,
    keep: Sequence[str] = (),
    line_col: str = "line",
    position: str | None = None,
) -> DataFrame:
    """Parse raw lines into measurement rows of ``schema``, tolerating bad records."""
    return parse_lines(content, schema, line_col=line_col, keep=keep, position=position)


def glob_literal_prefix(glob: str) -> str:
    """The text of a glob before its first wildcard, usable as a pushed-down prefix filter."""
    cut = [i for i, ch in enumerate(glob) if ch in "*?["]
    return glob[: cut[0]] if cut else glob


def files_by_glob(listing: DataFrame, glob: str) -> DataFrame:
    """Listed keys matching a file-name glob (``*`` spans no ``/``, ``?`` is one character)."""
    return listing.where(F.col("key").startswith(glob_literal_prefix(glob)) & F.col("key").rlike(glob_to_regex(glob))).select(
        "key"
    )


def content_by_glob(listing: DataFrame, content: DataFrame, glob: str) -> DataFrame:
    """Lines of the listed objects that match ``glob``."""
    prefix = glob_literal_prefix(glob)
    lines = content.where(F.col("object_key").startswith(prefix) & F.col("object_key").rlike(glob_to_regex(glob)))
    return listed_content(files_by_glob(listing, glob), lines)


def scan_by_glob(
    listing: DataFrame, content: DataFrame, glob: str, schema: T.StructType = BASE_SCHEMA, keep: Sequence[str] = ()
) -> DataFrame:
    """Measurements of the files chosen by ``glob``; no test-name filter follows."""
    return parse_measurements(content_by_glob(listing, content, glob), schema, keep=keep)


def scan_vanilla_tor(content: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse lines with the declared 22-field nested Vanilla Tor schema."""
    return parse_measurements(content, VANILLA_TOR_SCHEMA, keep=keep)


def without_repeats(kind: T.DataType) -> T.DataType:
    """``kind`` with one field per name in every struct; a name with fields of different types is text."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(without_repeats(kind.elementType))
    if not isinstance(kind, T.StructType):
        return kind
    fields: dict[str, T.DataType] = {}
    for field in kind.fields:
        found = without_repeats(field.dataType)
        fields[field.name] = found if fields.get(field.name, found) == found else T.StringType()
    return T.StructType([T.StructField(name, found) for name, found in fields.items()])


def scan_inferred(lines: DataFrame, staging_path: str, line_col: str = "line") -> DataFrame:
    """Measurements with a schema inferred from the data by Spark's JSON reader.

    The non-blank lines are staged under ``staging_path`` and read back with inference, which
    runs as a distributed pass over the staged lines. Inferred fields come in name order; dates
    and timestamps stay strings. Members whose names differ only in case are fields of their
    own. If a record repeats a member, its last value counts.
    """
    lines.where(~is_blank(line_col)).select(F.col(line_col).alias("value")).write.mode("overwrite").parquet(staging_path)
    # The reader refuses files, but not an RDD, whose members' names differ only in case.
    staged = lines.sparkSession.read.parquet(staging_path).rdd.map(lambda row: row["value"])
    reader = lines.sparkSession.read.options(**JSON_OPTIONS)
    found = reader.json(staged)
    schema = without_repeats(found.schema)
    return found if schema == found.schema else reader.schema(schema).json(staged)


def key_of_file(file_path: str | Column, store_root: str) -> Column:
    """Object key of a file under ``store_root`` from the file source's percent-encoded path."""
    from urllib.parse import unquote, urlsplit

    root_path = unquote(urlsplit(store_root).path or store_root).rstrip("/") + "/"
    path = F.col(file_path) if isinstance(file_path, str) else file_path
    # "+" is literal in paths; protect it from form decoding.
    decoded = F.try_url_decode(F.regexp_replace(path, r"\+", "%2B"))
    start = F.instr(decoded, F.lit(root_path)) + F.lit(len(root_path))
    return decoded.substr(start, F.lit(1 << 30))


def scan_files(spark, store_root: str, pattern: str, schema: T.StructType = BASE_SCHEMA) -> DataFrame:
    """Measurements of the files under ``store_root`` matching the path glob ``pattern``, with their key.

    Spark's JSON reader parses the files (same tolerance as :func:`parse_measurements`);
    ``object_key`` is derived from the file's metadata path, so filters on it prune files
    before they are opened.
    """
    base = store_root.rstrip("/")
    df = spark.read.schema(schema).options(**JSON_OPTIONS).json(f"{base}/{pattern}")
    return df.select(key_of_file(F.col("_metadata.file_path"), base).alias("object_key"), *schema.fieldNames())
