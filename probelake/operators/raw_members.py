"""Reports on the parts of raw measurements that no declared schema covers."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelake.functions.json_lines import parse_lines, variant_type

WEB_SCHEMA = (
    T.StructType()
    .add("id", "string")
    .add("test_name", "string")
    .add("probe_cc", "string")
    .add("probe_asn", "string")
    .add("bucket_date", "date")
    .add("input", T.VariantType())
    .add("test_keys", T.StructType().add("blocking", T.VariantType()))
)
MEMBER_SCHEMA = "object_key string, test_name string, path string, kind string, n long"
KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", float: "number"}


def text_of(value: Column) -> Column:
    """The text of a variant that holds a string; NULL for any other type."""
    return F.when(variant_type(value) == "STRING", F.try_variant_get(value, "$", "string"))


def blocked_sites_report(content: DataFrame) -> DataFrame:
    """Web sites found blocked per country: by what means, on how many networks and since when.

    ``test_keys.blocking`` names the means of blocking, is false if the site works, and says nothing
    otherwise. Measurements count once per id, so repeated lines change nothing.
    """
    rows = parse_lines(content, WEB_SCHEMA).where((F.col("test_name") == "web_connectivity") & F.col("id").isNotNull())
    blocking = F.col("test_keys.blocking")
    works = (variant_type(blocking) == "BOOLEAN") & ~F.try_variant_get(blocking, "$", "boolean")
    found = (
        rows.withColumn("url", text_of(F.col("input")))
        .where(F.contains("url", F.lit("://")))
        .select(
            "id",
            "probe_cc",
            "probe_asn",
            "bucket_date",
            F.lower(F.regexp_extract("url", "://([^/?#]*)", 1)).alias("site"),
            text_of(blocking).alias("means"),
            works.alias("works"),
        )
        .distinct()
    )
    blocked = F.col("means").isNotNull()
    return (
        found.groupBy("probe_cc", "site")
        .agg(
            F.count_distinct("id").alias("measurements"),
            F.count_distinct(F.when(blocked | F.col("works"), F.col("id"))).alias("known"),
            F.count_distinct(F.when(blocked, F.col("id"))).alias("blocked"),
            F.sort_array(F.collect_set("means")).alias("means"),
            F.count_distinct(F.when(blocked, F.col("probe_asn"))).alias("networks"),
            F.min(F.when(blocked, F.col("bucket_date"))).alias("first_day"),
            F.max(F.when(blocked, F.col("bucket_date"))).alias("last_day"),
        )
        .where("blocked > 0")
    )


def no_constant(name: str) -> None:
    raise ValueError(f"{name} is not standard JSON")


def measurements_of(line: str) -> list[dict]:
    """The JSON object of a line, or the objects in its array; none if the line doesn't parse."""
    try:
        value = json.loads(line, parse_int=float, parse_constant=no_constant)
    except (ValueError, RecursionError):
        return []
    return [x for x in (value if isinstance(value, list) else [value]) if isinstance(x, dict)]


def members(measurement: dict) -> set[tuple[str, str]]:
    """``(path, kind)`` of every member at any depth, each once."""
    found, waiting = set(), [("", measurement)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{name}" if path else name, x) for name, x in value.items()]
        else:
            inner = [(f"{path}[]", x) for x in value]
        found.update((at, KINDS[type(x)]) for at, x in inner)
        waiting.extend((at, x) for at, x in inner if isinstance(x, (dict, list)))
    return found


def json_member_catalog(content: DataFrame) -> DataFrame:
    """Every JSON member that measurements carry, per test, with its kinds and how often they occur.

    A path joins member names by dots, and the elements of an array add ``[]``. Documents nest to any
    depth, so each is walked in a Python task, which counts members per object before the shuffle.
    Lines that don't parse, or nest deeper than Python's parser goes, are skipped.
    """

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            counts = Counter()
            for key, line in zip(batch["object_key"].to_pylist(), batch["line"].to_pylist(), strict=True):
                for measurement in measurements_of(line or ""):
                    test = measurement.get("test_name")
                    counts.update((key, test if isinstance(test, str) else None, *x) for x in members(measurement))
            texts = [[x and x.encode("utf-8", "replace") for x in column] for column in zip(*counts, strict=True)]
            columns = [pa.array(x, pa.binary()).cast(pa.string()) for x in texts or [[]] * 4]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(list(counts.values()), pa.int64())], names=["object_key", "test_name", "path", "kind", "n"]
            )

    member = ["test_name", "path", "kind"]
    per_object = (
        content.select("object_key", "line").mapInArrow(count, MEMBER_SCHEMA).groupBy("object_key", *member).agg(F.sum("n").alias("n"))
    )
    return per_object.groupBy(*member).agg(F.sum("n").alias("measurements"), F.count("object_key").alias("objects"))
