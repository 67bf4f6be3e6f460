"""Quality checks on raw landing-zone lines and what the key filter does with them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelake.functions.json_lines import (
    array_length,
    elements,
    id_text,
    is_array,
    is_blank,
    is_valid_json,
    member_is_nonempty_string,
    parse_lines,
)
from probelake.functions.keys import (
    file_name,
    folder_date,
    key_names_wanted_test,
    key_test_segment,
    names_any_substring,
    relative_key,
    under_root,
)
from probelake.operators.components import connected_components
from probelake.schemas import ARCHIVE_ROOT
from probelake.sources.archive import restrict_to_objects

TEST_NAME_ONLY = T.StructType([T.StructField("test_name", T.StringType())])
BUCKET_DATE_ONLY = T.StructType([T.StructField("bucket_date", T.DateType())])


# Leading characters of a valid JSON text tell its top-level kind without building it.
_WS = r"[ \t\r\n]*"
_STARTS_OBJECT = "^" + _WS + r"\{"
_STARTS_ARRAY = "^" + _WS + r"\["
_EMPTY_DOC = "^" + _WS + r"(null|\{" + _WS + r"\})" + _WS + "$"


def parse_error_summary(content: DataFrame) -> DataFrame:
    """Per object: lines, blank, invalid JSON, array and empty-document lines, and rows a tolerant parse yields.

    Only streaming tokenizer checks and anchored patterns are used; no line is materialised.
    """
    blank = is_blank("line")
    valid = ~blank & is_valid_json("line")
    flagged = content.select(
        "object_key",
        "line",
        blank.alias("_blank"),
        valid.alias("_valid"),
    ).select(
        "object_key",
        "line",
        "_blank",
        "_valid",
        (F.col("_valid") & F.col("line").rlike(_STARTS_ARRAY)).alias("_array"),
        (F.col("_valid") & F.col("line").rlike(_EMPTY_DOC)).alias("_empty"),
    )
    counted = flagged.withColumn("_alen", F.when(F.col("_array"), array_length("line")))
    rows_out = F.when(F.col("_blank"), F.lit(0)).when(F.col("_array"), F.col("_alen")).otherwise(F.lit(1))
    return counted.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_blank")).alias("blank_lines"),
        F.count_if(~F.col("_blank") & ~F.col("_valid")).alias("invalid_lines"),
        F.count_if(F.col("_array")).alias("array_lines"),
        F.count_if(F.col("_empty")).alias("empty_docs"),
        F.sum(rows_out).cast("bigint").alias("rows_out"),
    )


def _verdict(valid: Column, line: Column) -> Column:
    """``struct(skip, reason)`` of one line; ``valid`` tells whether it is one complete JSON value."""
    array = valid & is_array(line)
    records = F.when(array, elements(line)).otherwise(F.array(line))

    def lack(name: str) -> Column:
        return F.exists(records, lambda e: ~F.coalesce(member_is_nonempty_string(e, name), F.lit(False)))

    reason = (
        F.when(~valid, F.lit("invalid_json"))
        .when(~F.forall(records, lambda e: F.coalesce(e.rlike(_STARTS_OBJECT), F.lit(False))), F.lit("not_object"))
        .when(lack("id"), F.lit("bad_id"))
        .when(lack("test_name"), F.lit("bad_test_name"))
    )
    skip = is_blank(line) | (array & (F.size(records) == 0))
    return F.struct(skip.alias("skip"), F.when(~skip, reason).alias("reason"))


def line_verdicts(content: DataFrame) -> DataFrame:
    """Content with ``skip`` and ``reason``: the first failed rule of each line, NULL for good lines.

    Rules in order: ``invalid_json``, ``not_object`` (neither an object nor an array of
    objects), ``bad_id`` and ``bad_test_name`` (a record lacks a non-empty string member).
    Blank lines and empty arrays are skipped, not bad.

    The validity flag is computed once per line and bound to a lambda variable, and the verdict
    is produced by a generator, so later filters on it are not pushed down (which would repeat
    the work inside the predicate).
    """
    line = F.col("line")
    valid = F.array(~is_blank(line) & is_valid_json(line))
    judged = content.select("*", F.explode(F.transform(valid, lambda ok: _verdict(ok, line))).alias("_j"))
    return judged.select(*content.columns, F.col("_j.skip").alias("skip"), F.col("_j.reason").alias("reason"))


def _listed_objects(listing: DataFrame, condition) -> DataFrame:
    return listing.where(condition).select(F.col("key").alias("object_key")).distinct()


def key_filter_false_positives(
    listing: DataFrame, content: DataFrame, test_names: Iterable[str], root: str = ARCHIVE_ROOT
) -> DataFrame:
    """Rows of unwanted tests inside objects the loose key filter selects, by key test and row test."""
    names = sorted(set(test_names))
    selected = key_names_wanted_test("object_key", names, root)
    rows = parse_lines(content.where(selected), TEST_NAME_ONLY, keep=["object_key"])
    unwanted = rows.where(~F.coalesce(F.col("test_name").isin(names) if names else F.lit(False), F.lit(False)))
    per_obj = unwanted.groupBy("object_key", F.col("test_name").alias("row_test")).agg(F.count(F.lit(1)).alias("_n"))
    listed = restrict_to_objects(per_obj, _listed_objects(listing, key_names_wanted_test("key", names, root)))
    return (
        listed.select(key_test_segment(file_name("object_key")).alias("key_test"), "row_test", "_n")
        .groupBy("key_test", "row_test")
        .agg(F.sum("_n").alias("rows"))
    )


def wanted_rows_in_unmatched_files(
    listing: DataFrame, content: DataFrame, test_names: Iterable[str], root: str = ARCHIVE_ROOT
) -> DataFrame:
    """Objects the key filter rejects that still hold rows of wanted tests, with their count."""
    names = sorted(set(test_names))
    rejected = under_root("object_key", root) & ~names_any_substring(relative_key("object_key", root), names)
    rows = parse_lines(content.where(rejected), TEST_NAME_ONLY, keep=["object_key"])
    per_obj = rows.where(F.col("test_name").isin(names)).groupBy("object_key").agg(
        F.count(F.lit(1)).alias("wanted_rows")
    )
    listed_rejected = _listed_objects(
        listing, under_root("key", root) & ~names_any_substring(relative_key("key", root), names)
    )
    return restrict_to_objects(per_obj, listed_rejected)


def bucket_date_key_mismatch(content: DataFrame, root: str = ARCHIVE_ROOT) -> DataFrame:
    """Per day folder: parsed rows whose bucket_date matches the folder, differs from it, or is NULL."""
    rows = parse_lines(content, BUCKET_DATE_ONLY, keep=["object_key"]).select(
        folder_date("object_key", root).alias("folder_date"), "bucket_date"
    )
    return rows.groupBy("folder_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("bucket_date") == F.col("folder_date")).alias("matching"),
        F.count_if(F.col("bucket_date").isNotNull() & (F.col("bucket_date") != F.col("folder_date"))).alias("differing"),
        F.count_if(F.col("bucket_date").isNull()).alias("null_date"),
    )


def object_share_components(content: DataFrame) -> DataFrame:
    """Group objects that share measurement ids, directly or transitively."""
    nodes = content.select(F.col("object_key").alias("node")).distinct()
    edges = content.where(~is_blank("line")).select(
        F.col("object_key").alias("node"), F.explode(id_text("line")).alias("link")
    )
    out = connected_components(nodes, edges)
    return out.select(F.col("node").alias("object_key"), "component", "component_size")


def repeated_lines(content: DataFrame) -> DataFrame:
    """Non-blank lines stored more than once verbatim, within one object or across objects.

    Lines are grouped by their SHA-256 digest (32 bytes per key in the shuffle instead of the
    whole text), with copies, distinct objects and the first object by key.
    """
    hashed = content.where(~is_blank("line")).select(
        F.sha2("line", 256).alias("line_sha256"), F.octet_length("line").alias("_bytes"), "object_key"
    )
    per_line = hashed.groupBy("line_sha256").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("object_key").alias("objects"),
        F.min("object_key").alias("first_object"),
        F.max("_bytes").alias("line_bytes"),
    )
    return per_line.where(F.col("copies") > 1)


ID_ONLY = T.StructType([T.StructField("id", T.StringType())])


def pending_measurements(content: DataFrame, stored: DataFrame, root: str = ARCHIVE_ROOT) -> DataFrame:
    """Per day folder: distinct measurement ids in the landing zone, how many are already stored, how many wait.

    Ids are parsed from every line (NULL ids ignored) and counted once per folder; the check
    against the stored table is a left join on id with the stored ids de-duplicated, so a
    stored id with many copies counts once.
    """
    parsed = parse_lines(content, ID_ONLY, keep=["object_key"]).where(F.col("id").isNotNull())
    per_folder = parsed.select(folder_date("object_key", root).alias("folder_date"), "id").distinct()
    stored_ids = stored.select("id").where(F.col("id").isNotNull()).distinct().withColumn("_stored", F.lit(True))
    joined = per_folder.join(stored_ids, "id", "left")
    return joined.groupBy("folder_date").agg(
        F.count(F.lit(1)).alias("landing_ids"),
        F.count_if(F.col("_stored").isNotNull()).alias("stored"),
        F.count_if(F.col("_stored").isNull()).alias("pending"),
    )
