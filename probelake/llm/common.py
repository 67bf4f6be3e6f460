"""Steps shared by the training-data jobs: stored intermediate tables, running totals, row choice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelake.session import work_dir

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Rows that one task numbers in running_totals().
ROWS_PER_BUCKET = 10_000


def stored(table: DataFrame) -> DataFrame:
    """``table``, computed once and kept in the checkpoint folder that all executors share."""
    work_dir(table.sparkSession)
    return table.checkpoint()


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def free_name(table: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``table`` has it."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_key(digest: Column | None = None) -> Column:
    """Text that tells document rows apart by id and content; fully repeated rows share it."""
    content = F.xxhash64(text_or_empty()).cast("string") if digest is None else digest
    return F.concat_ws(":", content, F.col("doc_id").cast("string"))


def hash_bucket(hashed: Column, rows: int) -> Column:
    """Leading bits of a 64-bit hash, as many as give buckets of about ROWS_PER_BUCKET rows."""
    bits = max(0, (max(rows, 1) // ROWS_PER_BUCKET).bit_length())
    return F.shiftrightunsigned(hashed, 64 - bits) if bits else F.lit(0).cast("long")


def running_totals(
    rows: DataFrame, group: Sequence[str], bucket: Column, order: Sequence[str], totals: dict[str, Column]
) -> DataFrame:
    """Add, for each entry of ``totals``, its sum over the rows of the group that come earlier.

    Rows are ordered by ``bucket`` and then by ``order``. Only the sums of whole buckets are
    ordered per group, so a group of any size is numbered by many tasks. ``group`` must not be null.
    """
    keys = [*group, "_bucket"]
    parts = rows.withColumns({"_bucket": bucket, **{f"_of_{k}": v for k, v in totals.items()}})
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy(*keys).agg(*[F.sum(f"_of_{k}").alias(f"_in_{k}") for k in totals])
    starts = sums.select(
        *keys, *[F.coalesce(F.sum(f"_in_{k}").over(earlier), F.lit(0)).alias(f"_to_{k}") for k in totals]
    )
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return parts.join(starts, keys).select(
        *[F.col(c) for c in rows.columns],
        *[(F.col(f"_to_{k}") + F.coalesce(F.sum(f"_of_{k}").over(inside), F.lit(0))).alias(k) for k in totals],
    )


def keep_rows(docs: DataFrame, kept: DataFrame, key: Column) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is in the one column of ``kept``; of fully repeated rows, one."""
    name = free_name(docs, "_row_key")
    chosen = kept.toDF(name)
    return docs.withColumn(name, key).join(chosen, name, "left_semi").dropDuplicates([name]).select(*docs.columns)


def connected(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; a component's label is its smallest node.

    Each round takes the smallest label among a node's neighbours and then the label of that
    label, so chains shorten geometrically. Rounds end when no label changes.
    """
    # Both directions come from one evaluation: a second one may find other links between the same nodes.
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    edges = stored(links.select(both.alias("link")).select("link.a", "link.b").distinct())
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")))
    while True:
        seen = (
            edges.join(labels, edges["b"] == labels["node"])
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("_near"))
        )
        parents = labels.select(F.col("node").alias("component"), F.col("component").alias("_above"))
        updated = stored(
            labels.join(parents, "component")
            .join(seen, "node")
            .select("node", F.least("component", "_near", "_above").alias("component"), F.col("component").alias("_old"))
        )
        labels = updated.select("node", "component")
        if updated.where("component != _old").isEmpty():
            return labels
