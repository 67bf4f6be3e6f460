"""Measurement de-duplication by id.

Re-delivered data stores exact copies and revised versions of a measurement. The latest
version is the row with the highest ``batch_id``, then the latest ``bucket_date``. The choice
is an aggregation (a maximum over a struct), not a window: partial aggregation collapses copies map-side,
so an id with a huge number of copies never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERSION_ORDER = ("batch_id", "bucket_date")


def latest_per_id(
    df: DataFrame,
    columns: Sequence[str | Column] | None = None,
    id_col: str = "id",
    order: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """One row per id, all its ``columns`` taken from the same (latest) row.

    ``columns`` defaults to every column; naming only the needed ones prunes the scan.
    Rows tied on ``order`` are told apart by the picked values themselves (the greatest, NULL
    lowest), so the choice is deterministic and every column comes from one row.
    """
    if columns is None:
        columns = [c for c in df.columns if c != id_col]
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    names = [c if isinstance(c, str) else None for c in columns]
    # One struct ordered by the version columns, then by the row itself: its maximum is the
    # latest version, and the aggregation buffer holds a single copy of the row.
    ranked = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*cols).alias("_row"))
    picked = df.groupBy(id_col).agg(F.max(ranked).alias("_best"))
    out = picked.select(id_col, "_best._row.*")
    if all(names):
        return out.select(id_col, *names)
    return out


# Timestamps to the microsecond; the default stops at milliseconds.
EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def duplicate_id_summary(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Ids stored more than once: copies, distinct whole-row versions, batches, bucket range.

    Versions compare every column, nested ones included, with NULLs equal. A row is keyed by
    the SHA-256 digest of its JSON encoding (same schema, so equal rows and only equal rows
    encode alike), which puts 32 bytes per row in the shuffle instead of the whole record.
    Rows are collapsed to distinct (id, digest) with partial aggregation, then counted per id.
    """
    value_cols = [c for c in df.columns if c != id_col]
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in value_cols]), EXACT_TIMES), 256)
    per_version = df.groupBy(id_col, digest.alias("_v")).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("bucket_date").alias("_first"),
        F.max("bucket_date").alias("_last"),
        F.first("batch_id").alias("_batch"),
    )
    # batch_id is part of each version, so one value per version is exact.
    return (
        per_version.groupBy(id_col)
        .agg(
            F.sum("_copies").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("_batch").alias("batches"),
            F.min("_first").alias("first_bucket"),
            F.max("_last").alias("last_bucket"),
        )
        .where(F.col("copies") > 1)
    )
