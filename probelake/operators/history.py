"""The version history of measurements: which version each load batch put in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probelake.sources.sinks import write_partitioned_table


def loaded_versions(m: DataFrame) -> DataFrame:
    """The version that each batch loaded of each id: its whole row with the latest bucket date."""
    row = F.struct(*[F.col(c) for c in m.columns if c not in ("id", "batch_id")])
    latest = F.max(F.struct("bucket_date", row.alias("row"))).alias("latest")
    return m.groupBy("id", "batch_id").agg(latest).select("id", "batch_id", "latest.row.*")


def with_validity(versions: DataFrame) -> DataFrame:
    """Number the versions of each id and add the batches between which each was in force.

    An id has at most one version per batch, so its window stays small however often it was sent.
    """
    by_batch = Window.partitionBy("id").orderBy("batch_id")
    return (
        versions.withColumn("version", F.row_number().over(by_batch))
        .withColumn("valid_from", F.col("batch_id"))
        .withColumn("valid_to", F.lead("batch_id").over(by_batch))
    )


def load_versions(m: DataFrame, path: str) -> DataFrame:
    """Add the batches in ``m`` to the history table at ``path``; returns the whole history as read back.

    The table has a folder per batch with all nested columns. Loading a batch again replaces its
    folder by the same rows. Which versions a batch closes follows from the batches present, so
    earlier folders are never rewritten.
    """
    write_partitioned_table(loaded_versions(m), path, ["batch_id"])
    return with_validity(m.sparkSession.read.schema(m.schema).parquet(path))


def as_of(history: DataFrame, batch_id: int) -> DataFrame:
    """Every id loaded up to a batch, once, in the version then in force."""
    return history.where((F.col("valid_from") <= batch_id) & (F.col("valid_to").isNull() | (F.col("valid_to") > batch_id)))
