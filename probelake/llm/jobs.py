"""The training-data jobs over a warehouse folder: each reads a whole table and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.llm import (
    exact_dedup,
    language_id,
    mixing,
    packing,
    phrase_index,
    quality,
    secret_scan,
    sharding,
    simhash,
    vector_search,
    whitening,
)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixing.words_taken(documents(spark, folder))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4,096 tokens."""
    return packing.packed_pieces(documents(spark, folder))


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text that occurs more than once."""
    return exact_dedup.repeated_documents(documents(spark, folder))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document."""
    return language_id.document_languages(documents(spark, folder))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a reviewer marks each document as good text."""
    return quality.document_quality(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards with equal row counts that keep equal texts together."""
    return sharding.shard_documents(documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return vector_search.neighbours_of_every_twentieth(spark.read.parquet(f"{folder}/embeddings.parquet"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and other random strings in each document."""
    return secret_scan.document_secrets(documents(spark, folder))


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies it belongs to."""
    return simhash.near_duplicates(documents(spark, folder))


def find_test_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat passages of benchmark items, which a model must not be trained on."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return phrase_index.contaminated_documents(documents(spark, folder), items)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen strongest uncorrelated components of each embedding; a deviation too large for a long is NULL."""
    whitened = whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
