"""Build a training corpus from crawled documents.

Documents get a language, and those without one go, then exact and near copies; the rest is mixed by source and
packed into token sequences. Each stage's result is written as Parquet, so a stage that fails
can start again from its predecessor's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probelake.llm import exact_dedup, language_id, mixing, packing, simhash
from probelake.session import run_dir


def name_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Name the language of unlabelled texts; drop those that are null or have no letter, and so no language."""
    return language_id.name_languages(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, ignoring the case of A-Z."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with close SimHash fingerprints."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target shares of words."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the mix and pack it into training sequences; a row per piece of a document."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", name_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    out = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
