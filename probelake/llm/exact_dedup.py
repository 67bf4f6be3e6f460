"""Remove repeated documents by a minimal perfect hash over the digests seen before.

The index covers the distinct digests of an earlier set of documents. It is split into shards
by digest. In each shard a minimal perfect hash gives every digest its own slot, without gaps,
and the slot holds the whole digest, the winner (the largest doc_id) and the number of rows.
A hash function of this kind sends unknown digests to some slot too, so every lookup compares
all bytes of the digest. Documents that the index doesn't hold are grouped among themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.llm.common import keep_rows, row_key, stored, text_or_empty

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DIGESTS_PER_SHARD = 100_000
# Rows of one shard that a single task looks up, at least; larger shards are shared by tasks.
ROWS_PER_TASK = 500_000
# Constants of the SplitMix64 generator.
GOLDEN, MIXING = 0x9E3779B97F4A7C15, ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
INDEX_SCHEMA = "shard long, rows long, levels array<long>, slots binary, digests binary, keeps binary, sizes binary"
FOUND_SCHEMA = "digest binary, doc_id long, copies long, keep_id long, group_size long, known boolean"


def text_digest() -> Column:
    """SHA-256 of the text with A-Z lower-cased; a null text counts as empty."""
    return F.sha2(F.translate(text_or_empty(), UPPER, LOWER), 256)


class PerfectHash:
    """Minimal perfect hash of distinct 32-byte digests, built level by level.

    Each level has twice as many places as digests left. A digest alone in its place keeps
    it, and the others go on to the next level. The slot is the rank of the place.
    """

    def __init__(self, levels: np.ndarray, slots: np.ndarray):
        self.levels, self.slots = levels, slots

    @staticmethod
    def place(digests: np.ndarray, level: int, width: int) -> np.ndarray:
        """Places by a quarter of the digest, mixed anew at each level, so that no digests share their places at all levels."""
        mixed = digests.view(np.uint64).reshape(-1, 4)[:, level % 4] + np.uint64(level * GOLDEN % 2**64)
        for shift, factor in MIXING:
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        return (mixed ^ (mixed >> np.uint64(31))) % np.uint64(width)

    @classmethod
    def build(cls, digests: np.ndarray) -> tuple[PerfectHash, np.ndarray]:
        """The hash, and the slot of each digest."""
        levels, tables, slot_of = [], [], np.zeros(len(digests), np.int32)
        left, taken = np.arange(len(digests)), 0
        while len(left):
            width = 2 * len(left)
            place = cls.place(digests[left], len(levels), width).astype(np.int64)
            alone = np.bincount(place, minlength=width)[place] == 1
            table = np.full(width, -1, np.int32)
            table[np.sort(place[alone])] = np.arange(taken, taken + alone.sum())
            slot_of[left[alone]] = table[place[alone]]
            taken += int(alone.sum())
            left = left[~alone]
            levels.append(width)
            tables.append(table)
        return cls(np.array(levels), np.concatenate([*tables, np.empty(0, np.int32)])), slot_of

    def find(self, digests: np.ndarray) -> np.ndarray:
        """A slot for each digest, which is its own if it was in the set; -1 where no place is taken."""
        slots, base = np.full(len(digests), -1, np.int32), 0
        for level, width in enumerate(self.levels):
            left = np.flatnonzero(slots < 0)
            slots[left] = self.slots[base + self.place(digests[left], level, width).astype(np.int64)]
            base += width
        return slots


def as_digests(column: pa.Array) -> np.ndarray:
    """A binary column of 32-byte values as an array of such rows."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)


def digest_shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards))


def digest_groups(rows: DataFrame) -> DataFrame:
    """Per digest: the largest doc_id and the number of rows. ``rows`` is ``(digest, doc_id, copies)``."""
    return rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))


def build_index(groups: DataFrame, shards: int) -> DataFrame:
    """The index as a table with a row per shard, from ``groups (digest, keep_id, group_size)``."""

    def build(table: pa.Table) -> pa.Table:
        digests = as_digests(table["digest"])
        hashed, slot_of = PerfectHash.build(digests)
        order = np.argsort(slot_of)
        keeps = table["keep_id"].fill_null(-(2**63)).to_numpy()[order]
        sizes = table["group_size"].to_numpy()[order]
        row = {
            "shard": table["shard"][0].as_py(),
            "rows": int(sizes.sum()),
            "levels": hashed.levels.tolist(),
            "slots": hashed.slots.tobytes(),
            "digests": digests[order].tobytes(),
            "keeps": keeps.tobytes(),
            "sizes": sizes.tobytes(),
        }
        return pa.Table.from_pylist([row])

    return groups.withColumn("shard", digest_shard(shards)).groupBy("shard").applyInArrow(build, INDEX_SCHEMA)


def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer documents from the index row that precedes them in the sorted partition."""
    hashed = digests = keeps = sizes = None
    for batch in batches:
        is_index = np.asarray(batch["slots"].is_valid())
        for start, end in runs(is_index, batch["part"].to_numpy()):
            part = batch.slice(start, end - start)
            if is_index[start]:
                row = part.slice(0, 1).to_pylist()[0]
                hashed = PerfectHash(np.array(row["levels"]), np.frombuffer(row["slots"], np.int32))
                digests = np.frombuffer(row["digests"], np.uint8).reshape(-1, 32)
                keeps, sizes = (np.frombuffer(row[k], np.int64) for k in ("keeps", "sizes"))
                continue
            asked = as_digests(part["digest"])
            slots = hashed.find(asked)
            known = (slots >= 0) & (digests[slots] == asked).all(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    part["digest"],
                    part["doc_id"],
                    part["copies"],
                    pa.array(keeps[slots], mask=~known | (keeps[slots] == -(2**63))),
                    pa.array(sizes[slots], mask=~known),
                    pa.array(known),
                ],
                names=["digest", "doc_id", "copies", "keep_id", "group_size", "known"],
            )


def runs(flag: np.ndarray, part: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of equal part and flag; every flagged row is a stretch of its own."""
    cuts = np.flatnonzero((np.diff(part) != 0) | flag[1:] | flag[:-1]) + 1
    edges = [0, *cuts.tolist(), len(flag)]
    return ((a, b) for a, b in zip(edges, edges[1:], strict=False) if b > a)


def find_repeats(rows: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """Look up ``rows (digest, doc_id, copies)``; returns them with FOUND_SCHEMA's columns.

    An index row and its documents meet in one partition, the index row first, and documents
    stream past it. A shard with very many rows, for example because one text has a large
    share of all copies, is answered by several tasks with a copy of its index row each. Only
    shards above a thousandth of all rows are split, so their list has at most 1,000 rows.
    """
    with_shard = rows.select(digest_shard(shards).alias("shard"), "digest", "doc_id", "copies")
    share = max(ROWS_PER_TASK, rows.count() // 1000)
    loads = with_shard.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / share).alias("tasks"))
    split = F.broadcast(stored(loads.where("tasks > 1")))
    tasks = F.coalesce("tasks", F.lit(1))
    asked = with_shard.join(split, "shard", "left").select(
        "shard", F.pmod(F.xxhash64("doc_id"), tasks).alias("part"), "digest", "doc_id", "copies"
    )
    # A shard that the index lacks gets an empty row, so that its documents are answered as unknown.
    empty = [F.array().cast("array<long>"), *[F.lit(b"\0" * n) for n in (4, 32, 8, 8)]]
    every = rows.sparkSession.range(shards).toDF("shard").join(index, "shard", "left").join(split, "shard", "left")
    answers = every.select(
        "shard",
        F.explode(F.sequence(F.lit(0).cast("long"), tasks - 1)).alias("part"),
        *[F.coalesce(c, none).alias(c) for c, none in zip(INDEX_COLUMNS, empty, strict=True)],
    )
    both = answers.unionByName(asked, allowMissingColumns=True)
    return (
        both.withColumn("part", F.col("shard") * (1 << 20) + F.col("part"))
        .repartition("part")
        .sortWithinPartitions("part", F.col("slots").isNull())
        .drop("shard")
        .mapInArrow(look_up, FOUND_SCHEMA)
    )


INDEX_COLUMNS = ["levels", "slots", "digests", "keeps", "sizes"]


def exact_groups(docs: DataFrame) -> DataFrame:
    """Per document row: its text's digest, the row that stays, the group's size and whether this row stays.

    Returns ``digest, doc_id, keep_id, group_size, kept``. Of equal texts the row with the
    largest doc_id stays; a null doc_id stays only if the group has no other. If a row is
    repeated with its doc_id, one of the repeats stays.

    The half of the documents with the larger doc_ids counts as the history: every digest in it is indexed, with its
    winner. The other documents are looked up there. Those found are copies, and those not found are
    grouped among themselves.
    """
    digests = docs.select(F.unhex(text_digest()).alias("digest"), F.col("doc_id").cast("long").alias("doc_id"))
    rows = stored(digests.groupBy("digest", "doc_id").agg(F.count(F.lit(1)).alias("copies")))
    middle = rows.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    in_history = F.coalesce(F.col("doc_id") >= F.lit(middle), F.lit(False))
    history = stored(digest_groups(rows.where(in_history)))
    shards = history.count() // DIGESTS_PER_SHARD + 1
    return drop_repeats(rows, stored(build_index(history, shards)), shards, in_history)


def drop_repeats(rows: DataFrame, index: DataFrame, shards: int, counted: Column | None = None) -> DataFrame:
    """Decide about ``rows (digest, doc_id, copies)`` by the index and, for digests not in it, among themselves.

    Rows for which ``counted`` is false aren't in the index's group sizes yet and are added to them.
    """
    found = stored(find_repeats(rows, index, shards))
    others = found.where("not known").select("digest", "doc_id", "copies")
    own = others.join(digest_groups(others), "digest")
    known = found.where("known").drop("known")
    if counted is not None:
        added = known.where(~counted).groupBy("digest").agg(F.sum("copies").alias("added"))
        size = F.col("group_size") + F.coalesce("added", F.lit(0))
        known = known.join(added, "digest", "left").withColumn("group_size", size).drop("added")
    decided = known.unionByName(own)
    return decided.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        "digest",
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
    )


def repeated_documents(docs: DataFrame) -> DataFrame:
    """One row per document, dropped ones too, with the row that stays for its text."""
    return exact_groups(docs).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated texts."""
    kept = exact_groups(docs).where("kept").select(row_key(F.lower(F.hex("digest"))))
    return keep_rows(docs, kept, row_key(text_digest()))
