"""Near-duplicate documents by SimHash, linked through a Gray-order hierarchical index.

Two fingerprints that differ in few bits agree on most of their segments. The upper nodes of
the index are therefore masks of whole segments: fingerprints that share a masked pattern meet
in one group, and every close pair meets in at least one. A group has few free bits, which
bounds its size. Inside it, fingerprints are sorted by Gray rank, so that neighbours share
many bits, and a tree is laid over them whose nodes hold the bits all their members share. A
search adds up the differences on the way down and drops a node with all its members as soon
as they exceed the limit.

A group reports one link per fingerprint towards the group's smallest connected one, never
all pairs. The links of all groups are then joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.llm.common import connected, keep_rows, row_key, stored, text_or_empty

SHINGLE_WORDS = 3
MOST_BITS = 2
SEED = 42
FAN = 8
SHORT_RUN = 32
PAIRS_AT_ONCE = 1 << 21
LANES = np.uint64(0x0101010101010101)


def text_fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, A-Z lower-cased; 0 for a text without words.

    A bit is 1 if it is set in over half of the shingles' XXH64 values. A text with fewer
    words than a shingle is one shingle.
    """
    import xxhash

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(shingle_words, len(words)))]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(x), SEED) for x in zip(*shifted, strict=False)], np.uint64)
    # Eight counters of a byte each share a 64-bit lane; a lane is added up 255 times at most.
    blocks = np.arange(0, len(hashes), 255)
    counts = np.empty((8, 8), np.int64)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, blocks)
        counts[:, bit] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), axis=1, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(row_key, doc_id, fingerprint)`` of every document, the fingerprint as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(x.as_py(), shingle_words) for x in batch["text"]]
            longs = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["row_key"], batch["doc_id"], longs], names=["row_key", "doc_id", "fingerprint"]
            )

    rows = docs.select(
        row_key().alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return rows.mapInArrow(compute, "row_key string, doc_id long, fingerprint long")


def segment_masks(most_bits: int) -> list[int]:
    """Masks of which any two 64-bit values within ``most_bits`` differences share at least one pattern."""
    segments = most_bits + 4
    edges = [64 * i // segments for i in range(segments + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(x) for x in combinations(parts, segments - most_bits)]


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Place of each value in the order of the Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


def shared_bits(values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The levels of the tree over sorted ``values``, leaves first: per node, its pattern and the bits it fixes."""
    levels = [(values, np.full(len(values), ~np.uint64(0)))]
    while len(levels[-1][0]) > FAN:
        pattern, fixed = levels[-1]
        firsts = np.arange(0, len(pattern), FAN)
        ones, any_one = np.bitwise_and.reduceat(pattern, firsts), np.bitwise_or.reduceat(pattern, firsts)
        fixed = np.bitwise_and.reduceat(fixed, firsts) & ~(ones ^ any_one)
        levels.append((ones & fixed, fixed))
    return levels


def close_pairs(values: np.ndarray, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of ``values``, sorted by Gray rank, within ``most_bits`` differences."""
    levels = shared_bits(values)
    at_once = max(1, PAIRS_AT_ONCE // len(values))
    for first in range(0, len(values), at_once):
        top = len(levels[-1][0])
        asked = np.arange(first, min(first + at_once, len(values)))
        query, node = np.repeat(asked, top), np.tile(np.arange(top), len(asked))
        above, differences = np.uint64(0), np.zeros(len(query), np.uint8)
        for depth in range(len(levels) - 1, -1, -1):
            pattern, fixed = levels[depth]
            new = fixed[node] & ~above
            differences = differences + np.bitwise_count((values[query] ^ pattern[node]) & new)
            near = differences <= most_bits
            query, node, differences = query[near], node[near], differences[near]
            if depth:
                below = len(levels[depth - 1][0])
                above = np.repeat(fixed[node], FAN)
                query, differences = np.repeat(query, FAN), np.repeat(differences, FAN)
                node = (node[:, None] * FAN + np.arange(FAN)).ravel()
                real = node < below
                query, node, differences, above = query[real], node[real], differences[real], above[real]
        yield query[query < node], node[query < node]


def join_pairs(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` with the components of every pair joined; a component's label is its smallest position."""
    while len(a):
        a, b = label[a], label[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]
    return label


def group_links(key: np.ndarray, values: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(value, smaller position's value)`` within each run of equal ``key``."""
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    lengths = np.diff(np.append(starts, len(key)))
    label = np.arange(len(key))
    run = np.repeat(np.arange(len(starts)), lengths)
    short = lengths[run] <= SHORT_RUN
    for step in range(1, min(SHORT_RUN, int(lengths.max()))):
        a = np.flatnonzero((run[step:] == run[:-step]) & short[step:])
        close = np.bitwise_count(values[a] ^ values[a + step]) <= most_bits
        label = join_pairs(label, a[close], a[close] + step)
    for start, length in zip(starts, lengths, strict=True):
        if length > SHORT_RUN:
            order = np.argsort(gray_rank(values[start : start + length]))
            place = start + order
            for a, b in close_pairs(values[place], most_bits):
                label = join_pairs(label, place[a], place[b])
    moved = label != np.arange(len(label))
    return values[moved], values[label[moved]]


def close_links(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints of ``distinct (fingerprint)`` within ``most_bits`` differences."""
    masks = [m - (1 << 64) if m >> 63 else m for m in segment_masks(most_bits)]
    shared = [F.struct(F.lit(m).alias("mask"), F.col("fingerprint").bitwiseAND(m).alias("pattern")) for m in masks]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = values = np.empty(0, np.int64)
        for batch in batches:
            key = np.append(key, batch["group"].to_numpy())
            values = np.append(values, batch["fingerprint"].to_numpy())
            whole = int(np.searchsorted(key, key[-1])) if len(key) else 0
            if whole:
                yield links(key[:whole], values[:whole])
                key, values = key[whole:], values[whole:]
        if len(key):
            yield links(key, values)

    def links(key: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        a, b = group_links(key, values.view(np.uint64), most_bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return (
        distinct.select("fingerprint", F.explode(F.array(*shared)).alias("under"))
        .select(F.xxhash64("under.mask", "under.pattern").alias("group"), "fingerprint")
        .repartition("group")
        .sortWithinPartitions("group", "fingerprint")
        .mapInArrow(search, "a long, b long")
    )


def near_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``(row_key, doc_id, fingerprint, component, component_id)`` per document row.

    Documents are linked if their fingerprints differ in at most ``most_bits`` bits, and
    ``component_id`` is the smallest doc_id that links lead to. Texts without words have
    fingerprint 0 and are linked like others. Null doc_ids count only where a component has
    no other; ``component`` is then still one value per component.
    """
    rows = stored(fingerprints(docs, shingle_words))
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    components = connected(close_links(distinct.select("fingerprint"), most_bits)).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    least = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    named = labelled.join(least, "component").select("fingerprint", "component", "component_id")
    return rows.join(named, "fingerprint").select("row_key", "doc_id", "fingerprint", "component", "component_id")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Fingerprint (16 hex digits) and component of every document."""
    return near_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest doc_id."""
    first = near_groups(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = first.groupBy("component").agg(F.min("row_key").alias("row_key")).select("row_key")
    return keep_rows(docs, kept, row_key())
