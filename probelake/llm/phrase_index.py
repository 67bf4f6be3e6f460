"""Find benchmark passages in training texts through a positional inverted index.

The index has a row per run of documents with about a megabyte of text. It lists the words of
those documents as 64-bit codes, and for each word the places where it stands. A phrase of a
test item is looked up from its rarest word: each place of that word, less the word's offset in the
phrase, is where the phrase may begin. The places of the next rarest word, adjusted in the same way,
must agree, and so on until all words have been tried. If words may also stand a little off their
place, the same steps find passages that were slightly changed.

Documents are never shuffled: each index row answers all phrases on its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.llm.common import stored
from probelake.session import run_dir

PHRASE_WORDS = 10
SLACK = 2
RUN_BYTES = 1 << 20
# Places that stay free between documents, so that no phrase spans two of them.
GAP = 64
# Words of test items that one pass over the index looks for; an item is cut into parts no longer than PART_WORDS.
PASS_WORDS = 1 << 18
PART_WORDS = 1 << 12
# Possible places that are compared at once.
PLACES_AT_ONCE = 1 << 21

# Digits, letters and every byte of a non-ASCII character belong to words; A-Z count as a-z.
IN_WORD = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
BYTE_CODES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
BYTE_CODES[65:91] = BYTE_CODES[97:123]
BASE = 0x9E3779B97F4A7C15
POWERS: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64."""
    if len(POWERS.get(base, ())) < count:
        factors = np.full(max(2 * count, RUN_BYTES), base, np.uint64)
        factors[0] = 1
        POWERS[base] = np.cumprod(factors)
    return POWERS[base][:count]


def word_codes(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of each word in UTF-8 ``data`` and the place of its first byte.

    No word goes on past one of the ``borders`` between texts. Equal words have equal codes. Long data is
    worked through in slices that end between words.
    """
    codes, places, start = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while start < len(data):
        end = start + RUN_BYTES
        while end < len(data) and IN_WORD[data[end - 1]]:
            end += 1
        inside = IN_WORD[data[start:end]]
        joined = np.append(False, inside[1:] & inside[:-1])
        joined[borders[(borders > start) & (borders < start + len(inside))] - start] = False
        first = np.flatnonzero(inside & ~joined)
        last = np.flatnonzero(inside & ~np.append(joined[1:], False)) + 1
        sums = np.zeros(len(inside) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data[start:end]] * powers(BASE, len(inside)), out=sums[1:])
        codes.append((sums[last] - sums[first]) * powers(pow(BASE, -1, 1 << 64), len(inside))[first])
        places.append(first + start)
        start = end
    return np.concatenate(codes), np.concatenate(places)


def text_runs(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about RUN_BYTES: first text, end, word codes and the number of words before each text and the end."""
    texts = texts.cast(pa.large_string()).fill_null("")
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(starts, starts[first] + RUN_BYTES, "right")) - 1)
        borders = starts[first : end + 1] - starts[first]
        codes, places = word_codes(data[starts[first] : starts[end]], borders)
        yield first, end, codes, np.searchsorted(places, borders)
        first = end


def packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers as differences, their lowest bytes first, which compresses well."""
    return np.diff(numbers.astype(np.int32), prepend=np.int32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.int32)
    return np.cumsum(steps, dtype=np.int32)


def index_words(docs: DataFrame, path: str) -> DataFrame:
    """Write the positional index of ``docs (doc_id, text)`` to ``path`` and return it as read back."""
    schema = f"run long, doc_ids array<{docs.schema['doc_id'].dataType.simpleString()}>, n_words array<int>, words binary, ends binary, places binary"

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, end, codes, before in text_runs(batch["text"]):
                counts = np.diff(before)
                places = np.arange(len(codes)) + np.repeat(np.arange(len(counts)) * GAP, counts)
                order = np.argsort(codes, kind="stable")
                codes = codes[order]
                ends = np.append(np.flatnonzero(codes[1:] != codes[:-1]) + 1, len(codes))[: len(codes)]
                ids = batch["doc_id"].slice(first, end - first)
                columns = [
                    pa.array([run], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                    pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.array(counts, pa.int32())),
                    *(pa.array([x], pa.binary()) for x in (codes[ends - 1].tobytes(), packed(ends), packed(places[order]))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["run", "doc_ids", "n_words", "words", "ends", "places"])
                run += 1

    docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(index, schema).write.mode("overwrite").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


class Phrases:
    """The different phrases of some test items, as rows of word numbers, and the items that hold each."""

    def __init__(self, items: list[int], texts: list[np.ndarray], length: int):
        rows, owners = [np.empty((0, length), np.int64)], [np.empty(0, np.int64)]
        self.words, numbers = np.unique(np.concatenate([np.empty(0, np.uint64), *texts]), return_inverse=True)
        start = 0
        for item, text in zip(items, texts, strict=True):
            text = numbers[start : (start := start + len(text))]
            if len(text) < length:
                text = np.pad(text, (0, length - len(text)), constant_values=-1)
            rows.append(np.lib.stride_tricks.sliding_window_view(text, length))
            owners.append(np.full(len(rows[-1]), item))
        self.rows, phrase = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        pairs = np.unique(np.stack([phrase.ravel(), np.concatenate(owners)], axis=1), axis=0)
        self.owners, self.owner_starts = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(self.rows) + 1))


def spread(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges given by start and count: the number of the range and the place, for every place in them."""
    of = np.repeat(np.arange(len(counts)), counts)
    return of, np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + starts[of]


def find_phrases(
    phrases: Phrases, words: np.ndarray, ends: np.ndarray, places: np.ndarray, slack: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Phrase number, place of its first word and whether all words stand exactly there, for each match in an index row."""
    if not len(words) or not len(phrases.rows):
        return
    starts = np.append(0, ends)
    at = np.minimum(np.searchsorted(words, phrases.words), len(words) - 1)
    counts = np.where(words[at] == phrases.words, starts[at + 1] - starts[at], 0)
    # The last entries stand for the places of phrases that are shorter than the others.
    at, counts = np.append(at, -1), np.append(counts, np.iinfo(np.int64).max)
    alive = np.flatnonzero((counts[phrases.rows] > 0).all(axis=1))
    # Each posting as one number, in order of word and place.
    postings = np.repeat(np.arange(len(words)) << 32, np.diff(starts)) + places + GAP
    rarest_first = np.argsort(counts[phrases.rows[alive]], axis=1, kind="stable")
    lists = at[np.take_along_axis(phrases.rows[alive], rarest_first, 1)]
    sizes = counts[phrases.rows[alive, rarest_first[:, 0]]] if len(alive) else np.empty(0, np.int64)
    groups = np.cumsum(sizes) // PLACES_AT_ONCE
    for group in np.unique(groups):
        some = np.flatnonzero(groups == group)
        of, posting = spread(starts[lists[some, 0]], sizes[some])
        phrase, begin = some[of], places[posting] - rarest_first[some[of], 0]
        exact = np.ones(len(phrase), bool)
        for rank in range(1, lists.shape[1]):
            term, offset = lists[phrase, rank], rarest_first[phrase, rank]
            wanted = (term << 32) + begin + offset + GAP
            nearest = np.searchsorted(postings, wanted - slack)
            found = (term < 0) | (postings[np.minimum(nearest, len(postings) - 1)] <= wanted + slack) & (nearest < len(postings))
            if slack:
                there = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
                exact &= (term < 0) | (postings[there] == wanted)
            phrase, begin, exact = phrase[found], begin[found], exact[found]
        yield alive[phrase], begin, exact


def merged_runs(keys: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join overlapping and touching ranges of the same key."""
    order = np.lexsort((begin, keys))
    keys, begin, end = keys[order], begin[order], end[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (begin[1:] > end[:-1]))[: len(keys)]
    firsts = np.flatnonzero(new)
    return keys[firsts], begin[firsts], np.maximum.reduceat(end, firsts) if len(firsts) else end


def passages(index: DataFrame, items: DataFrame, length: int = PHRASE_WORDS, slack: int = SLACK) -> DataFrame:
    """Where documents repeat ``length`` consecutive words of ``items (item_id, text)``; shorter items count as a whole.

    Returns ``run, place`` (the document's index row and its number there), ``item, item_id, first_word,
    n_words, exact``. Overlapping phrases of one item are one passage. With ``slack``, passages whose
    words stand at most so many places off are returned too, with ``exact`` false. Items without words
    match nothing. Two different words share a code with a chance of 2**-64.

    The items are looked for in passes of PASS_WORDS words, so that each task holds a bounded
    part of them, however many there are.
    """
    if length + 2 * slack >= GAP:
        raise ValueError(f"phrase and slack must be shorter than {GAP} words")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for first, _, codes, before in text_runs(batch["text"]):
                for i, (start, end) in enumerate(zip(before[:-1], before[1:], strict=True)):
                    parts = range(start, max(start + 1, end - length + 1), PART_WORDS) if end > start else ()
                    rows.extend((batch["item"][first + i], codes[x : min(end, x + PART_WORDS + length - 1)].tobytes()) for x in parts)
            yield pa.RecordBatch.from_arrays([pa.array([x.as_py() for x, _ in rows], pa.int64()), pa.array([x for _, x in rows], pa.binary())], ["item", "codes"])

    spark = index.sparkSession
    named = stored(items.select(F.monotonically_increasing_id().alias("item"), "item_id", F.col("text").cast("string").alias("text")))
    parts = stored(named.select("item", "text").mapInArrow(cut, "item long, codes binary").withColumn("no", F.monotonically_increasing_id()))
    passes = (parts.agg(F.coalesce(F.sum(F.octet_length("codes")), F.lit(0))).first()[0] // 8) // PASS_WORDS + 1
    found = [search(index, parts.where(F.pmod(F.xxhash64("no"), F.lit(passes)) == number), length, slack) for number in range(passes)]
    everything = found[0]
    for more in found[1:]:
        everything = everything.unionByName(more)
    return everything.join(named.select("item", "item_id"), "item")


def search(index: DataFrame, parts: DataFrame, length: int, slack: int) -> DataFrame:
    """The passages of some parts of items, found in every row of the index."""
    rows = parts.select("item", "codes").collect()
    phrases = index.sparkSession.sparkContext.broadcast(
        Phrases([x.item for x in rows], [np.frombuffer(x.codes, np.uint64) for x in rows], length)
    )
    schema = "run long, place int, item long, first_word int, n_words int, exact boolean"

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = phrases.value
        sizes = (wanted.rows >= 0).sum(axis=1)
        for batch in batches:
            for run, counts, *lists in zip(*(batch[x] for x in ("run", "n_words", "words", "ends", "places")), strict=True):
                words, ends, places = (x.as_py() for x in lists)
                counts = counts.values.to_numpy()
                doc_starts = np.cumsum(counts) - counts + np.arange(len(counts)) * GAP
                for phrase, begin, exact in find_phrases(wanted, np.frombuffer(words, np.uint64), unpacked(ends), unpacked(places), slack):
                    owned = np.diff(wanted.owner_starts)[phrase]
                    of, owner = spread(wanted.owner_starts[phrase], owned)
                    keys, begin, end = merged_runs(wanted.owners[owner] * 2 + exact[of], begin[of], (begin + sizes[phrase])[of])
                    place = np.searchsorted(doc_starts, begin + 2 * slack, "right") - 1
                    begin = np.maximum(begin, doc_starts[place])
                    columns = [np.full(len(keys), run.as_py()), place, keys // 2, begin - doc_starts[place], end - begin, keys % 2 == 1]
                    yield pa.RecordBatch.from_arrays([pa.array(x).cast(t) for x, t in zip(columns, PASSAGE_ARROW.types, strict=True)], schema=PASSAGE_ARROW)

    return index.select("run", "n_words", "words", "ends", "places").mapInArrow(look_up, schema)


PASSAGE_ARROW = pa.schema(
    [("run", pa.int64()), ("place", pa.int32()), ("item", pa.int64()), ("first_word", pa.int32()), ("n_words", pa.int32()), ("exact", pa.bool_())]
)


def contaminated_documents(docs: DataFrame, items: DataFrame, target: str | None = None) -> DataFrame:
    """Which documents repeat ten consecutive words of a test item, and how much of them does.

    One row per row of ``docs (doc_id, text)``: ``n_words``; ``n_hit``, its words inside a repeated phrase;
    ``n_items`` and ``items_sha256``, the items found there; ``n_near_items``, the items of which a phrase
    stands there with words up to two places off; ``contaminated``. Null texts have no words, and a
    null item_id isn't listed, though its words count as hit. The index is kept in ``target``.
    """
    index = index_words(docs, run_dir(docs.sparkSession, "phrase_index", target) + "/index")
    found = passages(index, items)

    def longer(total, passage):
        new = F.greatest(passage["end"] - F.greatest(passage["first_word"], total["end"]), F.lit(0))
        return F.struct((total["n"] + new).alias("n"), F.greatest(total["end"], passage["end"]).alias("end"))

    nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    spans = F.sort_array(F.collect_set(F.when(F.col("exact"), F.struct("first_word", (F.col("first_word") + F.col("n_words")).alias("end")))))
    names = F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id").cast("string"))))
    hits = found.groupBy("run", "place").agg(
        F.aggregate(spans, nothing, longer)["n"].cast("long").alias("n_hit"),
        names.alias("_items"),
        F.size(F.collect_set("item_id")).cast("long").alias("n_near_items"),
    )
    rows = index.select("run", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("place", "_doc"))
    listed = F.coalesce("_items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return rows.join(hits, ["run", "place"], "left").select(
        F.col("_doc.doc_ids").alias("doc_id"),
        F.col("_doc.n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"),
        F.coalesce("n_near_items", F.lit(0).cast("long")).alias("n_near_items"),
        (n_hit > 0).alias("contaminated"),
    )
