"""Tokenise documents and pack them into training sequences with little padding.

Documents are dealt into random groups of a few megabytes of text. Each group is one bounded
task: it tokenises its texts, cuts documents that exceed a sequence, and packs the pieces by
first-fit decreasing. A tournament tree over the free room of all sequences finds the first
one that fits in logarithmic time. Groups share nothing, so a lost task is simply run again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.llm.common import text_or_empty

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
PACKED_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
)


class WordTokenizer:
    """Token ids of whole texts, with each distinct word tokenised once.

    It serves tokenizers that ignore case and white space and never join characters across
    white space or between a letter and a following mark such as a comma, so the ids of a text
    are those of its parts in turn. Up to ``most_words`` parts are remembered between calls.

    Two kinds of texts are no such sum of parts and are tokenised whole: those with the string of
    an added token such as ``<|endoftext|>``, in any case, and those with a combining mark on a
    capital, as composing the two can give another letter after lower-casing than before.
    """

    MARK_AFTER_LETTER = r"([A-Za-z])([.,;:!?|#$%&*)]+)"
    MARKED_CAPITAL = r"[A-Z]\p{M}"

    def __init__(self, path: str, most_words: int = 150_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = [f"(?i:{re.escape(x.content)})" for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.indivisible = "|".join([self.MARKED_CAPITAL, *added])
        self.most_words = most_words
        self.known: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.lengths = np.empty(0, np.int64)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, ``end_id`` after each text, and the number of ids per text."""
        apart = pc.match_substring_regex(texts, self.indivisible)
        whole = np.flatnonzero(apart.to_numpy(zero_copy_only=False))
        if not len(whole):
            return self.encode_words(texts, end_id)
        tokens, counts = self.encode_words(pc.if_else(apart, pa.scalar("", texts.type), texts), end_id)
        codes = [self.whole_ids(texts[i].as_py()) for i in whole.tolist()]
        lengths = np.fromiter(map(len, codes), np.int64, len(codes))
        ends = np.cumsum(counts)[whole] - 1
        counts[whole] += lengths
        return np.insert(tokens, np.repeat(ends, lengths), np.concatenate(codes)), counts

    def whole_ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def encode_words(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode()``, for texts whose ids are those of their words."""
        words = pc.ascii_split_whitespace(
            pc.replace_substring_regex(pc.ascii_lower(texts), self.MARK_AFTER_LETTER, r"\1 \2")
        )
        coded = words.flatten().dictionary_encode()
        numbers, ids, lengths = self.numbered(coded.dictionary.to_pylist())
        ids, lengths = np.append(ids, np.uint32(end_id)), np.append(lengths, 1)
        ends = np.asarray(words.offsets)[1:] - words.offsets[0].as_py()
        said = np.insert(numbers[coded.indices.to_numpy()], ends, len(lengths) - 1)
        count = lengths[said]
        upto = np.cumsum(count)
        shift = (np.cumsum(lengths) - lengths)[said] - upto + count
        tokens = ids[np.repeat(shift, count) + np.arange(upto[-1])]
        return tokens, np.diff(upto[ends + np.arange(len(ends))], prepend=0)

    def numbered(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A number for each word, with the ids of all numbered words in turn and their lengths."""
        before = len(self.lengths)
        numbers = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(numbers < 0)
        new = [words[i] for i in missing]
        codes = [x.ids for x in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        numbers[missing] = before + np.arange(len(new))
        ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(codes), np.uint32)])
        lengths = np.concatenate([self.lengths, np.fromiter(map(len, codes), np.int64, len(codes))])
        upto = min(len(lengths), self.most_words)
        if upto > before:
            self.known.update(zip(new, range(before, upto)))
            self.lengths = lengths[:upto].copy()
            self.ids = ids[: self.lengths.sum()].copy()
        return numbers, ids, lengths


def text_slices(batch: pa.RecordBatch, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in slices of about ``most_bytes`` of text, as tokenising takes many times a text's memory.

    A longer text is not cut; it begins a slice.
    """
    upto = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
    cuts = (np.flatnonzero(np.diff(upto // most_bytes)) + 1).tolist()
    for start, end in zip([0, *cuts], [*cuts, len(batch)]):
        yield batch.slice(start, end - start)


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """``(bin, offset)`` for each size, given in decreasing order: the first bin with room takes it.

    ``room`` is a tournament tree: a node holds the most room of any bin below it, so the
    first bin that fits is found by walking down, left if the left side has room.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    places = []
    for size in sizes:
        node = 1
        while node < leaves:
            node *= 2
            node += room[node] < size
        places.append((node - leaves, capacity - room[node]))
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return places


def pack_tokens(ids: pa.Array, tokens: np.ndarray, counts: np.ndarray, capacity: int, first: int) -> pa.RecordBatch:
    """Cut the documents into pieces of at most ``capacity`` tokens and place them in sequences from ``first`` on.

    A document's full pieces are sequences of their own; its remainder is packed. Equal
    lengths are placed by id and content, whatever order the rows arrived in.
    """
    pieces = -(-counts // capacity)
    doc = np.repeat(np.arange(len(counts)), pieces)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = number * capacity
    length = np.minimum(counts[doc] - start, capacity)
    at = (np.cumsum(counts) - counts)[doc] + start
    doc_id = pc.fill_null(ids, -1).to_numpy(zero_copy_only=False)[doc]
    order = np.lexsort((tokens[at], counts[doc], start, doc_id, -length))
    placed = np.array(first_fit_decreasing(length[order].tolist(), capacity), np.int64).reshape(-1, 2)
    place = np.empty_like(placed)
    place[order] = placed
    offsets = np.append(at, len(tokens)).astype(np.int64) * 4
    binary = pa.Array.from_buffers(
        pa.large_binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(tokens.astype("<u4"))]
    )
    columns = [ids.take(pa.array(doc)), start, length, counts[doc], first + place[:, 0], place[:, 1]]
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
    return pa.RecordBatch.from_arrays(
        [*(pa.array(x).cast(pa.int64()) for x in columns), binary.cast(pa.binary())], names=names
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    end_id: int = END_OF_DOCUMENT,
    capacity: int = 4096,
    group_bytes: int = 8 << 20,
) -> DataFrame:
    """Pack ``docs (doc_id, text)`` into sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``doc_tokens`` (of the whole document), ``sequence_id``, ``offset`` (in the sequence) and
    ``token_ids`` (little-endian unsigned 32-bit). ``end_id`` ends each document. A null or empty
    text is that one token. Repeated rows are packed as often as they occur. ``tokenizer_path``
    defaults to the word tokenizer in the folder TOKENIZER_DIR; it must be readable on executors.

    The number of groups follows from the bytes of all texts. A group that still holds several
    times ``group_bytes``, because one row repeats very often, is packed in several parts.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    size = F.octet_length(text_or_empty()) + 64
    groups = (docs.select(F.sum(size)).first()[0] or 0) // group_bytes + 1
    dealt = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("pack"),
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
    )
    most_tokens = 4 * group_bytes

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(path)
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        first = None

        def packed() -> pa.RecordBatch:
            ids = pa.concat_arrays([x[0] for x in held])
            return pack_tokens(
                ids, np.concatenate([x[1] for x in held]), np.concatenate([x[2] for x in held]), capacity, first
            )

        for batch in chain.from_iterable(map(text_slices, batches)):
            if first is None:
                first = batch["pack"][0].as_py() << 32
            held.append((batch["doc_id"], *tokenizer.encode(batch["text"], end_id)))
            if sum(len(x[1]) for x in held) > most_tokens:
                yield (out := packed())
                first = pc.max(out["sequence_id"]).as_py() + 1
                held = []
        if held:
            yield packed()

    return dealt.groupBy("pack").applyInArrow(pack, PACKED_SCHEMA)


_tokenizers: dict[str, WordTokenizer] = {}


def shared_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process and file, kept between tasks."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def packed_pieces(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its token ids."""
    return pack_documents(docs, tokenizer_path).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
