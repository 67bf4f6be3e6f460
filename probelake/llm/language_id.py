"""Language identification by cross-parsing.

The labelled text of each language becomes a suffix automaton, which accepts exactly the
strings that occur in it. A document is parsed greedily into the longest phrases that each
automaton accepts. The better a language's text predicts the document, the fewer phrases are
needed; naming a phrase takes about log2 of the reference's length in bits, so the phrase
count times that, per character, estimates the cross entropy. The lowest wins.

Phrases end at word ends, so each distinct word of a batch is parsed once, all words at the
same time.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelake.llm.common import free_name

UNDETERMINED = "und"
LONGEST_WORD = 32
TEXTS_AT_ONCE = 2_000
PREDICTION = "lang_pred string, score double"


def held_out() -> Column:
    """A fixed quarter of the documents, chosen by doc_id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def letter_words(texts: pa.Array) -> pa.ListArray:
    """Lower-cased runs of letters, longer ones cut, each with a space on either side of the word."""
    letters = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}]+", " ")
    return pc.ascii_split_whitespace(
        pc.replace_substring_regex(letters, rf"(\p{{L}}{{{LONGEST_WORD}}})", r"\1 ")
    )


class SuffixAutomaton:
    """The suffix automaton of a text: state and character to next state.

    Most states have a single edge, which is looked up directly. The other edges of branching states are sorted by
    state and character, and only the first state has a place for every character, so memory grows with the
    text and not with the alphabet.

    The last state accepts nothing; parsing starts there, so that every phrase start fails
    once and is counted.
    """

    def __init__(self, codes: np.ndarray, alphabet: int):
        following, link, length, last = [{}], [-1], [0], 0
        for c in codes.tolist():
            new = len(following)
            following.append({})
            length.append(length[last] + 1)
            link.append(0)
            p, last = last, new
            while p >= 0 and c not in following[p]:
                following[p][c] = new
                p = link[p]
            if p < 0:
                continue
            q = following[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
                continue
            split = len(following)
            following.append(dict(following[q]))
            length.append(length[p] + 1)
            link.append(link[q])
            link[q] = link[new] = split
            while p >= 0 and following[p].get(c) == q:
                following[p][c] = split
                p = link[p]
        self.dead, self.alphabet = len(following), alphabet
        edges = np.array([(state, c, to) for state, out in enumerate(following) for c, to in out.items()], np.int64).reshape(-1, 3)
        edges = edges[np.lexsort((edges[:, 1], edges[:, 0]))]
        state, char, to = edges.T
        first = np.append(True, state[1:] != state[:-1])[: len(state)]
        self.start = np.full(alphabet, -1, np.int32)
        self.start[char[state == 0]] = to[state == 0]
        self.char, self.to = np.full((2, self.dead + 1), -1, np.int32)
        self.char[state[first]], self.to[state[first]] = char[first], to[first]
        self.branches = np.zeros(self.dead + 1, bool)
        self.branches[state[~first]] = True
        # The last key is above all that are looked up.
        self.keys = np.append(state[~first] * alphabet + char[~first], np.iinfo(np.int64).max)
        self.targets = np.append(to[~first], -1).astype(np.int32)

    def follow(self, state: np.ndarray, char: np.ndarray) -> np.ndarray:
        """The next state of each pair, -1 where there is none."""
        to = np.where(self.char[state] == char, self.to[state], -1)
        more = np.flatnonzero((to < 0) & self.branches[state])
        wanted = state[more].astype(np.int64) * self.alphabet + char[more]
        at = np.searchsorted(self.keys, wanted)
        to[more] = np.where(self.keys[at] == wanted, self.targets[at], -1)
        return to

    def phrases(self, words: np.ndarray) -> np.ndarray:
        """Greedy phrase count of each row of ``words``, character codes padded with -1 at the end."""
        state = np.full(len(words), self.dead, np.int32)
        count = np.zeros(len(words), np.int32)
        for at in range(words.shape[1]):
            live = np.flatnonzero(words[:, at] >= 0)
            char = words[live, at]
            to = self.follow(state[live], char)
            ends = to < 0
            count[live[ends]] += 1
            to[ends] = self.start[char[ends]]
            state[live] = np.where(to < 0, self.dead, to)
        return count


class CrossParser:
    """Automata of several languages over one alphabet; unknown characters are one more letter."""

    def __init__(self, references: tuple[tuple[str, str], ...]):
        self.languages = [x for x, _ in references]
        alphabet = sorted({ord(c) for _, text in references for c in text})
        self.code = np.full(0x110000, len(alphabet), np.int16)
        self.code[alphabet] = np.arange(len(alphabet))
        self.code[0] = -1
        self.automata = [SuffixAutomaton(self.codes(np.array([text]))[0], len(alphabet) + 1) for _, text in references]
        self.bits = np.log2([max(2, len(text)) for _, text in references])

    def codes(self, words: np.ndarray) -> np.ndarray:
        return self.code[words.view(np.uint32).reshape(len(words), -1)]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of the best language (-1 without letters) and its share of the belief."""
        words = letter_words(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        spaced = np.array([f" {w} " if w else "" for w in coded.dictionary.to_pylist()], f"<U{LONGEST_WORD + 2}")
        codes = self.codes(spaced)
        said = coded.indices.to_numpy()
        offsets = np.asarray(words.offsets) - words.offsets[0].as_py()
        bits = np.zeros((len(texts), len(self.languages)))
        for i, automaton in enumerate(self.automata):
            upto = np.append(0, np.cumsum(automaton.phrases(codes)[said]))
            bits[:, i] = np.diff(upto[offsets]) * self.bits[i]
        best = bits.argmin(axis=1)
        belief = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -60)).sum(axis=1)
        empty = bits.max(axis=1) == 0
        return np.where(empty, -1, best), np.where(empty, 0.0, belief)


@lru_cache(maxsize=1)
def shared_parser(references: tuple[tuple[str, str], ...]) -> CrossParser:
    """One parser per worker process, kept between tasks."""
    return CrossParser(references)


def reference_texts(
    docs: DataFrame, documents: int = 200, characters: int = 24_000
) -> tuple[tuple[str, str], ...]:
    """Labelled text per language: the words of up to ``documents`` whole documents with up to ``characters`` together.

    This is the bounded sample that the model learns from: rows outside the held-out quarter in an order
    set by their hash, those longer than a twentieth of ``characters`` last. Rows without label or letters are left out. A text is cut
    only if it comes first and is longer than ``characters`` by itself.
    """
    words = F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}]+", " "))
    labelled = docs.where(~held_out() & F.col("lang").isNotNull()).select(
        "lang", words.alias("words"), F.xxhash64("doc_id", "text").alias("place")
    )
    usable = labelled.where("words != ''").withColumn("size", F.length("words") + 1)
    order = Window.partitionBy("lang").orderBy(F.col("size") > characters // 20, "place", "words")
    first = usable.withColumn("n", F.row_number().over(order)).where(F.col("n") <= documents)
    so_far = F.sum("size").over(Window.partitionBy("lang").orderBy("n"))
    chosen = first.withColumn("upto", so_far).where((F.col("upto") <= characters) | (F.col("n") == 1))
    joined: dict[str, list[str]] = {}
    for lang, _, part in sorted(chosen.select("lang", "n", F.substring("words", 1, characters)).collect()):
        joined.setdefault(lang, []).append(part)
    return tuple((lang, f" {' '.join(parts)} ") for lang, parts in sorted(joined.items()))


def language_of(references: tuple[tuple[str, str], ...]) -> Column:
    """Struct ``(lang_pred, score)`` for the column ``text``: the whole text decides.

    ``und`` with score 0 marks a null text, a text without letters, or a model without languages.
    """

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        parser = shared_parser(references)
        best, score = np.full(len(texts), -1), np.zeros(len(texts))
        for first in range(0, len(texts) if parser.languages else 0, TEXTS_AT_ONCE):
            part = slice(first, first + TEXTS_AT_ONCE)
            best[part], score[part] = parser.predict(texts[part])
        names = pa.array([*parser.languages, UNDETERMINED])
        return pa.StructArray.from_arrays([names.take(pa.array(best % len(names))), pa.array(score)], ["lang_pred", "score"])

    # Otherwise a filter on the result would predict every text a second time, in a second Python worker.
    return predict.asNondeterministic()(F.col("text").cast("string"))


def document_languages(docs: DataFrame) -> DataFrame:
    """Predicted language and score of every document; ``held_out`` marks those the model never saw."""
    found = docs.select("doc_id", held_out().alias("held_out"), language_of(reference_texts(docs)).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def name_languages(docs: DataFrame) -> DataFrame:
    """``docs`` with the predicted language where ``lang`` is null, without texts that have no language.

    Null texts and those without letters have none. Where no document is labelled, no language can be
    named, but texts with letters still have one.
    """
    references = reference_texts(docs)
    if not references:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    name = free_name(docs, "_found")
    found = docs.withColumn(name, language_of(references)).where(F.col(f"{name}.lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", f"{name}.lang_pred")).select(*docs.columns)
