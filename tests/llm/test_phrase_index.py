"""Benchmark passages found through the positional index, against a plain comparison of all phrases."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from probelake.llm import phrase_index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall("".join(x.lower() if x.isascii() else x for x in text or ""))


def plain_report(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    """Compare every phrase of every item with every place of every document."""
    out = []
    for doc_id, text in docs:
        words, hit, names = words_of(text), set(), set()
        for item_id, item in items:
            item = words_of(item)
            size = min(10, len(item))
            for phrase in {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else ():
                for start in range(len(words) - size + 1):
                    if tuple(words[start : start + size]) == phrase:
                        hit.update(range(start, start + size))
                        names.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        out.append((doc_id, len(words), len(hit), len(names), digest, bool(hit)))
    return sorted(out, key=str)


@pytest.fixture(params=[1 << 20, 300])
def run_bytes(request, monkeypatch):
    """Whole documents per index row, and rows and slices far shorter than a document."""
    monkeypatch.setattr(phrase_index, "RUN_BYTES", request.param)


def test_report_equals_plain_comparison(spark, run_bytes):
    """Made-up texts of few different words, so that phrases often agree in part."""
    rng = random.Random(3)
    say = lambda n, words="a b cé Döner ñ 7 x9": rng.choice([" ", ", ", "-"]).join(rng.choices(words.split(), k=n))
    items = [(i, say(rng.choice([4, 9, 10, 11, 30]))) for i in range(25)]
    items += [(27, items[0][1]), (28, "a " * 40)]
    docs = [(i, say(rng.randint(0, 60)) + " " + rng.choice(items)[1].replace("a", "A")) for i in range(60)]
    docs += [(i, say(80)) for i in range(60, 90)]
    docs += [(None, items[3][1]), (500, None), (501, ""), (502, "A " * 3_000), (502, "A " * 3_000), (503, "z" * 2_000 + " a")]
    items += [(25, None), (26, "...")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("place", F.lit(1)).repartition(3)
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = phrase_index.contaminated_documents(table, tests).drop("n_near_items").collect()
    assert sorted(map(tuple, got), key=str) == plain_report(docs, items)


def test_passes_over_the_index_add_up(spark, monkeypatch):
    monkeypatch.setattr(phrase_index, "PASS_WORDS", 40)
    monkeypatch.setattr(phrase_index, "PART_WORDS", 16)
    long_item = " ".join(f"w{i}" for i in range(200))
    docs = [(1, long_item), (2, " ".join(f"w{i}" for i in range(90, 120))), (3, "w1 w3 w5")]
    got = phrase_index.contaminated_documents(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([("t", long_item)], "item_id string, text string")
    )
    assert {r.doc_id: (r.n_hit, r.n_items) for r in got.collect()} == {1: (200, 1), 2: (30, 1), 3: (0, 0)}


def test_slightly_changed_passages_are_near(spark):
    item = "one two three four five six seven eight nine ten"
    docs = [(1, f"so {item} end"), (2, item.replace("two three", "two and three")), (3, item.replace("five six", "six five")), (4, "one two three")]
    got = phrase_index.contaminated_documents(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(9, item)], "item_id long, text string")
    )
    assert {r.doc_id: (r.n_items, r.n_near_items) for r in got.collect()} == {1: (1, 1), 2: (0, 1), 3: (0, 1), 4: (0, 0)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert phrase_index.contaminated_documents(docs, items).count() == 0
    assert [r.contaminated for r in phrase_index.contaminated_documents(one, items).collect()] == [False]


def test_words_have_equal_codes_only_if_equal():
    words = ["abc", "ABC", "acb", "ab", "a", "é", "e", "00", "0"]
    data = np.frombuffer("-".join(words).encode(), np.uint8)
    codes = phrase_index.word_codes(data, np.array([0, len(data)]))[0]
    assert len(codes) == len(words) and codes[0] == codes[1] and len(set(codes.tolist())) == len(words) - 1
