"""Random strings found by the sliding window against a plain computation of every window."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log2

from probelake.llm import secret_scan


def plain_spans(text: str) -> list[tuple[int, int]]:
    """Candidates with a window that reaches the threshold of its class and touches nothing allowed."""
    out = []
    for hit in re.finditer(secret_scan.CANDIDATE, text):
        value = hit.group()
        for pattern in secret_scan.ALLOWED:
            value = re.sub(pattern, " ", value)
        for start in range(len(value) - 19):
            window = value[start : start + 20]
            bits = next((b for pattern, b in secret_scan.CLASSES if re.search(pattern, window)), None)
            entropy = -sum(c / 20 * log2(c / 20) for c in Counter(window).values())
            if bits is not None and entropy >= bits - 1e-12:
                out.append(hit.span())
                break
    return out


def test_random_strings_equal_plain_windows(spark):
    """Made-up strings from few or many characters, none of them a real key, up to several pieces long."""
    rng = random.Random(6)
    kinds = ["0123456789", "0123456789abcdef", "abcdefghijklm", "ABCDabcd", secret_scan.ALPHABET, "ab_/-", "éA1"]
    words = ["data", "frame", "example", "/", "_", "House", "aaaaaaa", "0123456789"]

    def part() -> str:
        if rng.random() < 0.4:
            return "".join(rng.choices(words, k=rng.randint(3, 90)))
        return "".join(rng.choices(rng.choice(kinds), k=rng.choice([5, 19, 20, 21, 60, 300, 700])))

    texts = [" ".join(part() for _ in range(rng.randint(1, 6))) for _ in range(150)]
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    for r in found:
        assert [(x.start, x.end) for x in r.entropy] == plain_spans(texts[r.doc_id]), texts[r.doc_id]


def test_very_long_strings(spark):
    """A million random characters, as an embedded image has, and a long string of words."""
    image = "".join(random.Random(1).choices(secret_scan.ALPHABET[:64], k=1_000_000))
    table = spark.createDataFrame([(1, f"src {image}"), (2, "over/the_house/" * 2_000)], "doc_id long, text string")
    got = {r.doc_id: [(x.start, x.end) for x in r.entropy] for r in secret_scan.find_secrets(table).collect()}
    assert got == {1: [(4, 1_000_004)], 2: []}
