"""Shared openings against a plain count over all prefixes."""

from __future__ import annotations

import hashlib
import random

import pytest

from probelake.llm.prefix_trie import shared_openings

SCHEMA = "conv_id long, turn int, role string, text string, path int, n int"


def plain_openings(chats: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = []
    for opening, convs in members.items():
        below = [x for x in members if x[: len(opening)] == opening]
        children = [x for x in below if len(x) == len(opening) + 1]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        ends = ",".join(str(x) for x in sorted(convs) if len(chats[x]) == len(opening))
        parent = min(members[opening[:-1]]) if opening else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(convs), len(opening), parent, len(convs), len(children), len(leaves), saved, digest))
    return sorted(out, key=str)


def made_up_chats() -> dict[int, list[tuple[str, str]]]:
    """Conversations that often open alike, many copies of one, one without turns, and a very long one."""
    rng = random.Random(8)
    say = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "hé", "ok", "no :1", "long " * 9]))
    chats = {i: [say() for _ in range(rng.randint(1, 6))] for i in range(160)}
    chats |= {i: chats[3][:2] for i in range(1_000, 1_090)}
    chats |= {-5: [], 2_000: [("user", "a"), ("assistant", "b")] * 200, 2_001: [("user", "a"), ("assistant", "b")] * 150 + [("user", "c")]}
    return chats


@pytest.mark.parametrize("tasks", ["1", "3", "40"])
def test_openings_equal_plain_count(spark, tasks):
    """However many tasks share the paths, and wherever their borders fall."""
    chats = made_up_chats()
    rows = [(c, i or None, role, text, 0, 0) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    rows = [(c, i, role or None, text or None, 0, 0) for c, i, role, text, *_ in rows] + [(None, 1, "user", "no id", 0, 0)]
    conf = {"spark.sql.shuffle.partitions": tasks, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {x: spark.conf.get(x) for x in conf}
    try:
        for x, value in conf.items():
            spark.conf.set(x, value)
        everyone = spark.createDataFrame([(x,) for x in chats], "conv_id long")
        got = shared_openings(spark.createDataFrame(rows, SCHEMA), everyone).collect()
    finally:
        for x, value in before.items():
            spark.conf.set(x, value)
    assert sorted(map(tuple, got), key=str) == plain_openings(chats)


def test_ids_of_copies_are_digested_in_pieces(spark, monkeypatch):
    from probelake.llm import prefix_trie

    monkeypatch.setattr(prefix_trie, "PIECE_CHARACTERS", 10)
    rows = [(i, 0, "user", "same", 0, 0) for i in range(200)]
    got = shared_openings(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert sorted(map(tuple, got), key=str) == plain_openings({i: [("user", "same")] for i in range(200)})


def test_no_conversations(spark):
    assert shared_openings(spark.createDataFrame([], SCHEMA)).count() == 0
