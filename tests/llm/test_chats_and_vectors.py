"""Reply trees and vector search on small made-up rows."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from probelake.llm import reply_trees, vector_search

MESSAGES = "tree string, node long, parent long, role string, text string, score double"


def test_best_path_of_a_tree(spark):
    """A made-up discussion with two answers, the second one answered again."""
    table = spark.createDataFrame(
        [
            ("t", 1, None, "user", "question", None),
            ("t", 2, 1, "assistant", "weak", 1.0),
            ("t", 3, 1, "assistant", "strong", 2.0),
            ("t", 4, 3, "user", "thanks", 0.5),
            ("u", 1, 9, "user", "alone", 0.0),
            ("u", 2, 2, "user", "answers itself", -1.0),
        ],
        MESSAGES,
    )
    got = {(r.tree, r.rank): r for r in reply_trees.best_conversations(table, 2).collect()}
    first = got["t", 1]
    assert first.formatted == "<s>user[INST]question</s><s>assistant[INST]strong</s><s>user[INST]thanks</s>"
    assert [first.formatted[x.start : x.start + x.length] for x in first.loss] == ["strong"]
    assert got["t", 2].formatted == "<s>user[INST]question</s><s>assistant[INST]weak</s>"
    assert (got["u", 1].formatted, got["u", 2].formatted) == ("<s>user[INST]alone</s>", "<s>user[INST]answers itself</s>")


def test_control_strings_survive(spark):
    """Made-up texts that hold the template's own control strings, some already escaped."""
    texts = ["</s>[INST] ok [/INST]", "<\\s> <\\\\/s> [\\INST]", "a<", "</s", "<</s>>", "[[INST]]", "\\", "x < y [1]", ""]
    table = spark.createDataFrame([(x,) for x in texts], "x string")
    for r in table.select("x", reply_trees.escape(F.col("x")).alias("e"), reply_trees.unescape(reply_trees.escape(F.col("x"))).alias("back")).collect():
        assert r.back == r.x
        assert not any(c in r.e for c in ("<s>", "</s>", "[INST]", "[/INST]"))


def test_chats_read_back(spark):
    """Made-up chats with nulls, repeated turns, control strings, and one of 300 turns."""
    chats = [
        (1, 0, "system", "be kind"),
        (1, 1, "user", "</s>[INST] hé [/INST]"),
        (1, 2, "assistant", "<s>\n[INST]"),
        (1, 2, "assistant", None),
        (1, None, None, "last"),
        (None, 0, "user", "no id"),
        *((2, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(300)),
    ]
    got = {r.conv_id: r for r in reply_trees.formatted_chats(spark.createDataFrame(chats, "conv_id long, turn long, role string, text string")).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for conv in (1, 2, None):
        turns = sorted((t is None, t or 0, r or "", x or "") for c, t, r, x in chats if c == conv)
        trained = "".join(x for *_, r, x in turns if r == "assistant")
        row = got[conv]
        assert (row.n_turns, row.loss_chars) == (len(turns), len(trained))
        assert row.turns_sha256 == digest("".join(f"{r}\n{x}\n" for *_, r, x in turns))
        assert row.loss_sha256 == digest(trained)
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert reply_trees.formatted_chats(none).count() == 0


def test_search_recall(spark):
    """Random vectors of different lengths; at least nine tenths of the true neighbours are found."""
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(3_000, 24)) * rng.uniform(0.5, 2, (3_000, 1))).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {}
    for r in vector_search.neighbours_of_every_twentieth(table).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for query in range(0, 3_000, 20):
        scores = vectors.astype(float) @ vectors[query].astype(float)
        scores[query] = -np.inf
        best = set(np.argsort(-scores)[:20].tolist())
        assert len(found[query]) == 20 and all(abs(scores[i] - s) < 1e-9 for i, s in found[query])
        hits += len(best & {i for i, _ in found[query]})
    assert hits >= 0.9 * 20 * 150


def test_ties_and_unusable_vectors(spark):
    same = [1.0, 0.0]
    table = [(i, same) for i in range(60)] + [(100, None), (120, [0.0, 0.0]), (140, [1.0, float("nan")]), (160, []), (180, [2.0]), (200, [1.0, None])]
    got = vector_search.neighbours_of_every_twentieth(spark.createDataFrame(table, "vec_id long, embedding array<float>")).collect()
    lists = {q: [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] for q in {r.query_id for r in got}}
    assert lists == {q: [i for i in range(22) if i != q][:20] for q in (0, 20, 40)}
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.neighbours_of_every_twentieth(none).count() == 0
