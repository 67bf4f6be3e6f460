"""The document jobs on small made-up rows: known results, plain recomputation, and odd tables."""

from __future__ import annotations

import hashlib
import io
import os
import random
import zlib
from collections import Counter, defaultdict
from contextlib import redirect_stdout

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from probelake.llm import common, exact_dedup, language_id, mixing, packing, quality, secret_scan, sharding, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, _row_key string, copies int"
SYLLABLES = {"en": "the ing and thor wh er on".split(), "fr": "eau ou ment ç é tion qui".split(), "de": "sch ung keit ü ver ein ß".split()}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def rows() -> list[tuple]:
    """Made-up documents with nulls, empty and very long texts, repeated rows and repeated keys."""
    rng = random.Random(5)
    out = []
    for i in range(240):
        lang = ("en", "fr", "de")[i % 3]
        out.append((i, sentence(rng, lang, rng.randint(3, 200)), lang, f"s{i % 7}", 1, 9, "k", 2))
    long_text = sentence(rng, "en", 30_000)
    return [
        *out,
        (300, long_text, "en", "s1", 1, 9, "k", 2),
        (301, long_text.upper(), None, "s1", None, None, None, None),
        (302, out[4][1], "fr", None, 1, 9, "k", 2),
        (302, out[4][1], "fr", None, 1, 9, "k", 2),
        (303, None, "en", "s2", 0, 9, "k", 2),
        (304, "", None, "s2", 0, 9, "k", 2),
        (305, " \n\t ", "en", "s2", 4, 9, "k", 2),
        (None, "no id here", "en", "s3", 10, 9, "k", 2),
        (None, None, None, None, None, None, None, None),
        (306, "12 34 -- 56", "de", "s3", 11, 9, "k", 2),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(5).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ids(table) -> list[str]:
    return sorted(str(r.doc_id) for r in table.select("doc_id").collect())


def test_mix_meets_targets(docs):
    got = mixing.words_taken(docs).collect()
    assert sorted(str(r.doc_id) for r in got) == ids(docs)
    sizes, words = defaultdict(int), {}
    for r in rows():
        sizes[r[3]] += len((r[1] or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), 1.5 * sum(sizes.values())
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * share > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in full} or {s: weight[s] * share for s in free}
        left -= sum(2 * sizes[s] for s in full)
        free = free - full if full else set()
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        words[r.source_size] = words.get(r.source_size, 0) + r.taken
    by_size = {sizes[s]: target[s] for s in order}
    assert {r.source_size: round(r.target, 3) for r in got} == {k: round(v, 3) for k, v in by_size.items()}
    assert all(abs(words[k] - v) <= 1 for k, v in by_size.items())


def test_schedule_decides_what_is_taken(docs, monkeypatch):
    """Without every second slot, about half of the words are taken, and only from the slots left."""
    everything = sum(r.taken for r in mixing.words_taken(docs).collect() if r.size < 1_000)
    schedule = mixing.slot_schedule
    monkeypatch.setattr(mixing, "slot_schedule", lambda targets, words: schedule(targets, 100).where("slot % 2 = 0"))
    got = mixing.mix_sources(mixing.sized_documents(docs)).where("taken > 0").collect()
    assert got and all(r.slot % 2 == 0 for r in got)
    assert 0.3 < sum(r.taken for r in got if r.size < 1_000) / everything < 0.7


def test_mix_is_even_over_time(docs):
    targets = docs.sparkSession.createDataFrame(
        [("a", 0, 10, 1.0, 600_000, 600_000), ("b", 1, 10, 1.0, 300_000, 900_000), ("c", 2, 10, 1.0, 100_000, 1_000_000)],
        "source_key string, source_no int, source_size long, target double, goal long, up_to long",
    )
    slots = {r.slot: (r.source_no, r.rank) for r in mixing.slot_schedule(targets, 1_000).collect()}
    assert sorted(slots) == list(range(1_000))
    for end in (100, 250, 500, 1_000):
        seen = Counter(slots[i][0] for i in range(end))
        assert all(abs(seen[s] - p * end) < 4 for s, p in enumerate((0.6, 0.3, 0.1)))
    assert all(sorted(r for s, r in slots.values() if s == k) == list(range(n)) for k, n in enumerate((600, 300, 100)))


def test_mixed_documents_hold_the_words_taken(docs):
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    words = mixed.select(F.sum(mixing.word_count(mixing.text_or_empty()))).first()[0]
    assert words == mixing.words_taken(docs).select(F.sum("taken")).first()[0]
    texts = {r[1] for r in rows()}
    cut = [r.text for r in mixed.collect() if r.text not in texts]
    assert len(cut) <= 8 and all(any(t and t.startswith(c) for t in texts) for c in cut)


def test_packing_keeps_every_token(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    pieces = packing.pack_documents(docs).collect()
    parts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.token_ids) == 4 * p.length
        sequences[p.sequence_id].append((p.offset, p.length))
        if p.doc_id not in (None, 302):
            parts[p.doc_id].append((p.start, p.token_ids, p.doc_tokens))
    for places in sequences.values():
        upto = 0
        for offset, length in sorted(places):
            assert offset == upto
            upto += length
        assert upto <= 4096
    for doc_id, text, *_ in rows():
        if doc_id in parts:
            want = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
            got = b"".join(x for _, x, _ in sorted(parts[doc_id]))
            assert got == want.tobytes() and parts[doc_id][0][2] == len(want)
    assert sum(p.doc_id == 302 for p in pieces) == 2
    used = sum(p.length for p in pieces)
    assert len(sequences) == -(-used // 4096)


def test_token_ids_are_those_of_the_whole_text():
    """Made-up texts with added tokens, near misses of them, and combining marks."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    tokenizer = packing.WordTokenizer(path)
    parts = ["<|endoftext|>", "<|startoftext|>", "<|EndOfText|>", "<|endoftext", "J\u030c", "H\u0331", "E\u0301", "e\u0301"]
    parts += ["\u0301", "It's", "WORD", "word", ".", ",'s", "|>", "12", " ", "\n", "\u00a0", "\u0915\u093f", "\u0130", "\u212a", "=\u0338"]
    rng = random.Random(6)
    texts = ["one<|endoftext|>two", "J\u030c H\u0331", "", "plain words."]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(3_000)]
    texts += ["".join(rng.choices(parts[7:], k=rng.randint(1, 9))) for _ in range(3_000)]
    tokens, counts = tokenizer.encode(pa.array(texts), 2)
    got = np.split(tokens, np.cumsum(counts)[:-1])
    for text, found in zip(texts, got, strict=True):
        assert found.tolist() == [*tokenizer.tokenizer.encode(text, add_special_tokens=False).ids, 2], ascii(text)


def test_text_slices_hold_every_row_once_and_are_bounded():
    texts = ["", "a" * 30, "b" * 4, "", "c" * 5, "d" * 100, "e", "", "f" * 9, "g" * 10]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(10)), "text": texts})
    slices = list(packing.text_slices(batch, 10))
    assert pa.Table.from_batches(slices).to_pydict() == batch.to_pydict()
    assert all(sum(map(len, x["text"].to_pylist()[1:])) < 10 for x in slices)
    assert len(list(packing.text_slices(batch))) == 1


def test_first_fit_decreasing_matches_a_plain_search():
    sizes = sorted(np.random.default_rng(1).integers(1, 100, 300).tolist(), reverse=True)
    free, want = [], []
    for size in sizes:
        at = next((i for i, room in enumerate(free) if room >= size), len(free))
        free += [100] * (at == len(free))
        want.append((at, 100 - free[at]))
        free[at] -= size
    assert packing.first_fit_decreasing(sizes, 100) == want


def lowered(text: str | None) -> str:
    return (text or "").translate(str.maketrans(exact_dedup.UPPER, exact_dedup.LOWER))


def test_exact_copies(docs):
    groups = defaultdict(list)
    for r in rows():
        groups[hashlib.sha256(lowered(r[1]).encode()).hexdigest()].append(r[0])
    got = exact_dedup.repeated_documents(docs).collect()
    assert sorted(str(r.doc_id) for r in got) == ids(docs)
    for r in got:
        group = groups[r.text_sha256]
        assert (r.group_size, r.keep_id) == (len(group), max((x for x in group if x is not None), default=None))
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter(groups.keys())
    assert all(r.doc_id == r.keep_id for r in got if r.kept)
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(lowered(r.text) for r in kept.collect()) == sorted({lowered(r[1]) for r in rows()})


def test_index_decides_about_copies(spark, monkeypatch):
    """With an index that names other winners, copies of indexed texts follow it."""
    table = spark.createDataFrame([(i, f"t{i % 10}") for i in range(40)] + [(i, "old") for i in (1, 2)], "doc_id long, text string")
    build = exact_dedup.build_index
    monkeypatch.setattr(exact_dedup, "build_index", lambda groups, shards: build(groups.withColumn("keep_id", F.lit(-1).cast("long")), shards))
    got = exact_dedup.repeated_documents(table).collect()
    assert {r.keep_id for r in got if r.group_size == 4} == {-1} and {r.keep_id for r in got if r.group_size == 2} == {2}


def test_copies_split_over_tasks(docs, monkeypatch):
    """Shards shared by several tasks, with and without an index row, give the same answer."""
    want = Counter(exact_dedup.repeated_documents(docs).collect())
    monkeypatch.setattr(exact_dedup, "ROWS_PER_TASK", 7)
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_SHARD", 20)
    assert Counter(exact_dedup.repeated_documents(docs).collect()) == want


def test_copies_of_documents_outside_the_index(spark):
    """Digests that the index lacks are grouped among themselves, those it holds get its winner."""
    digest = lambda x: hashlib.sha256(x.encode()).digest()
    schema = "digest binary, doc_id long, copies long"
    old = spark.createDataFrame([(digest("a"), 5, 1), (digest("b"), 6, 2)], schema)
    index = exact_dedup.build_index(exact_dedup.digest_groups(old), 3)
    new = spark.createDataFrame([(digest("a"), 1, 1), (digest("c"), 2, 1), (digest("c"), 3, 2)], schema)
    got = exact_dedup.drop_repeats(new, index, 3).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == [
        (1, 5, 1, False),
        (2, 3, 3, False),
        (3, 3, 3, False),
        (3, 3, 3, True),
    ]


def test_perfect_hash_has_no_gaps():
    digests = np.random.default_rng(2).integers(0, 256, (5_000, 32), np.uint8)
    hashed, slot_of = exact_dedup.PerfectHash.build(digests)
    assert sorted(slot_of.tolist()) == list(range(5_000))
    assert (hashed.find(digests) == slot_of).all()


def test_perfect_hash_is_found_for_digests_that_differ_in_one_quarter():
    """Digests whose words are equal but for multiples of four; each pair must be told apart at some level."""
    for n in range(1, 200):
        digests = np.array([[8, 4, 4, 4], [8 + 4 * n, 4, 4, 4]], np.uint64).view(np.uint8)
        places = [exact_dedup.PerfectHash.place(digests, level, 4) for level in range(200)]
        assert any(a != b for a, b in places)


def test_language_is_predicted_once_per_text(docs):
    """A filter and a column use the prediction; the plan has one Python step."""
    plan = io.StringIO()
    with redirect_stdout(plan):
        language_id.name_languages(docs).explain()
    assert plan.getvalue().count("ArrowEvalPython") == 1


def test_language_on_unseen_documents(docs):
    want = {r[0]: r[2] for r in rows()[:240]}
    got = {r.doc_id: r for r in language_id.document_languages(docs).collect()}
    unseen = [i for i in want if zlib.crc32(str(i).encode()) % 4 == 2]
    assert all(got[i].held_out == (i in unseen) for i in want)
    assert sum(got[i].lang_pred == want[i] for i in unseen) >= 0.95 * len(unseen)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {got[i].lang_pred for i in (303, 304, 305, 306)} == {"und"}
    assert not {303, 304, 305, 306} & {r.doc_id for r in language_id.name_languages(docs).collect()}


def test_missing_labels_are_filled_in(docs):
    """A label that is there stays, and every other document gets the predicted one."""
    some = docs.withColumn("lang", F.when(F.col("doc_id") % 5 != 0, F.col("lang")))
    named = {r.doc_id: r.lang for r in language_id.name_languages(some).collect()}
    want = {r[0]: r[2] for r in rows()[:240]}
    assert all(named[i] == want[i] for i in want if i % 5)
    filled = [i for i in want if i % 5 == 0]
    assert sum(named[i] == want[i] for i in filled) >= 0.95 * len(filled)


def test_labelled_sample_is_bounded(spark):
    """Rows without id or with the same one, and very long texts, never make the sample larger than stated."""
    table = [(None if i % 2 else 1, f"mot{chr(97 + i % 26)} " * 10, "fr") for i in range(3_000)] + [(9, "word " * 50_000, "en"), (9, "one", "en")]
    docs = spark.createDataFrame(table, "doc_id long, text string, lang string").repartition(4)
    learned = dict(language_id.reference_texts(docs, documents=20, characters=5_000))
    assert len(learned["fr"].split()) == 200 and learned["en"] == " one "
    only_long = dict(language_id.reference_texts(docs.where("text like 'word%'"), characters=5_000))
    assert 4_990 <= len(only_long["en"]) <= 5_002


def test_memory_does_not_grow_with_the_alphabet():
    codes = np.random.default_rng(0).integers(0, 7_000, 60_000)
    automaton = language_id.SuffixAutomaton(codes, 7_000)
    held = sum(x.nbytes for x in vars(automaton).values() if isinstance(x, np.ndarray))
    assert held < 10 << 20


def test_documents_without_labels_are_kept(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = language_id.name_languages(unlabelled)
    assert kept.columns == docs.columns
    want = [str(r[0]) for r in rows() if any(c.isalpha() for c in r[1] or "")]
    assert ids(kept) == sorted(want)


def test_language_labelled_only_on_tables_of_figures_is_learned(spark):
    texts = {"en": "the thing and other words", "fr": "eau " + "1,234.50 | " * 200 + "question"}
    table = [(i, texts[lang], lang) for i in range(20) for lang in texts]
    learned = language_id.reference_texts(spark.createDataFrame(table, "doc_id long, text string, lang string"))
    assert [lang for lang, _ in learned] == ["en", "fr"]


def test_automaton_accepts_exactly_the_substrings():
    text = "abcbcabcab"
    automaton = language_id.SuffixAutomaton(np.array([ord(c) - 97 for c in text]), 3)
    for word in ("abc", "bcbca", "cabcab", "aabb", "cccc", "abcabcabc"):
        phrases, rest = 0, word
        while rest:
            size = max(n for n in range(1, len(rest) + 1) if rest[:n] in text)
            phrases, rest = phrases + 1, rest[size:]
        assert automaton.phrases(np.array([[ord(c) - 97 for c in word]]))[0] == phrases


def test_quality_on_unseen_documents(spark):
    """Made-up labels: texts with marks after every word are bad."""
    rng = random.Random(3)
    texts = [sentence(rng, "en", 60) for _ in range(800)]
    table = [(i, t if i % 3 else t.replace(" ", "*** ")) for i, t in enumerate(texts)] + [(900, None), (901, ""), (None, "x")]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(800)] + [(5, None), (9999, 1)], "doc_id long, quality int")
    got = quality.document_quality(spark.createDataFrame(table, "doc_id long, text string"), labels).collect()
    assert len(got) == 803 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in got)
    unseen = [r for r in got if r.held_out and r.doc_id < 800]
    assert sum(r.predicted == int(r.doc_id % 3 > 0) for r in unseen) >= 0.97 * len(unseen)


def test_isotonic_regression():
    level = quality.pool_violators(np.array([1.0, 1, 2, 1]), np.array([0.0, 0.9, 0.3, 1.0]))
    assert level.tolist() == pytest.approx([0, 0.5, 0.5, 1])


def test_shards_are_even_and_keep_copies_together(docs):
    got = sharding.shard_documents(docs, 8).collect()
    assert sorted(str(r.doc_id) for r in got) == ids(docs)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert len(slots) == 8 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    places = defaultdict(set)
    for r in got:
        places[r.text_crc32, r.size].add(r.shard)
    assert all(len(x) == 1 for (_, size), x in places.items() if size > 20)


def test_group_larger_than_a_shard_is_spread(spark):
    table = spark.createDataFrame([(i, "same" if i < 70 else f"t{i}") for i in range(100)], "doc_id long, text string")
    got = sharding.shard_documents(table, 10).collect()
    assert set(Counter(r.shard for r in got).values()) == {10}


# Made-up credentials, none of them real.
SECRETS = [
    ('say password = "abc123def" now', "assign:4:25"),
    ("token=ab token: abcdef", "assign:9:22"),
    ("é AKIA" + "B7" * 8 + " x", "access:2:22"),
    ("id " + "0f3a9b" * 5 + "z", "hex:3:33"),
    ("secret:" + "deadbeef" * 3, "assign:0:31,hex:7:31"),
    ("", ""),
    (None, ""),
]


def test_secret_spans(spark):
    table = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(SECRETS)], "doc_id long, text string")
    got = {r.doc_id: r for r in secret_scan.document_secrets(table).collect()}
    for i, (_, want) in enumerate(SECRETS):
        assert ",".join(x for x in got[i].spans.split(",") if "entropy" not in x) == want
        assert got[i].base_sha256 == hashlib.sha256(want.encode()).hexdigest()
    assert (got[4].n_assign, got[4].n_access, got[4].n_hex) == (1, 0, 1)


def test_entropy_of_windows(spark):
    value = "aaaaaaaaaaaaaaaaaaaaaaq8Zr1Lx0Vb7Kp3Ws9TdYbbbb"
    windows = [Counter(value[i : i + 20]) for i in range(len(value) - 19)]
    want = max(-sum(c / 20 * np.log2(c / 20) for c in w.values()) for w in windows)
    got = spark.createDataFrame([(value,)], "v string").select(secret_scan.highest_entropy(F.col("v"))).first()[0]
    assert got == pytest.approx(want)


def test_random_strings_are_found_and_placeholders_allowed(spark):
    texts = ["key q8Zr1Lx0Vb7Kp3Ws9TdY end", "key example1Lx0Vb7Kp3Ws9TdY end", "donaudampfschifffahrtsgesellschaft", "2024-01-02-2024-01-02"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.spans for r in secret_scan.document_secrets(table).orderBy("doc_id").collect()] == ["entropy:4:24", "", "", ""]


def test_random_parts_of_longer_strings_are_found(spark):
    """Made-up keys, none of them real, alone and inside paths, names and padding."""
    key = "Zk3vQ9xT7mLp2RwY8sHd4NcB6"
    found = [
        "QzRkWvTnXbLmHgJdPsYc",
        "qZxTbWkRMvLdYHnCsgPJ",
        "83920174652839104756",
        f"sample_app/signing_key={key}",
        f"/srv/example/{key}",
        f"{key}AAAAAAAA{key}",
        "/srv/example/" + "7A1C9E0B4D8F2365" * 2,
    ]
    ordinary = [
        "getElementsByTagNameFromDocument",
        "kraftfahrzeughaftpflichtversicherung",
        "/usr/local/share/applications/background",
        "2023-11-05/2024-12-31",
        "your_api_key_1234567890",
        "=" * 60,
    ]
    table = spark.createDataFrame(list(enumerate(found + ordinary)), "doc_id long, text string")
    got = secret_scan.find_secrets(table).orderBy("doc_id").collect()
    assert [[(x.start, x.end) for x in r.entropy] for r in got] == [[(0, len(x))] for x in found] + [[]] * len(ordinary)


def test_near_copies_match_a_plain_search(docs):
    got = simhash.near_duplicates(docs).collect()
    assert sorted(str(r.doc_id) for r in got) == ids(docs)
    prints = sorted({int(r.fingerprint, 16) for r in got})
    label = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 2 and label[b] < label[a]:
                    label[a], changed = label[b], True
    least = defaultdict(lambda: None)
    for r in got:
        k = label[int(r.fingerprint, 16)]
        least[k] = min((x for x in (least[k], r.doc_id) if x is not None), default=None)
    assert all(r.component_id == least[label[int(r.fingerprint, 16)]] for r in got)
    assert simhash.drop_near_copies(docs).count() == len(set(label.values()))


def test_links_join_nodes_whichever_way_they_point(spark):
    """A link may turn round when it is computed again."""
    turned = F.udf(lambda: random.random() < 0.5, "boolean").asNondeterministic()
    pairs = spark.range(0, 400, 2).withColumn("turned", turned())
    links = pairs.select((F.col("id") + F.col("turned").cast("int")).alias("a"), (F.col("id") + 1 - F.col("turned").cast("int")).alias("b"))
    assert {(r.node, r.component) for r in common.connected(links).collect()} == {(i, i - i % 2) for i in range(400)}


def test_large_groups_are_searched_completely():
    """Fingerprints a few bits from one centre, all under one upper node."""
    rng = np.random.default_rng(4)
    flips = np.uint64(1) << rng.integers(0, 20, (3_000, 4)).astype(np.uint64)
    values = np.unique(np.bitwise_xor.reduce(flips, axis=1) ^ np.uint64(0xABCDEF0123456789))
    values = values[np.argsort(simhash.gray_rank(values))]
    found = {(int(a), int(b)) for x, y in simhash.close_pairs(values, 2) for a, b in zip(x, y, strict=True)}
    a, b = np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values) <= 2, 1))
    assert found == set(zip(a.tolist(), b.tolist(), strict=True))


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    jobs = [
        mixing.words_taken,
        mixing.mix_documents,
        packing.packed_pieces,
        exact_dedup.repeated_documents,
        exact_dedup.drop_exact_copies,
        language_id.document_languages,
        language_id.name_languages,
        lambda x: quality.document_quality(x, labels),
        sharding.shard_documents,
        secret_scan.document_secrets,
        simhash.near_duplicates,
        simhash.drop_near_copies,
    ]
    assert [job(empty).count() for job in jobs] == [0] * len(jobs)


def test_pipeline(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    table = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, str(tmp_path)).checkpoint()
        assert table.columns == docs.columns, name
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in table.collect()}
