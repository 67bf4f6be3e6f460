"""Find credentials in texts: known forms by pattern, unknown ones by entropy.

Long strings are candidates. A window slides over each, and its Shannon entropy is kept up to
date from the counts of the character that enters and the one that leaves. Random strings reach
an entropy that words and dates don't; how high depends on how many characters the string draws
from, so each character class has its own threshold. The window decides, so a key is found behind
a path or a name too. Windows that touch a match of the allow-list, such as a placeholder or a
counting sequence, don't count.

Random letters of one case are hardly more mixed than long words; only the most mixed are reported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.llm.common import text_or_empty

# Kinds in the order in which spans with the same start are listed: pattern, least length, measured group.
KNOWN_FORMS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    "access": (r"AKIA[A-Z0-9]+", 20, 0),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}+", 24, 0),
}
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
WINDOW = 20
# Characters of a candidate that are measured at once.
PIECE = 256
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Character class of a window and the least entropy in bits with which it is reported; the first that matches.
CLASSES = [
    (r"^[0-9]+$", 2.8),
    (r"^[0-9_=+/-]+$", 3.3),
    (r"^[0-9a-fA-F_-]*[0-9][0-9a-fA-F_-]*$", 2.9),
    # Letters whose case changes as it does not in names made of words.
    (r"^(?=.*[A-Z]{2})(?=(?:.*?[a-z][A-Z]){3})[A-Za-z_=+/-]+$", 3.7),
    (r"^(?:[a-z]+|[A-Z]+)$", 3.9),
    (r"^[A-Za-z_=+/-]+$", 4.1),
    (r"^[A-Za-z0-9_=+/-]+$", 3.7),
]
ALLOWED = (
    r"(?i)example|placeholder|changeme|your[_-]|dummy|sample",
    r"(?i)0123456789|123456789|abcdefghij|qwertyuiop",
    r"(.)\1{5}",
)
SPANS = "array<struct<start:int,place:int,end:int>>"


def matches(text: Column, pattern: str, least: int, group: int, place: int) -> Column:
    """Spans ``(start, place, end)`` of the pattern's matches whose ``group`` has ``least`` characters.

    The text between matches and the matches themselves add up to positions in code points.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits)).alias("gap"),
        hits.alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def add(found: Column, part: Column) -> Column:
        start = found["upto"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.array(F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end")))
        long_enough = F.length(part["value"]) >= least
        return F.struct(
            end.alias("upto"), F.when(long_enough, F.concat(found["spans"], span)).otherwise(found["spans"]).alias("spans")
        )

    none = F.array().cast(SPANS)
    start = F.struct(F.lit(0).alias("upto"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, lambda x: x["spans"])).otherwise(none)


def highest_entropy(
    value: Column, window: int = WINDOW, least: Callable[[Column], Column] = lambda part: F.lit(0.0)
) -> Column:
    """The highest Shannon entropy in bits per character of any full window of ``value``, less ``least(window)``.

    Windows for which ``least`` is null don't count; the result is null if none counts.

    A window of ``n`` characters with counts ``c`` has entropy ``log2(n) - sum(c log2 c) / n``. The state keeps the
    count of every character. When one leaves and one enters, two counts and their terms of the sum change.
    Characters outside ALPHABET share one count.
    """
    terms = F.array(*[F.lit(c * log2(c) if c else 0.0) for c in range(window + 1)])

    def term(count: Column) -> Column:
        return F.element_at(terms, count + 1)

    def measured(text: Column, chars: Column) -> Column:
        def slide(state: Column, at: Column) -> Column:
            enters, leaves = F.element_at(chars, at), F.when(at > window, F.element_at(chars, F.greatest(at - window, F.lit(1))))
            left = F.element_at(state["counts"], F.coalesce(leaves, F.lit(1)))
            there = F.element_at(state["counts"], enters) - F.coalesce((enters == leaves).cast("int"), F.lit(0))
            total = state["total"] + F.when(leaves.isNull(), 0.0).otherwise(term(left - 1) - term(left)) + term(there + 1) - term(there)
            counts = F.transform(state["counts"], lambda n, i: F.when(i + 1 == enters, there + 1).when(i + 1 == leaves, n - 1).otherwise(n))
            above = F.lit(log2(window)) - total / window - least(F.substring(text, at - window + 1, F.lit(window)))
            highest = F.when(at >= window, F.greatest(state["highest"], above)).otherwise(state["highest"])
            return F.struct(counts.alias("counts"), total.alias("total"), highest.alias("highest"))

        none = F.array_repeat(F.lit(0), len(ALPHABET) + 1)
        start = F.struct(none.alias("counts"), F.lit(0.0).alias("total"), F.lit(None).cast("double").alias("highest"))
        return F.aggregate(F.sequence(F.lit(1), F.size(chars)), start, slide, lambda x: x["highest"])

    # Transforms of one element bind the text and its characters, which are then computed once.
    def numbered(text: Column) -> Column:
        chars = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(ALPHABET), c) + 1)
        return F.get(F.transform(F.array(chars), lambda chars: measured(text, chars)), F.lit(0))

    return F.get(F.transform(F.array(value), numbered), F.lit(0))


def least_entropy(part: Column) -> Column:
    """The threshold of the window's character class; null if it has other characters."""
    least = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        least = F.when(part.rlike(pattern), F.lit(bits)).otherwise(least)
    return least


def looks_random(value: Column, allowed: Sequence[str]) -> Column:
    """Whether any window of ``value`` reaches its threshold.

    The string is cut into pieces that overlap by a window less one character, and the first random piece decides, so
    the work grows with the length of the string.
    """
    for pattern in allowed:
        value = F.regexp_replace(value, pattern, " ")
    pieces = F.regexp_extract_all(value, F.lit(f"(?s)(?=(.{{1,{PIECE + WINDOW - 1}}})).{{1,{PIECE}}}"), F.lit(1))
    return F.exists(pieces, lambda piece: F.coalesce(highest_entropy(piece, least=least_entropy) >= 0, F.lit(False)))


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``(doc_id, assign, access, hex, entropy)``: per kind, the spans found in every whole text.

    Spans are ``(start, place, end)`` in code points, end exclusive; ``place`` numbers the kinds in
    this order. ``entropy`` spans may overlap the others. A null or empty text has none.
    """
    text = text_or_empty()
    known = {
        kind: matches(text, pattern, least, group, place)
        for place, (kind, (pattern, least, group)) in enumerate(KNOWN_FORMS.items())
    }
    candidates = matches(text, CANDIDATE, WINDOW, 0, len(known))
    values = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    judged = F.zip_with(candidates, values, lambda span, value: F.when(looks_random(value, allowed), span))
    random = F.filter(judged, lambda span: span.isNotNull())
    return docs.select("doc_id", *[spans.alias(kind) for kind, spans in known.items()], random.alias("entropy"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of the spans, by start and then kind, joined by commas."""
    kinds = F.array(*[F.lit(x) for x in (*KNOWN_FORMS, "entropy")])
    return F.array_join(
        F.transform(
            F.array_sort(spans), lambda x: F.concat_ws(":", F.element_at(kinds, x["place"] + 1), x["start"], x["end"])
        ),
        ",",
    )


def document_secrets(docs: DataFrame) -> DataFrame:
    """Per document: counts by kind, a digest of the pattern matches, and the list of all spans."""
    return find_secrets(docs).select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KNOWN_FORMS],
        F.sha2(listed(F.concat(*KNOWN_FORMS)), 256).alias("base_sha256"),
        listed(F.concat(*KNOWN_FORMS, "entropy")).alias("spans"),
    )
