"""Mix document sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots of about equal length. Slot ``t`` has the golden-ratio point
``frac(t * phi)``; the source whose interval of cumulative weights holds that point fills the
slot. Such points are spread evenly over every stretch of the sequence, so each source keeps
close to its share at every moment of training and not only at the end. The slots of a source
are ranked, its documents are laid in hash order along a line of words that is cut into as many
blocks of equal length as it has slots, and block ``k`` joins the slot of rank ``k``. When a
target exceeds the source's size, the line starts again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probelake.llm.common import (
    WORD,
    free_name,
    hash_bucket,
    row_key,
    running_totals,
    stored,
    text_or_empty,
    word_count,
)

GOLDEN = 0.6180339887498949  # fractional part of the golden ratio
SLOTS_PER_BUCKET = 1 << 16


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, most_repeats: float) -> DataFrame:
    """Target words of each source in ``sizes (source_key, source, source_size)``.

    Sources in code point order, null last, take the ``weights`` in turn and share
    ``total_share`` times all words. A target stops at ``most_repeats`` times its source's
    size; what it leaves is shared by weight among the others. Sorted by the ratio of that
    limit to the weight, the sources at their limit come first, which gives the result
    without iteration. The table has one row per source.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    everyone = Window.partitionBy()
    limited = (
        sizes.withColumn("source_no", F.row_number().over(in_order) - 1)
        .withColumn("weight", F.element_at(cycle, (F.col("source_no") % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * float(most_repeats))
        .withColumn("place", F.row_number().over(by_ratio))
        .withColumn(
            "level",
            (
                F.sum("source_size").over(everyone) * float(total_share)
                - F.sum("most").over(by_ratio.rowsBetween(Window.unboundedPreceding, 0))
                + F.col("most")
            )
            / F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)),
        )
        .withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    )
    level = F.min_by(F.when(~F.col("full"), F.col("level")), F.when(~F.col("full"), F.col("place"))).over(everyone)
    return (
        limited.withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * level))
        .withColumn("goal", F.round("target").cast("long"))
        .withColumn("up_to", F.sum("goal").over(in_order))
        .select("source_key", "source_no", "source_size", "target", "goal", "up_to")
    )


def slot_schedule(targets: DataFrame, slot_words: int) -> DataFrame:
    """``(source_no, rank, slot)``: which source fills each slot, and the slot's rank in its source.

    The interval of a source is looked up through a grid of as many cells as there are sources.
    A source too small for any point to fall on gets one slot at the end.
    """
    sources, words = targets.agg(F.count(F.lit(1)), F.coalesce(F.sum("goal"), F.lit(0))).first()
    slots = -(-words // slot_words)
    cells = max(1, sources)
    high, low = F.col("up_to") / max(1, words), (F.col("up_to") - F.col("goal")) / max(1, words)
    intervals = (
        targets.where("goal > 0")
        .select("source_no", low.alias("low"), high.alias("high"))
        .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * cells), F.floor(F.col("high") * cells))))
    )
    step = SLOTS_PER_BUCKET * GOLDEN % 1.0
    point = (F.floor(F.col("slot") / SLOTS_PER_BUCKET) * step + (F.col("slot") % SLOTS_PER_BUCKET) * GOLDEN) % 1.0
    drawn = (
        targets.sparkSession.range(slots)
        .toDF("slot")
        .withColumn("point", point)
        .withColumn("cell", F.floor(F.col("point") * cells))
        .join(intervals, "cell")
        .where("point >= low and point < high")
        .select("source_no", "slot")
    )
    ranked = running_totals(
        drawn, ["source_no"], F.floor(F.col("slot") / SLOTS_PER_BUCKET), ["slot"], {"rank": F.lit(1)}
    )
    missed = (
        targets.where("goal > 0")
        .join(drawn.select("source_no").distinct(), "source_no", "left_anti")
        .select("source_no", (F.lit(slots) + F.col("source_no")).alias("slot"), F.lit(0).cast("long").alias("rank"))
    )
    return stored(ranked.unionByName(missed))


def mix_sources(
    sized: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    most_repeats: float = 2.0,
    slot_words: int = 4096,
) -> DataFrame:
    """Schedule the documents in ``sized (row_key, doc_id, source, size)``, ``size`` in words.

    Returns one row per copy that the mix could take, and one for each document that it leaves out:
    ``row_key, doc_id, row_no, size, source_size, target, copy, taken, slot``. ``row_no`` tells
    the documents of a source apart, ``taken`` counts the copy's words in the mix (its first
    ones; only a source's last copy is cut) and ``slot`` is its place. A copy is taken if the schedule has the slot of its
    block. A document without words or left out has ``taken`` 0 and no slot. A null source is a source of its own. Repeated
    rows are separate documents. An empty table gives an empty mix.
    """
    rows = stored(
        sized.select(
            "row_key",
            "doc_id",
            "source",
            F.col("size").cast("long").alias("size"),
            F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source_key"),
            F.xxhash64("row_key").alias("place"),
        )
    )
    sizes = rows.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, total_share, most_repeats))
    schedule = slot_schedule(targets, slot_words)
    slots = schedule.groupBy("source_no").agg((F.max("rank") + 1).alias("slots"))
    lined = running_totals(
        rows.drop("source"),
        ["source_key"],
        hash_bucket(F.col("place"), rows.count()),
        ["place", "row_key", "size"],
        {"start": F.col("size"), "row_no": F.lit(1)},
    )
    last_copy = F.greatest(
        F.lit(0), F.ceil((F.col("goal") - F.col("start")) / F.greatest("source_size", F.lit(1))) - 1
    ).cast("int")
    at = F.col("start") + F.col("copy") * F.col("source_size")
    copies = (
        lined.join(targets.join(slots, "source_no", "left"), "source_key")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), last_copy)))
        .withColumn("words", F.greatest(F.lit(0), F.least(F.col("size"), F.col("goal") - at)).cast("long"))
        .withColumn("rank", F.when(F.col("words") > 0, F.floor(at * F.col("slots") / F.col("goal"))))
    )
    taken = F.when(F.col("slot").isNotNull(), F.col("words")).otherwise(0)
    return copies.join(schedule, ["source_no", "rank"], "left").select(
        "row_key", "doc_id", "source_no", "row_no", "size", "source_size", "target", "copy", taken.alias("taken"), "slot"
    )


def sized_documents(docs: DataFrame) -> DataFrame:
    """The columns that mix_sources() reads. A null text has no words."""
    return docs.select(row_key().alias("row_key"), "doc_id", "source", word_count(text_or_empty()).alias("size"))


def words_taken(docs: DataFrame) -> DataFrame:
    """Per document row: its size in words, how many words the mix takes of it, repeats counted, and its first slot."""
    return (
        mix_sources(sized_documents(docs))
        .groupBy("source_no", "row_no", "doc_id", "size", "source_size", "target")
        .agg(F.sum("taken").alias("taken"), F.min("slot").alias("slot"))
        .select("doc_id", "size", "source_size", "target", "taken", "slot")
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: a row for each copy taken, with the columns of ``docs``.

    A copy that the mix takes in part keeps its first words and their spacing, and ``n_chars``
    is counted anew. Texts are shuffled once, by row key, so the rows are in no
    particular order; mix_sources() tells the slot of each.
    """
    mixed = mix_sources(sized_documents(docs)).where("taken > 0").select("row_key", "size", "taken")
    key, size, taken = (free_name(docs, x) for x in ("_row_key", "_size", "_taken"))
    texts = docs.withColumn(key, row_key()).dropDuplicates([key])
    words = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    cut = F.when(F.col(taken) == F.col(size), F.col("text")).otherwise(
        F.array_join(F.slice(words, F.lit(1), F.col(taken).cast("int")), "")
    )
    out = texts.join(mixed.toDF(key, size, taken), key).withColumn("text", cut)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
