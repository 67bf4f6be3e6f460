"""Find texts that contain a fragment anywhere, without comparing every text with every fragment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.functions.json_lines import parse_lines
from probelake.operators.raw_members import text_of
from probelake.session import work_dir

PIECE = 12


def pieces(text: Column, size: Column) -> Column:
    """The different parts of ``text`` with ``size`` characters."""
    starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda at: F.substring(text, at, size)))


def texts_with_fragments(texts: DataFrame, fragments: DataFrame) -> DataFrame:
    """``(fragment, text)`` for every text of ``texts`` that contains a fragment of ``fragments`` (one text column each).

    An index lists the texts that hold each piece (PIECE characters, or the whole fragment if shorter) of any
    fragment. A fragment is looked up by its rarest piece, and the texts found are compared with the
    whole of it. Case matters and no character is a wildcard. Empty fragments are in every text and are left out.
    """
    work_dir(texts.sparkSession)
    texts, fragments = texts.toDF("text").distinct(), fragments.toDF("fragment").where("fragment != ''").distinct()
    size = F.least(F.length("fragment"), F.lit(PIECE))
    wanted = fragments.select("fragment", F.explode(pieces(F.col("fragment"), size)).alias("piece")).checkpoint()
    # At most PIECE different sizes.
    sizes = [r[0] for r in wanted.select(F.length("piece")).distinct().collect()]
    held = F.flatten(F.array(*[pieces(F.col("text"), F.lit(n)) for n in sizes])) if sizes else F.array().cast("array<string>")
    index = texts.select("text", F.explode(held).alias("piece")).join(wanted.select("piece").distinct(), "piece", "left_semi").checkpoint()
    counts = index.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    rarest = wanted.join(counts, "piece", "left").groupBy("fragment").agg(F.min_by("piece", F.struct(F.coalesce("n", F.lit(0)), "piece")).alias("piece"))
    return index.join(rarest, "piece").where(F.contains("text", "fragment")).select("fragment", "text")


def misplaced_measurements(content: DataFrame, listing: DataFrame) -> DataFrame:
    """Measurements whose report_id isn't in the key of their object, with the listed objects that do name it.

    One row per line and report; only measurements that name their report in a text are judged. ``homes`` is sorted, and empty if there is none.
    """
    rows = parse_lines(content, "report_id variant", keep=["object_key", "line_no"])
    named = rows.withColumn("report_id", text_of(F.col("report_id"))).where("report_id is not null")
    misplaced = named.where(~F.contains("object_key", "report_id")).distinct()
    found = texts_with_fragments(listing.select("key"), misplaced.select("report_id"))
    homes = found.groupBy(F.col("fragment").alias("report_id")).agg(F.array_sort(F.collect_list("text")).alias("homes"))
    return misplaced.join(homes, "report_id", "left").select(
        "object_key", "line_no", "report_id", F.coalesce("homes", F.array().cast("array<string>")).alias("homes")
    )
