"""Deal documents into shards of equal row counts that keep linked documents together.

Documents with equal texts are linked. They start in random shards, and balanced label
propagation brings them together: in each round every group asks for the shard in which most of
its documents are, among those with room, and a shard admits groups until its quota is full.
Groups that were turned away ask again in the next round. Documents without links then fill
the shards up, which makes the row counts equal whatever the links are.

Very large groups can't fit in one shard. They are cut into parts of at most about half a
shard, which move on their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.llm.common import hash_bucket, running_totals, stored, text_or_empty

SHARDS = 40
ROW_BYTES = 16


def described(docs: DataFrame) -> DataFrame:
    """``(doc_id, size, text_crc32, link, place)``: equal texts share ``link``; ``place`` is a random order."""
    text = text_or_empty()
    return docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("link"),
        F.xxhash64("doc_id", text).alias("place"),
    )


def settle_groups(linked: DataFrame, quota: list[int]) -> tuple[DataFrame, list[int]]:
    """Choose a shard for each ``(link, part)`` of ``linked``, whose rows have a current ``shard``.

    ``quota`` is the most rows per shard. Returns ``(link, part, settled)`` and the room left in
    each shard. Groups that no shard has room for are left out. Each round settles at least one
    group or is the last.
    """
    room = list(quota)
    votes = stored(linked.groupBy("link", "part", "shard").agg(F.count(F.lit(1)).alias("votes")))
    groups = votes.groupBy("link", "part").agg(F.sum("votes").alias("rows"))
    waiting = stored(groups.withColumn("place", F.xxhash64("link", "part")))
    settled = waiting.select("link", "part", F.lit(0).alias("settled")).limit(0)
    while (count := waiting.count()) > 0:
        space = F.array(*[F.lit(x) for x in room])
        has_room = F.element_at(space, F.col("shard") + 1) >= F.col("rows")
        asked = (
            waiting.join(votes, ["link", "part"])
            .where(has_room)
            .groupBy("link", "part")
            .agg(F.max_by("shard", F.struct("votes", F.xxhash64("shard", "link"))).alias("wish"))
        )
        # Where no shard that holds documents of the group has room, the roomiest one is asked.
        roomiest = room.index(max(room))
        wishes = stored(
            waiting.join(asked, ["link", "part"], "left").withColumn("wish", F.coalesce("wish", F.lit(roomiest)))
        )
        queue = running_totals(
            wishes, ["wish"], hash_bucket(F.col("place"), count), ["place", "link", "part"], {"ahead": F.col("rows")}
        )
        admitted = stored(
            queue.where(F.col("ahead") + F.col("rows") <= F.element_at(space, F.col("wish") + 1)).select(
                "link", "part", F.col("wish").alias("settled"), "rows"
            )
        )
        taken = {x.settled: x.n for x in admitted.groupBy("settled").agg(F.sum("rows").alias("n")).collect()}
        if not taken:
            break
        room = [x - taken.get(i, 0) for i, x in enumerate(room)]
        settled = settled.unionByName(admitted.drop("rows"))
        waiting = stored(waiting.join(admitted, ["link", "part"], "left_anti"))
    return settled, room


def numbered_place(number: Column, room: list[int]) -> Column:
    """The shard of the free document with this number, if free documents fill the shards in turn."""
    ends = F.array(*[F.lit(sum(room[: i + 1])).cast("long") for i in range(len(room))])
    return F.size(F.filter(ends, lambda end: end <= number))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every document row into one of ``shards`` shards; row counts differ by one at most.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. ``size`` is the text's
    UTF-8 bytes plus 16 (null: 16), ``slot`` numbers a shard's rows from 0, ``law`` is ``rows``, the
    property that holds, and ``grown_shard`` is null, as this law says nothing about adding a
    shard. Repeated rows are separate documents; null texts and empty ones are linked.
    """
    rows = stored(described(docs))
    total = rows.count()
    quota = [total // shards + (i < total % shards) for i in range(shards)]
    part_rows = max(1, total // shards // 2)
    linked = (
        rows.groupBy("link")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("link", F.ceil(F.col("copies") / part_rows).alias("parts"))
    )
    started = stored(
        rows.join(linked, "link", "left")
        .withColumn("part", F.pmod("place", "parts"))
        .withColumn("shard", F.pmod(F.xxhash64("place"), F.lit(shards)).cast("int"))
        .drop("parts")
    )
    settled, room = settle_groups(started.where("part is not null"), quota)
    moved = stored(started.drop("shard").join(settled, ["link", "part"], "left"))
    order = ["place", "size"]
    bucket = hash_bucket(F.col("place"), total)
    free = running_totals(
        moved.where("settled is null").withColumn("all", F.lit(0)), ["all"], bucket, order, {"number": F.lit(1)}
    )
    dealt = moved.where("settled is not null").withColumnRenamed("settled", "shard").unionByName(
        free.withColumn("shard", numbered_place(F.col("number"), room)).drop("all", "number", "settled")
    )
    return running_totals(stored(dealt), ["shard"], bucket, order, {"slot": F.lit(1)}).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
