"""Turn reply trees into training conversations.

Messages answer earlier messages, so a discussion is a tree and each path from its root to a
leaf is a conversation. Paths are enumerated by self-joins that double their reach: a table of
jumps leads from a message to its ancestor 1, 2, 4, ... steps up, and each round extends every
path by the part that the jumps reach. A path of n messages takes log2(n) rounds. The paths of
a tree are ranked by the scores of their messages, and the chosen ones are formatted.

In the output a turn is ``<s>role[INST]text</s>``. Where a text holds such a control string, a
backslash after its bracket breaks it, and reading the turn back removes that backslash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelake.llm.common import stored

TURN_START, TEXT_START, TURN_END = "<s>", "[INST]", "</s>"
CONTROL = r"(?=/?(?:s>|INST\]))"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Break control strings; those already followed by backslashes get one more."""
    return F.regexp_replace(text, rf"([\[<])(\\*){CONTROL}", r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])(\\*)\\{CONTROL}", "$1$2")


def leaf_paths(messages: DataFrame) -> DataFrame:
    """``(tree, leaf, node, above)``: the messages on the path of every leaf, with the steps up from it.

    ``messages`` has ``tree`` and ``node`` as key and ``parent``, the node answered. A parent
    that is missing or doesn't precede its reply makes the reply a root, so there are no loops.
    """
    nodes = messages.select("tree", "node")
    replies = messages.where("parent < node").select("tree", "node", "parent")
    jumps = stored(replies.join(nodes.withColumnRenamed("node", "parent"), ["tree", "parent"], "left_semi"))
    answered = jumps.select("tree", F.col("parent").alias("node"))
    paths = nodes.join(answered, ["tree", "node"], "left_anti").select(
        "tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("above")
    )
    step = 1
    while not jumps.isEmpty():
        further = paths.join(jumps, ["tree", "node"]).select(
            "tree", "leaf", F.col("parent").alias("node"), (F.col("above") + step).alias("above")
        )
        paths = stored(paths.unionByName(further))
        next_jumps = jumps.select("tree", F.col("node").alias("parent"), F.col("parent").alias("to"))
        jumps = stored(jumps.join(next_jumps, ["tree", "parent"]).select("tree", "node", F.col("to").alias("parent")))
        step *= 2
    return paths


def best_conversations(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """Format the best paths of every tree of ``messages (tree, node, parent, role, text, score)``.

    Returns ``tree, leaf, rank, formatted, loss``; ``loss`` lists the spans ``(start, length)``
    in code points of the texts to train on, those of the assistant. Paths rank by the sum of
    their scores (null: 0), then the longer one, then the smaller leaf. Null roles and texts
    are empty. ``(tree, node)`` must be unique and not null.
    """
    paths = stored(
        leaf_paths(messages).join(messages.select("tree", "node", F.coalesce("score", F.lit(0.0)).alias("score")), ["tree", "node"])
    )
    order = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("turns"), "leaf")
    ranked = (
        paths.groupBy("tree", "leaf")
        .agg(F.sum("score").alias("score"), F.count(F.lit(1)).alias("turns"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= paths_per_tree)
    )
    chosen = paths.select("tree", "leaf", "node", "above").join(ranked.select("tree", "leaf", "rank"), ["tree", "leaf"])
    role, text = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(TURN_START), escape(role), F.lit(TEXT_START))
    turns = messages.select(
        "tree",
        "node",
        F.concat(head, text, F.lit(TURN_END)).alias("turn"),
        F.length(head).alias("head"),
        (role == TRAINED_ROLE).alias("trained"),
    )
    earlier = Window.partitionBy("tree", "leaf").orderBy(F.desc("above")).rowsBetween(Window.unboundedPreceding, -1)
    placed = chosen.join(turns, ["tree", "node"]).withColumn(
        "start", F.coalesce(F.sum(F.length("turn")).over(earlier), F.lit(0)) + F.col("head")
    )
    in_turn = F.array_sort(F.collect_list(F.struct((-F.col("above")).alias("at"), "turn", "start", "head", "trained")))

    def span(x: Column) -> Column:
        length = F.length(x["turn"]) - x["head"] - len(TURN_END)
        return F.struct(x["start"].cast("int").alias("start"), length.alias("length"))

    return (
        placed.groupBy("tree", "leaf", "rank")
        .agg(in_turn.alias("turns"))
        .select(
            "tree",
            "leaf",
            "rank",
            F.array_join(F.transform("turns", lambda x: x["turn"]), "").alias("formatted"),
            F.transform(F.filter("turns", lambda x: x["trained"]), span).alias("loss"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` of a formatted conversation."""
    parts = F.filter(F.split(formatted, TURN_END), lambda x: x != "")

    def turn(part: Column) -> Column:
        at = F.instr(part, TEXT_START)
        return F.struct(
            unescape(F.substring(part, F.lit(len(TURN_START) + 1), at - len(TURN_START) - 1)).alias("role"),
            unescape(F.substring(part, at + len(TEXT_START), F.length(part))).alias("text"),
        )

    return F.transform(parts, turn)


def chat_messages(conversations: DataFrame) -> DataFrame:
    """Plain chats ``(conv_id, turn, role, text)`` as reply trees in which each turn answers the one before.

    Repeated turn numbers are separate turns, ordered by role and text; null turns come last.
    """
    order = Window.partitionBy("tree").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    return (
        conversations.withColumn("tree", F.coalesce(F.col("conv_id").cast("string"), F.lit("")))
        .withColumn("node", F.row_number().over(order).cast("long"))
        .select("tree", "node", (F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))
    )


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Format every chat and describe what reading the output back gives.

    Returns ``conv_id, n_turns, turns_sha256`` (of role, line feed, text, line feed per turn),
    ``loss_chars, loss_sha256`` (of the texts to train on) and ``formatted_chars``.
    """
    chats = best_conversations(stored(chat_messages(conversations)))
    turns = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    trained = F.transform("loss", lambda x: unescape(F.substring("formatted", x["start"] + 1, x["length"])))
    return chats.select(
        F.when(F.col("tree") != "", F.col("tree")).cast("long").alias("conv_id"),
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(trained, "").alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
