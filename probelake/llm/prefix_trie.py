"""Count how many conversations share each opening, to see what prefix caching would save.

Different turns are numbered in a dictionary, so a conversation becomes a short path of turn numbers.
The different paths are sorted and dealt to tasks by range. Each task keeps its paths in a ternary search tree:
the turns that may follow an opening form a binary search tree, which stays balanced as the median path is inserted first.
Only nodes on a task's first or last path can belong to other tasks too; they are merged afterwards in path order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.llm.common import stored

CODE_BYTES = 8
PIECE_CHARACTERS = 1 << 20
NO_ENDS = hashlib.sha256().hexdigest()
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def coded_paths(turns: DataFrame) -> DataFrame:
    """``(conv_id, path, sizes)``: a conversation's turn numbers as bytes, and the code points of each text.

    Paths compare like the lists of turn numbers.
    """
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ("role", "text"))
    said = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.where("conv_id is not null").select("conv_id", "turn", said.alias("said"), F.length(text).alias("size"))
    number = F.lpad(F.hex(F.monotonically_increasing_id()), 2 * CODE_BYTES, "0")
    dictionary = stored(rows.groupBy("said").agg(F.max("size").alias("size")).withColumn("code", number))
    coded = rows.drop("size").join(dictionary, "said")
    ordered = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "said", "code", "size"))).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.code", "")).alias("path"), F.col("turns.size").alias("sizes"))


def ends_in_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of neighbouring rows with the same path, up to PIECE_CHARACTERS at once."""
    for batch in batches:
        paths, ids, starts, length = batch["path"].to_pylist(), batch["conv_id"].to_pylist(), [], 0
        for i, path in enumerate(paths):
            if not i or path != paths[i - 1] or length > PIECE_CHARACTERS:
                starts.append(i)
                length = 0
            length += len(str(ids[i])) + 1
        texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]
        rows = batch.select(["path", "sizes", "conv_id"]).take(pa.array(starts, pa.int64()))
        counts = np.diff([*starts, len(ids)]) if starts else []
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(counts, pa.int64()), pa.array(texts, pa.string())], ["path", "sizes", "conv_id", "n", "ids"])


def digests_of_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from its pieces in order of id, with the digest of all its ids; holds one piece at a time."""
    row, digest, schema = None, None, None
    for batch in batches:
        schema = pa.schema([*(batch.schema.field(x) for x in ("path", "sizes", "conv_id", "n")), ("ends_sha256", pa.string())])
        done = []
        for piece in batch.to_pylist():
            ids = piece.pop("ids").encode()
            if row and row["path"] == piece["path"]:
                digest.update(b"," + ids)
                row["n"] += piece["n"]
                continue
            if row:
                done.append({**row, "ends_sha256": digest.hexdigest()})
            row, digest = piece, hashlib.sha256(ids)
        yield pa.RecordBatch.from_pylist(done, schema=schema)
    if row:
        yield pa.RecordBatch.from_pylist([{**row, "ends_sha256": digest.hexdigest()}], schema=schema)


class SearchTree:
    """A ternary search tree of paths; node 0 is the empty opening."""

    def __init__(self) -> None:
        self.code, self.parent, self.depth, self.size = [-1], [-1], [0], [0]
        self.lower, self.higher, self.next = [0], [0], [0]

    def add(self, parent: int, code: int, size: int) -> int:
        for column, value in (
            (self.code, code), (self.parent, parent), (self.depth, self.depth[parent] + 1), (self.size, size),
            (self.lower, 0), (self.higher, 0), (self.next, 0),
        ):
            column.append(value)
        return len(self.code) - 1

    def insert(self, codes: list[int], sizes: list[int]) -> int:
        """The node of a path, with all nodes that it lacks."""
        node = 0
        for code, size in zip(codes, sizes, strict=True):
            links, at = self.next, node
            while links[at] and self.code[links[at]] != code:
                at = links[at]
                links = self.lower if code < self.code[at] else self.higher
            if not links[at]:
                links[at] = self.add(node, code, size)
            node = links[at]
        return node


def medians_first(count: int) -> Iterator[int]:
    ranges = [(0, count)]
    while ranges:
        start, end = ranges.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(start, middle), (middle + 1, end)]


def nodes_of(paths: list[bytes], sizes: list[list[int]], ids: list, counts: list[int], digests: list[str]) -> list[dict]:
    """The nodes of one task's sorted paths.

    Nodes on the first or last path carry a key, ``at``, and only what hangs below them beside those two paths.
    """
    tree, ends = SearchTree(), {}
    for i in medians_first(len(paths)):
        ends[tree.insert(np.frombuffer(paths[i], f">i{CODE_BYTES}").tolist(), sizes[i])] = i
    keys: dict[int, bytes] = {}
    for i in dict.fromkeys((0, len(paths) - 1)):
        key, route = hashlib.blake2b(digest_size=16), []
        node = next(x for x, end in ends.items() if end == i)
        while node >= 0:
            route.append(node)
            node = tree.parent[node]
        for node in reversed(route):
            if node:
                key.update(tree.code[node].to_bytes(CODE_BYTES))
            keys.setdefault(node, key.digest())
    rows: list[dict] = [{"conv_id": None, **dict.fromkeys(COUNTS, 0)} for _ in tree.code]
    # Every node comes after its parent, so going backwards finishes all that is below a node before it.
    for node in range(len(rows) - 1, -1, -1):
        row, end, parent = rows[node], ends.get(node), tree.parent[node]
        if end is not None:
            row["n_convs"] += counts[end]
            row["conv_id"] = ids[end] if row["conv_id"] is None else min(ids[end], row["conv_id"])
        row.update(depth=tree.depth[node], size=tree.size[node], ends_sha256=None if end is None else digests[end])
        row.update(at=keys.get(node), above=keys.get(parent), parent=parent)
        if node not in keys:
            finish(row)
        if node:
            over = rows[parent]
            over["n_convs"] += row["n_convs"]
            over["conv_id"] = row["conv_id"] if over["conv_id"] is None else min(row["conv_id"], over["conv_id"])
            if node not in keys:
                hang(row, over)
    for row in rows:
        row["parent_conv_id"] = rows[row["parent"]]["conv_id"] if row["above"] is None and row["parent"] >= 0 else None
    shared = [rows[x] for x in keys]
    return shared + [x for x in rows if x["at"] is None]


def finish(row: dict) -> None:
    row["n_leaves"] += not row["n_children"]
    row["saved_tokens"] += (row["n_convs"] - 1) * row["size"]


def hang(row: dict, over: dict) -> None:
    over["n_children"] += 1
    over["n_leaves"] += row["n_leaves"]
    over["saved_tokens"] += row["saved_tokens"]


def merge_shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the nodes that several tasks share, given in path order; only one path is held at a time."""
    path: list[dict] = []

    def close(depth: int) -> Iterator[dict]:
        while len(path) > depth:
            row = path.pop()
            finish(row)
            if path:
                hang(row, path[-1])
            yield row

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            depth = row["depth"]
            if depth < len(path) and path[depth]["at"] == row["at"]:
                same = path[depth]
                same["conv_id"] = min(same["conv_id"], row["conv_id"])
                same["ends_sha256"] = same["ends_sha256"] or row["ends_sha256"]
                for name in COUNTS:
                    same[name] += row[name]
            else:
                done.extend(close(depth))
                path.append(row)
        yield pa.RecordBatch.from_pylist(done, schema=batch.schema)
    if path:
        yield pa.RecordBatch.from_pylist(list(close(0)), schema=batch.schema)


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row per different opening of the conversations in ``turns (conv_id, turn, role, text)``, the empty one included.

    Turns are ordered by ``turn``, null first, and turns of equal number in an arbitrary but fixed order. A null role or text
    counts as empty; rows without conv_id take no part. ``conversations (conv_id)`` adds conversations without turns.

    Returns ``conv_id`` (the smallest that opens so), ``depth`` (turns), ``parent_conv_id`` (the same of the opening one turn
    shorter), ``n_convs`` (conversations), ``n_children`` (openings one turn longer), ``n_leaves`` (openings at or
    below this one that nothing continues), ``saved_tokens`` (code points that needn't be read again if each opening at or below
    this one is read once), ``ends_sha256`` (digest of the ids of the conversations that end here). No
    conversations give no rows.

    A conversation's turn numbers are held as one list. Its copies are counted before they reach the trees.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    paths = coded_paths(turns)
    if conversations is not None:
        everyone = conversations.where("conv_id is not null").select("conv_id").distinct()
        paths = everyone.join(paths, "conv_id", "left").select(
            "conv_id", F.coalesce("path", F.unhex(F.lit(""))).alias("path"), F.coalesce("sizes", F.array().cast("array<int>")).alias("sizes")
        )
    row = f"path binary, sizes array<int>, conv_id {id_type}, n long"
    pieces = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(ends_in_pieces, f"{row}, ids string")
    different = pieces.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(digests_of_ends, f"{row}, ends_sha256 string")

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[], [], [], [], []]
        for batch in batches:
            for column, values in zip(columns, (batch[x].to_pylist() for x in ("path", "sizes", "conv_id", "n", "ends_sha256")), strict=True):
                column.extend(values)
        if columns[0]:
            table = pa.Table.from_pylist(nodes_of(*columns), schema=node_arrow(batch.schema.field("conv_id").type))
            task = pa.array(np.full(len(table), TaskContext.get().partitionId()), pa.int32())
            yield from table.append_column("task", task).append_column("step", pa.array(np.arange(len(table)))).to_batches(max_chunksize=10_000)

    node = (
        f"conv_id {id_type}, depth long, parent_conv_id {id_type}, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string, size long, at binary, above binary"
    )
    nodes = stored(different.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(build, f"{node}, task int, step long"))
    inside = nodes.where("at is null").drop("task", "step")
    border = nodes.where("at is not null").repartition(1).sortWithinPartitions("task", "step").drop("task", "step")
    merged = stored(border.mapInArrow(merge_shared, node))
    parents = merged.select(F.col("at").alias("above"), F.col("conv_id").alias("_parent"))
    return inside.unionByName(merged).join(parents, "above", "left").select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "_parent").alias("parent_conv_id"),
        *COUNTS,
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )


def node_arrow(id_type: pa.DataType) -> pa.Schema:
    numbers = [(x, pa.int64()) for x in COUNTS]
    return pa.schema(
        [("conv_id", id_type), ("depth", pa.int64()), ("parent_conv_id", id_type), *numbers, ("ends_sha256", pa.string())]
        + [("size", pa.int64()), ("at", pa.binary()), ("above", pa.binary())]
    )
