"""Nearest neighbours by inner product in navigable small-world graphs, one per shard of vectors.

Every vector is a node of its shard's ground layer, and a random sixteenth of each layer also
forms the layer above. A node's neighbours are near ones in different directions, plus nodes
that chose it. A search starts in the small top layer and follows the edges down to the
neighbourhood of the query, where it keeps a list of the best nodes found. The graph is stored
as flat arrays, one table row per shard. Queries visit all shards in blocks, and the results
of the shards are merged.

Inner product is not a distance. For building the graph each vector gets one more component
that brings all of a shard to the same length; the nearest vector is then the one with the
largest inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probelake.llm.common import stored

SHARD_ROWS = 16_384
QUERIES_PER_BLOCK = 4_096
LAYER_RATIO = 16
EDGES = 16
CONSIDERED = 48
BEAM = 128
EXPANDED_AT_ONCE = 4
GRAPH_SCHEMA = "size int, shard int, kind string, vectors binary, ids binary, owners binary, layers array<binary>"
FOUND_SCHEMA = "query_id long, query_no long, vec_id long, score double"


def nearest_directions(vectors: np.ndarray, members: np.ndarray) -> np.ndarray:
    """For each member, up to EDGES near members in different directions, nearest first; -1 pads.

    A candidate is taken if it is closer to the node than to any taken before it. Places that
    stay free go to the nearest of the others.
    """
    inside = vectors[members]
    count = min(CONSIDERED, len(members) - 1)
    out = np.full((len(members), EDGES), -1, np.int32)
    if count < 1:
        return out
    step = max(1, min(256, (1 << 24) // len(members)))
    for first in range(0, len(members), step):
        rows = np.arange(first, min(first + step, len(members)))
        near = inside[rows] @ inside.T
        near[np.arange(len(rows)), rows] = -np.inf
        best = np.argpartition(-near, count - 1, axis=1)[:, :count]
        order = np.argsort(-np.take_along_axis(near, best, 1), axis=1, kind="stable")
        best = np.take_along_axis(best, order, 1)
        to_node = np.take_along_axis(near, best, 1)
        between = np.einsum("bid,bjd->bij", inside[best], inside[best], optimize=True)
        taken = np.zeros(best.shape, bool)
        for i in range(count):
            hidden = (taken & (between[:, i] > to_node[:, i, None])).any(axis=1)
            taken[:, i] = ~hidden & (taken.sum(axis=1) < EDGES)
        chosen = np.argsort(~taken, axis=1, kind="stable")[:, :EDGES]
        out[rows, : chosen.shape[1]] = members[np.take_along_axis(best, chosen, 1)]
    return out


def with_reverse(edges: np.ndarray, members: np.ndarray, nodes: int) -> np.ndarray:
    """Neighbour lists of all ``nodes``: a member's own edges and as many of those that point to it."""
    out = np.full((nodes, 2 * EDGES), -1, np.int32)
    out[members, :EDGES] = edges
    rank, source = np.broadcast_to(np.arange(EDGES), edges.shape).ravel(), np.repeat(members, EDGES)
    target = edges.ravel()
    order = np.lexsort((rank, target))
    order = order[target[order] >= 0]
    target, source = target[order], source[order]
    starts = np.flatnonzero(np.append(True, target[1:] != target[:-1]))
    place = np.arange(len(target)) - np.repeat(starts, np.diff(np.append(starts, len(target))))
    fits = place < EDGES
    out[target[fits], EDGES + place[fits]] = source[fits]
    return out


def build_layers(vectors: np.ndarray) -> list[np.ndarray]:
    """Flat neighbour arrays, ground layer first. The last entry lists the nodes to start from."""
    norms = np.einsum("nd,nd->n", vectors, vectors)
    level = np.sqrt(np.maximum(norms.max() - norms, 0))
    space = np.hstack([vectors, level[:, None]]).astype(np.float32)
    order = np.random.default_rng(len(vectors)).permutation(len(vectors))
    layers, size = [], len(vectors)
    while not layers or size > 4 * LAYER_RATIO:
        members = np.sort(order[:size])
        layers.append(with_reverse(nearest_directions(space, members), members, len(vectors)))
        size //= LAYER_RATIO
    return [*layers, order[: max(1, size)].astype(np.int32)]


def search_layer(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, nodes: np.ndarray, scores: np.ndarray, keep: int
) -> tuple[np.ndarray, np.ndarray]:
    """Follow ``edges`` from the given nodes of each query; returns the ``keep`` best nodes and their scores."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, -1] = True
    seen[rows, nodes] = True
    open_ = scores > -np.inf
    while open_.any():
        waiting = np.where(open_, scores, -np.inf)
        first = min(EXPANDED_AT_ONCE, nodes.shape[1])
        next_ = np.argpartition(-waiting, first - 1, axis=1)[:, :first]
        live = np.take_along_axis(open_, next_, 1)
        np.put_along_axis(open_, next_, False, 1)
        found = np.where(live[:, :, None], edges[np.take_along_axis(nodes, next_, 1)], -1).reshape(len(queries), -1)
        found.sort(axis=1)
        new = ~seen[rows, found]
        new[:, 1:] &= found[:, 1:] != found[:, :-1]
        seen[rows, found] = True
        reached = np.full(found.shape, -np.inf, scores.dtype)
        at, column = np.nonzero(new)
        reached[at, column] = np.einsum("nd,nd->n", queries[at], vectors[found[at, column]])
        nodes, scores = np.hstack([nodes, found]), np.hstack([scores, reached])
        open_ = np.hstack([open_, new])
        if scores.shape[1] > keep:
            best = np.argpartition(-scores, keep - 1, axis=1)[:, :keep]
            nodes, scores, open_ = (np.take_along_axis(x, best, 1) for x in (nodes, scores, open_))
    return nodes, scores


def search_graph(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int) -> tuple:
    """The best nodes of each query and their scores, unordered; missing ones score minus infinity."""
    starts = layers[-1]
    nodes = np.broadcast_to(starts, (len(queries), len(starts))).copy()
    scores = queries @ vectors[starts].T
    for depth in range(len(layers) - 2, -1, -1):
        nodes, scores = search_layer(vectors, layers[depth], queries, nodes, scores, beam if depth == 0 else EDGES)
    return nodes, scores


def usable(vector: str) -> str:
    return f"size({vector}) > 0 and forall({vector}, x -> x is not null and abs(x) < double('inf')) and exists({vector}, x -> x != 0)"


def build_graphs(embeddings: DataFrame, most: int) -> tuple[DataFrame, int]:
    """One graph row per vector length and shard, and the number of shards.

    Equal vectors are one node, which lists the smallest ``most`` ids; more can't be in a result.
    """
    ids = Window.partitionBy("embedding").orderBy("vec_id")
    vectors = stored(
        embeddings.where(usable("embedding"))
        .select("vec_id", "embedding")
        .withColumn("n", F.row_number().over(ids))
        .where(F.col("n") <= most)
    )
    shards = vectors.count() // SHARD_ROWS + 1

    def build(rows: pa.Table) -> pa.Table:
        size = rows["size"][0].as_py()
        rows = rows.sort_by([("vector_no", "ascending"), ("vec_id", "ascending")])
        values = rows["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        new = np.append(True, (values[1:] != values[:-1]).any(axis=1))
        nodes = values[new]
        row = {
            "size": size,
            "shard": rows["shard"][0].as_py(),
            "kind": values.dtype.str,
            "vectors": nodes.tobytes(),
            "ids": rows["vec_id"].to_numpy().tobytes(),
            "owners": np.append(np.flatnonzero(new), len(values)).tobytes(),
            "layers": [x.tobytes() for x in build_layers(nodes)],
        }
        return pa.Table.from_pylist([row], schema=GRAPH_ARROW)

    placed = vectors.select(
        F.size("embedding").alias("size"),
        F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int").alias("shard"),
        F.xxhash64("embedding").alias("vector_no"),
        F.col("vec_id").cast("long").alias("vec_id"),
        "embedding",
    )
    return placed.groupBy("size", "shard").applyInArrow(build, GRAPH_SCHEMA), shards


GRAPH_ARROW = pa.schema(
    [("size", pa.int32()), ("shard", pa.int32()), ("kind", pa.string())]
    + [(x, pa.binary()) for x in ("vectors", "ids", "owners")]
    + [("layers", pa.list_(pa.binary()))]
)
FOUND_ARROW = pa.schema(
    [("query_id", pa.int64()), ("query_no", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


def nearest_vectors(embeddings: DataFrame, queries: DataFrame, most: int = 20, beam: int = BEAM) -> DataFrame:
    """The ``most`` vectors of ``embeddings`` with the largest inner product with each of ``queries``.

    Both are ``(vec_id, embedding)``. Returns ``query_id, rank, vec_id, score``. A query's own id
    is no candidate; otherwise repeated rows are candidates of their own. Ties go to the smaller
    vec_id. Scores are computed in double precision. Vectors that are null, empty, zero or hold
    null or non-finite components take no part, and vectors of different lengths don't meet. A
    repeated query row is answered once.
    """
    graphs, shards = build_graphs(embeddings, most + 1)
    graphs = stored(graphs)
    asked = stored(
        queries.where(usable("embedding"))
        .select(F.col("vec_id").cast("long").alias("query_id"), F.xxhash64("embedding").alias("query_no"), "embedding")
        .dropDuplicates(["query_id", "query_no"])
    )
    blocks = asked.count() // QUERIES_PER_BLOCK + 1

    def search(_: tuple, asked: pa.Table, graph: pa.Table) -> pa.Table:
        if not len(asked) or not len(graph):
            return FOUND_ARROW.empty_table()
        row = graph.to_pylist()[0]
        vectors = np.frombuffer(row["vectors"], row["kind"]).reshape(-1, row["size"])
        ids, owners = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["owners"], np.int64)
        *edges, starts = (np.frombuffer(x, np.int32) for x in row["layers"])
        layers = [*(x.reshape(len(vectors), -1) for x in edges), starts]
        wanted = asked["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, row["size"])
        parts = []
        for first in range(0, len(wanted), 256):
            some = wanted[first : first + 256]
            nodes, scores = search_graph(vectors, layers, some, max(beam, most + 1))
            query, place = np.nonzero(scores > -np.inf)
            node = nodes[query, place]
            exact = np.einsum("nd,nd->n", some[query].astype(float), vectors[node].astype(float))
            copies = owners[node + 1] - owners[node]
            at = np.repeat(owners[node] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
            parts.append((np.repeat(query + first, copies), ids[at], np.repeat(exact, copies)))
        query, found, score = (np.concatenate(x) for x in zip(*parts, strict=True))
        query_ids, query_nos = asked["query_id"].to_numpy(), asked["query_no"].to_numpy()
        other = query_ids[query] != found
        query, found, score = query[other], found[other], score[other]
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        starts = np.flatnonzero(np.append(True, query[1:] != query[:-1]))[: len(query)]
        rank = np.arange(len(query)) - np.repeat(starts, np.diff(np.append(starts, len(query))))
        best = rank < most
        columns = [query_ids[query[best]], query_nos[query[best]], found[best], score[best]]
        return pa.Table.from_arrays([pa.array(x) for x in columns], schema=FOUND_ARROW)

    every_shard = asked.select(
        F.size("embedding").alias("size"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.pmod(F.xxhash64("query_id", "query_no"), F.lit(blocks)).cast("int").alias("block"),
        "query_id",
        "query_no",
        "embedding",
    )
    every_block = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["size", "shard", "block"]
    found = every_shard.groupBy(*keys).cogroup(every_block.groupBy(*keys)).applyInArrow(search, FOUND_SCHEMA)
    order = Window.partitionBy("query_id", "query_no").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "query_id", "rank", "vec_id", "score"
    )


def neighbours_of_every_twentieth(embeddings: DataFrame) -> DataFrame:
    """The 20 nearest vectors of each vector whose id is divisible by 20, searched among all vectors."""
    return nearest_vectors(embeddings, embeddings.where(F.col("vec_id") % 20 == 0))
