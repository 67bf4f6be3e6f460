"""Connected components of objects linked by shared measurement ids.

Minimum-label propagation over the bipartite (object, id) graph: every round each id takes
the smallest label of its objects and each object the smallest label of its ids, then every
object jumps to the label of its label (labels are objects of the same component), which
shortens long chains geometrically. Rounds repeat until no label changes, so the result is
exact whatever the graph's shape. Each round's labels are checkpointed to the shared
checkpoint folder, which cuts the lineage and lets a lost executor's work be recomputed
from the last round only. All steps are joins and partial aggregations; no component is
gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.session import work_dir


def _numbered(values: DataFrame, column: str, out: str) -> DataFrame:
    """Distinct ``column`` values with a unique 64-bit id increasing in value order (checkpointed)."""
    ordered = values.select(column).distinct().orderBy(column)
    return ordered.withColumn(out, F.monotonically_increasing_id()).checkpoint()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` has ``(node, link)`` pairs, where nodes
    sharing a link value are connected. Returns ``(node, component, component_size)``.

    Nodes and links are first replaced by 64-bit ids (nodes numbered in key order, so the
    smallest id is the smallest key); every round then shuffles pairs of longs only.
    """
    spark = nodes.sparkSession
    work_dir(spark)
    node_ids = _numbered(nodes, "node", "_nid")
    link_ids = _numbered(edges.where(F.col("link").isNotNull()), "link", "_lid")
    pairs = (
        edges.where(F.col("link").isNotNull())
        .join(node_ids, "node")
        .join(link_ids, "link")
        .select(F.col("_nid").alias("node"), F.col("_lid").alias("link"))
        .distinct()
        .checkpoint()
    )
    labels = node_ids.select(F.col("_nid").alias("node"), F.col("_nid").alias("label"))
    while True:
        per_link = pairs.join(labels, "node").groupBy("link").agg(F.min("label").alias("_m"))
        per_node = pairs.join(per_link, "link").groupBy("node").agg(F.min("_m").alias("_m"))
        hop = labels.join(per_node, "node", "left").select(
            "node",
            F.least(F.col("label"), F.coalesce(F.col("_m"), F.col("label"))).alias("label"),
            F.col("label").alias("_old"),
        )
        parents = hop.select(F.col("node").alias("_pn"), F.col("label").alias("_pl"))
        updated = (
            hop.join(parents, hop["label"] == parents["_pn"], "left")
            .select("node", F.least(F.col("label"), F.coalesce(F.col("_pl"), F.col("label"))).alias("label"), "_old")
            .checkpoint()
        )
        changed = updated.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = updated.select("node", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    named = labels.join(sizes, "label")
    names = node_ids.select(F.col("_nid").alias("node"), F.col("node").alias("_name"))
    comp_names = node_ids.select(F.col("_nid").alias("label"), F.col("node").alias("component"))
    return named.join(names, "node").join(comp_names, "label").select(
        F.col("_name").alias("node"), "component", "component_size"
    )
