"""Connected components of a large graph, as repeated DataFrame joins.

Shared values (an external id, a network identity, a terminal key) link the
instances that hold them. No pair of holders is ever formed: each value links
its holders to the smallest holder, a star, so the edge count stays linear in
the number of (value, holder) rows. The value's minimum is an aggregate that
is combined map-side, however many instances share it.

Components are then found by min-label propagation with pointer jumping. Each
round every node takes the smallest label among itself and its neighbours, then
jumps to its label's label. Jumping halves the remaining distance, so long chains
need O(log n) rounds rather than O(n). Each round's labels are written to the
shared checkpoint folder (when configured) to cut lineage. The loop stops once
no label changes, which a count per round detects. Labels only ever fall, so it does stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.materialize import materialize
from tidemark.operators.skew import Tuning, hot_keys, salted_join


def star_edges(holders: DataFrame, value: str, node: str, tuning: Tuning | None = None) -> DataFrame:
    """Edges (src, dst) linking every holder of a value to the value's smallest holder.

    A value held by very many rows is split across tasks when its holders meet
    their hub (see ``operators.skew``).
    """
    tuning = tuning or Tuning.of(holders.sparkSession)
    h = holders.where(F.col(value).isNotNull() & F.col(node).isNotNull()).select(value, node)
    hub = h.groupBy(F.col(value).alias("_hub_value")).agg(F.min(node).alias("_hub"))
    e = salted_join(h, hub, [(value, "_hub_value")], "inner", hot=hot_keys(h, [value], tuning), tuning=tuning)
    e = e.select(F.col(node).alias("src"), F.col("_hub").alias("dst"))
    return e.where(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, tuning: Tuning | None = None) -> DataFrame:
    """Label each node (column ``node``) with the least node of its component (``component``).

    ``edges`` has columns ``src`` and ``dst`` (undirected); endpoints missing from
    ``nodes`` are added as nodes.
    """
    tuning = tuning or Tuning.of(nodes.sparkSession)
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = materialize(und.where(F.col("src") != F.col("dst")).distinct())
    all_nodes = (
        nodes.select(F.col("node"))
        .unionByName(und.select(F.col("src").alias("node")))
        .distinct()
    )
    labels = materialize(all_nodes.select("node", F.col("node").alias("label")))
    hot = hot_keys(und, ["dst"], tuning)
    while True:
        # smallest label among the neighbours
        nb = salted_join(und, labels.withColumnRenamed("node", "_n"), [("dst", "_n")], "inner", hot=hot, tuning=tuning)
        proposed = nb.groupBy(F.col("src").alias("_s")).agg(F.min("label").alias("_m"))
        step = labels.join(proposed, labels["node"] == proposed["_s"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_m"), F.col("label"))).alias("label")
        )
        # pointer jumping: take the label of the label. Labels concentrate on a
        # component's least node, so the labels held by many nodes (counted on the
        # stored labels of the round before) are split across tasks.
        lab2 = step.select(F.col("node").alias("_j"), F.col("label").alias("_jl"))
        jumped = salted_join(step, lab2, [("label", "_j")], "left", hot=hot_keys(labels, ["label"], tuning), tuning=tuning).select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_jl"), F.col("label"))).alias("label")
        )
        jumped = materialize(jumped)
        old = labels.select(F.col("node").alias("_o"), F.col("label").alias("_ol"))
        changed = jumped.join(old, jumped["node"] == old["_o"]).where(F.col("label") != F.col("_ol")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def with_component_size(labels: DataFrame, tuning: Tuning | None = None) -> DataFrame:
    """Add ``component_size``: the number of nodes sharing the component (a giant component is split across tasks)."""
    tuning = tuning or Tuning.of(labels.sparkSession)
    sizes = labels.groupBy(F.col("component").alias("_c")).agg(F.count(F.lit(1)).alias("component_size"))
    hot = hot_keys(labels, ["component"], tuning)
    return salted_join(labels, sizes, [("component", "_c")], "inner", hot=hot, tuning=tuning).drop("_c")
