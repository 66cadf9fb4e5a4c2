"""Connected components of a graph of numbered nodes, by turning it into stars.

Each task first joins up what it can of the edges it holds. In each round every node then hands its larger
neighbours on to the smallest node around it, then its smaller ones. This keeps components whole and never adds
edges, and after a few rounds (about the logarithm of the longest path) each component is a star around its
smallest node. A round is two aggregates and two joins, and one aggregate tells whether all are stars. The joins
split a node with very many neighbours, as the centre of a large star is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.materialize import materialize
from tidemark.operators.skew import Tuning, hot_keys, salted_join

# A task joins up so many links at a time, and hands on what it knows once it knows as many nodes.
HELD = 2_000_000


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that the links between ``a`` and ``b`` lead to."""
    root = np.arange(n)
    while True:
        up = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(up, root[a], least)
        np.minimum.at(up, root[b], least)
        while (up[up] != up).any():
            up = up[up]
        if (up[root] == root).all():
            return root
        root = up[root]


def joined_up(batches):
    """Each node of a task's edges with the smallest node that it leads to within the task."""

    def short(edges: list[np.ndarray]) -> np.ndarray:
        nodes, at = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
        return np.stack([nodes, nodes[roots(len(nodes), *at.reshape(2, -1))]])

    def rows(stars: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(stars[0]), pa.array(stars[1])], names=["u", "v"])

    edges, n = [], 0
    for batch in batches:
        edges.append(np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]))
        n += batch.num_rows
        if n > HELD:
            edges = [short(edges)]
            n = edges[0].shape[1]
            if 2 * n > HELD:
                yield rows(edges.pop())
                n = 0
    if edges:
        yield rows(short(edges))


def components(edges: DataFrame) -> DataFrame:
    """Each ``node`` of the edges ``src``, ``dst`` with the smallest node of its ``component``."""
    tuning = Tuning.of(edges.sparkSession)
    # Nodes that stand for themselves in a task, among them those whose only edge leads back to them, are kept apart.
    first = materialize(edges.select("src", "dst").mapInArrow(joined_up, "u bigint, v bigint").distinct())
    own, stars = first.where("u = v"), first.where("u <> v")
    while True:
        ends = stars.select(F.col("u").alias("n"), F.lit(1).alias("up")).unionByName(stars.select(F.col("v").alias("n"), F.lit(0).alias("up")))
        around = ends.groupBy("n").agg(F.sum("up").alias("ups"), F.min("up").alias("least"), F.count("*").alias("links"))
        open_, most = around.agg(F.max(F.expr("ups > 1 or ups > least")), F.max("links")).first()
        if not open_:
            found = stars.unionByName(own).groupBy("u").agg(F.min("v").alias("component"))
            return materialize(found.select(F.col("u").alias("node"), "component"))

        def with_smallest(links: DataFrame, hot: bool = most > tuning.rows_per_task) -> tuple[DataFrame, DataFrame]:
            smallest = links.groupBy("u").agg(F.min("v").alias("m"))
            if not hot:
                return links.join(smallest, "u"), smallest
            renamed = smallest.withColumnRenamed("u", "_u")
            return salted_join(links, renamed, [("u", "_u")], "inner", hot=hot_keys(links, ["u"], tuning), tuning=tuning), smallest

        both, _ = with_smallest(stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v"))))
        handed = both.where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
        moved, smallest = with_smallest(handed)
        moved = moved.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = materialize(moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct())
