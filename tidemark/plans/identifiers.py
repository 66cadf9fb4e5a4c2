"""Queries about external identifiers: resolution, lookups, collisions and links.

A single-identifier report resolves an instance's id as primary-else-fallback
and matches it exactly. These queries show what that rule does to the data: which
instances an id finds, which ids several instances share, which fallback ids can
never be reached, which ids carry blanks, and which instances the ids chain
together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ids import FALLBACK_ID, PRIMARY_ID, resolve_id, resolve_source, resolved_id_equals
from tidemark.operators.components import connected_components, star_edges, with_component_size
from tidemark.operators.skew import Tuning, hot_keys, salted_join
from tidemark.plans.subscriptions import INSTANCE_COLUMNS, K
from tidemark.sources.tables import Sources

# Leading or trailing white space (Java regex classes), which exact matching keeps.
EDGE_SPACE = r"^\s+|\s+$"


def resolved_ids(src: Sources) -> DataFrame:
    inst = src.cols("subscriber_instance", K, PRIMARY_ID, FALLBACK_ID)
    return inst.select(K, PRIMARY_ID, FALLBACK_ID, resolve_id().alias("resolved_id"), resolve_source().alias("source"))


def instances_for_resolved_id(src: Sources, value: str | None) -> DataFrame:
    """Instance rows whose resolved id equals ``value`` (a NULL value finds nothing)."""
    inst = src.cols("subscriber_instance", *INSTANCE_COLUMNS)
    if value is None:
        return inst.where(F.lit(False))
    return inst.where(resolved_id_equals(value))


def resolved_id_collisions(src: Sources) -> DataFrame:
    """Resolved ids held by two or more distinct instances.

    Rows are first counted per (id, instance), map-side, so a widely shared id
    reaches the final aggregate as one row per instance.
    """
    r = resolved_ids(src).where(F.col("resolved_id").isNotNull())
    per = r.groupBy("resolved_id", K).agg(F.count(F.lit(1)).alias("_rows"))
    agg = per.groupBy("resolved_id").agg(
        F.count(F.lit(1)).alias("instance_count"),
        F.sum("_rows").alias("row_count"),
        F.min(K).alias("min_instance_id"),
        F.max(K).alias("max_instance_id"),
    )
    return agg.where(F.col("instance_count") >= 2).select(
        "resolved_id", "instance_count", F.col("row_count").cast("long"), "min_instance_id", "max_instance_id"
    )


def shadowed_fallback_ids(src: Sources) -> DataFrame:
    """Fallback ids hidden by their instance's primary id, and whether they find another instance."""
    inst = src.cols("subscriber_instance", K, PRIMARY_ID, FALLBACK_ID)
    shadowed = inst.where(F.col(PRIMARY_ID).isNotNull() & F.col(FALLBACK_ID).isNotNull()).select(K, FALLBACK_ID).distinct()
    holders = (
        inst.select(K, resolve_id().alias("_rid"))
        .where(F.col("_rid").isNotNull())
        .groupBy("_rid")
        .agg(F.min(K).alias("_mn"), F.max(K).alias("_mx"))
    )
    # a fallback id shared by very many instances is split across tasks
    hot = hot_keys(shadowed, [FALLBACK_ID], Tuning.of(src.spark))
    j = salted_join(shadowed, holders, [(FALLBACK_ID, "_rid")], "left", hot=hot)
    other = F.col("_rid").isNotNull() & ((F.col("_mn") != F.col(K)) | (F.col("_mx") != F.col(K)))
    return j.select(K, FALLBACK_ID, other.alias("reaches_other_instance"))


def blank_or_empty_ids(src: Sources) -> DataFrame:
    """Id values that are empty or carry leading or trailing white space."""
    inst = src.cols("subscriber_instance", K, PRIMARY_ID, FALLBACK_ID)
    parts = []
    for col in (PRIMARY_ID, FALLBACK_ID):
        v = F.col(col)
        issue = F.when(v == "", F.lit("empty")).when(F.regexp_replace(v, EDGE_SPACE, "") != v, F.lit("padded"))
        parts.append(
            inst.select(K, F.lit(col).alias("id_column"), v.alias("raw_value"), issue.alias("issue")).where(
                F.col("raw_value").isNotNull() & F.col("issue").isNotNull()
            )
        )
    return reduce(DataFrame.unionByName, parts)


def resolved_id_clusters(src: Sources) -> DataFrame:
    """Instances linked, directly or through a chain, by sharing any external id string.

    Empty or all-blank values link nothing. ``cluster_id`` is the least instance
    id of the cluster.
    """
    inst = src.cols("subscriber_instance", K, PRIMARY_ID, FALLBACK_ID)
    holders = inst.select(K, F.col(PRIMARY_ID).alias("_v")).unionByName(inst.select(K, F.col(FALLBACK_ID).alias("_v")))
    holders = holders.where(F.col("_v").isNotNull() & (F.regexp_replace(F.col("_v"), r"\s", "") != ""))
    edges = star_edges(holders, "_v", K)
    nodes = inst.select(F.col(K).alias("node")).distinct()
    labels = with_component_size(connected_components(nodes, edges))
    return labels.select(F.col("node").alias(K), F.col("component").alias("cluster_id"), F.col("component_size").alias("cluster_size"))
