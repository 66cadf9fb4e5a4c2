"""Queries over the versioned histories: version pairs, alignment, snapshots and anomalies.

These expose the building blocks of the reports (which version pairs each
overlap rule matches), and check the histories for the shapes that make the
reports surprising: NULL or reversed periods, overlapping versions in one
chain, ambiguous current flags, and rows no report can attach.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ids import all_true, gx_flag
from tidemark.functions.periods import in_force_at, never_null, overlaps
from tidemark.operators.joins import enrich, interval_join
from tidemark.operators.sequence import change_sequence, running_aggregate
from tidemark.operators.skew import Tuning, fit_shuffles, hot_keys
from tidemark.plans.subscriptions import ANCHOR, K, instance_heads, products, version_tails
from tidemark.sources.tables import HISTORY_TABLES, Sources

FROM, TO = "related_from_dttm", "related_to_dttm"

OTHER_COLUMNS = {
    "identity": ["network_identity", "msisdn_usage"],
    "device": ["nsd_type"],
    "terminal": ["terminal_provisioning_key", "gx_terminal_did", "terminal_network"],
}


def version_pairs(src: Sources, other: str, inclusive: bool, by_component: bool, tuning: Tuning | None = None) -> DataFrame:
    """Pairs of a product version and a version of ``other`` of the same instance whose periods overlap.

    ``by_component`` also requires equal ``component_id`` (NULL matches nothing).
    Only matched pairs are returned, and repeated rows multiply.
    """
    tuning = tuning or Tuning.of(src.spark)
    table = HISTORY_TABLES[other]
    keys = [K, "component_id"] if by_component else [K]
    p = src.cols("product_version", K, "component_id", FROM, TO).select(
        K,
        F.col("component_id").alias("component_id" if by_component else "product_component_id"),
        F.col(FROM).alias("product_from"),
        F.col(TO).alias("product_to"),
    )
    has_component = other != "terminal"
    ocols = ([] if by_component or not has_component else ["component_id"]) + OTHER_COLUMNS[other]
    x = src.cols(table, *(keys if by_component else [K]), *([c for c in ocols if c not in keys]), FROM, TO, "is_current_record")
    fit_shuffles(src.spark, src.rows("product_version", table), tuning)
    hot = hot_keys(src.cols("product_version", K).union(src.cols(table, K)), [K], tuning)
    mapping = {}
    for c in ocols:
        mapping[f"{other}_component_id" if c == "component_id" else c] = c
    mapping[f"{other}_from"] = FROM
    mapping[f"{other}_to"] = TO
    mapping[f"{other}_is_current"] = "is_current_record"
    return interval_join(p, x, keys, ("product_from", "product_to"), mapping, how="inner", inclusive=inclusive, hot=hot, tuning=tuning)


def aligned_versions_strict(src: Sources, tuning: Tuning | None = None) -> DataFrame:
    """Every product version with strictly overlapping identity, device and terminal versions of its instance."""
    t = version_tails(src, how="inner", inclusive=False, by_component=False, tuning=tuning)
    return t.select(
        K,
        F.col("product_related_from_dttm").alias("product_from"),
        F.col("product_related_to_dttm").alias("product_to"),
        "network_identity",
        "nsd_type",
        "terminal_provisioning_key",
        F.col("actual_activation_date_time").alias("terminal_from"),
        F.col("terminal_to"),
        all_true(F.col("product_is_current"), F.col("identity_is_current"), F.col("device_is_current"), F.col("is_latest")).alias("all_current"),
        "gx_flag",
    )


def current_configuration(src: Sources, tuning: Tuning | None = None) -> DataFrame:
    """The aligned combinations whose four versions are all current."""
    return aligned_versions_strict(src, tuning).where("all_current")


def overlap_rule_differences(src: Sources, tuning: Tuning | None = None) -> DataFrame:
    """Version pairs the inclusive rule matches and the strict rule does not, per history table."""
    tuning = tuning or Tuning.of(src.spark)
    p = src.cols("product_version", K, FROM, TO).select(K, F.col(FROM).alias("product_from"), F.col(TO).alias("product_to"))
    hot = hot_keys(src.cols("product_version", K), [K], tuning)
    parts = []
    for name in ("identity", "device", "terminal"):
        x = src.cols(HISTORY_TABLES[name], K, FROM, TO)

        def cond(left, right):
            a_from, a_to, b_from, b_to = left("product_from"), left("product_to"), right(FROM), right(TO)
            return overlaps(a_from, a_to, b_from, b_to, True) & ~never_null(overlaps(a_from, a_to, b_from, b_to, False))

        j = enrich(p, x, K, {"other_from": FROM, "other_to": TO}, how="inner", condition=cond, hot=hot, tuning=tuning)
        parts.append(j.select(F.lit(name).alias("history"), K, "product_from", "product_to", "other_from", "other_to"))
    return reduce(DataFrame.unionByName, parts)


def product_expansion(src: Sources, tuning: Tuning | None = None) -> DataFrame:
    """Each instance with every one of its product versions (NULL-filled when it has none)."""
    tuning = tuning or Tuning.of(src.spark)
    inst = src.cols("subscriber_instance", K)
    cols = {c: c for c in ["component_id", "component_name", "subscription_plan_name", "subscription_end_date",
                           "recommitment_start_date", "recommitment_end_date"]}
    cols["product_related_from_dttm"] = FROM
    cols["product_related_to_dttm"] = TO
    return enrich(inst, src.cols("product_version", K, *set(cols.values())), K, cols, how="left", tuning=tuning)


PROFILE_COLUMNS = [
    K, "provisioning_account_id", "instance_name", "sdp_instance_id", "peoplesoft_instance_id", "activation_dttm",
    "disconnect_dttm", "site_folder_name", "site_folder_id", "site_id", "site_name", "site_type",
    "aircraft_tail_number", "customer_cle_id", "customer_cle_name", "customer_account_id", "sap_site_id",
]


def instance_profile(src: Sources, inner: bool = False, tuning: Tuning | None = None) -> DataFrame:
    """Each instance with site, account and site-master account number (``inner`` drops partial matches)."""
    return instance_heads(src, how="inner" if inner else "left", tuning=tuning).select(*PROFILE_COLUMNS)


def subscriptions_active_at(src: Sources, ts: dt.datetime, tuning: Tuning | None = None) -> DataFrame:
    """Every instance with the product, identity, device and terminal versions in force at ``ts``.

    The in-force test involves one table at a time, so it is applied before the
    joins, where it reaches the Parquet scans.
    """
    tuning = tuning or Tuning.of(src.spark)
    at = F.lit(ts).cast("timestamp_ntz")
    inst = src.cols("subscriber_instance", K)
    prod = src.cols("product_version", K, "component_id", "subscription_plan_name", FROM, TO).where(in_force_at(at, F.col(FROM), F.col(TO)))
    ident = src.cols("identity_version", K, "component_id", "network_identity", FROM, TO).where(in_force_at(at, F.col(FROM), F.col(TO)))
    dev = src.cols("device_version", K, "component_id", "nsd_type", FROM, TO).where(in_force_at(at, F.col(FROM), F.col(TO)))
    term = src.cols("terminal_version", K, "terminal_provisioning_key", "terminal_network", FROM, TO).where(in_force_at(at, F.col(FROM), F.col(TO)))
    hot = hot_keys(src.cols("subscriber_instance", K), [K], tuning)
    r = enrich(inst, prod, K, {"_pk": K, "component_id": "component_id", "subscription_plan_name": "subscription_plan_name"}, hot=hot, tuning=tuning)
    phot = hot.withColumnRenamed(K, "_pk")
    r = enrich(r, ident, {"_pk": K, "component_id": "component_id"}, ["network_identity"], hot=phot, tuning=tuning)
    r = enrich(r, dev, {"_pk": K, "component_id": "component_id"}, ["nsd_type"], hot=phot, tuning=tuning)
    r = enrich(r, term, {"_pk": K}, ["terminal_provisioning_key", "terminal_network"], hot=phot, tuning=tuning)
    return r.select(K, "component_id", "subscription_plan_name", "network_identity", "nsd_type", "terminal_provisioning_key", "terminal_network")


# --------------------------------------------------------------------------- checks
def _history_rows(src: Sources, *extra: str) -> DataFrame:
    """The four history tables stacked, with ``history`` and a NULL component for terminals."""
    parts = []
    for name, table in HISTORY_TABLES.items():
        comp = F.col("component_id") if name != "terminal" else F.lit(None).cast("long")
        cols = [K, FROM, TO] + (["component_id"] if name != "terminal" else []) + list(extra)
        df = src.cols(table, *cols)
        parts.append(df.select(F.lit(name).alias("history"), K, comp.alias("component_id"), FROM, TO, *extra))
    return reduce(DataFrame.unionByName, parts)


def history_period_anomalies(src: Sources) -> DataFrame:
    """Version rows with NULL bounds, reversed or zero-length periods; one row per anomaly."""
    rows = _history_rows(src)
    f, t = F.col(FROM), F.col(TO)
    kinds = F.array(
        F.when(f.isNull(), F.lit("null_start")),
        F.when(t.isNull(), F.lit("null_end")),
        F.when(f > t, F.lit("reversed")),
        F.when(f == t, F.lit("zero_length")),
    )
    return rows.select("history", K, "component_id", FROM, TO, F.explode(F.filter(kinds, lambda x: x.isNotNull())).alias("anomaly"))


def version_chain_overlaps(src: Sources, tuning: Tuning | None = None) -> DataFrame:
    """Per version chain, the number of row pairs whose periods overlap (touching excluded).

    Counted without forming pairs: with positive-length periods sorted by bound,
    pairs that do not overlap are those where one ends at or before the other
    starts, so overlapping = n(n-1)/2 - #(end <= start). The second term is a
    running count of period ends over the chain's bound events, computed by the
    skew-safe running aggregate.
    """
    rows = _history_rows(src)
    lo = F.least(F.col(FROM), F.col(TO))
    hi = F.greatest(F.col(FROM), F.col(TO))
    chain = ["history", K, "component_id"]
    counts = rows.groupBy(*chain).agg(F.count(F.lit(1)).alias("version_count"))
    pos = rows.where(F.col(FROM).isNotNull() & F.col(TO).isNotNull() & (lo < hi)).select(*chain, lo.alias("_lo"), hi.alias("_hi"))
    # ends sort before starts at the same instant, so a touching pair counts as not overlapping
    events = pos.select(*chain, F.col("_hi").alias("_at"), F.lit(0).alias("_kind"), F.lit(1).alias("_ends")).unionByName(
        pos.select(*chain, F.col("_lo").alias("_at"), F.lit(1).alias("_kind"), F.lit(0).alias("_ends"))
    )
    events = events.groupBy(*chain, "_at", "_kind").agg(F.sum("_ends").alias("_ends"), F.count(F.lit(1)).alias("_n"))
    run = running_aggregate(events, chain, ["_at", "_kind"], [("_ended", "_ends", "sum", True)], tuning=tuning)
    per_chain = run.where(F.col("_kind") == 1).groupBy(*chain).agg(
        F.sum(F.col("_n")).alias("_m"), F.sum(F.col("_ended") * F.col("_n")).alias("_apart")
    )
    pairs = per_chain.select(*chain, ((F.col("_m") * (F.col("_m") - 1) / 2) - F.col("_apart")).cast("long").alias("overlapping_pairs"))
    cond = reduce(lambda a, b: a & b, [counts[c].eqNullSafe(pairs[c]) for c in chain])
    return counts.join(pairs, cond).where(F.col("overlapping_pairs") > 0).select(
        counts["history"], counts[K], counts["component_id"], "version_count", "overlapping_pairs"
    )


def current_flag_conflicts(src: Sources) -> DataFrame:
    """Version chains whose current flags do not mark exactly one version, or hold NULL flags."""
    rows = _history_rows(src, "is_current_record")
    agg = rows.groupBy("history", K, "component_id").agg(
        F.count(F.lit(1)).alias("version_count"),
        F.count(F.when(F.col("is_current_record"), 1)).alias("current_count"),
        F.count(F.when(F.col("is_current_record").isNull(), 1)).alias("null_flag_count"),
    )
    return agg.where((F.col("current_count") != 1) | (F.col("null_flag_count") > 0))


def orphan_history_rows(src: Sources) -> DataFrame:
    """Site and version rows whose instance (or instance and component) no report can reach.

    Each table is first counted per key, map-side, so a hot key crosses the
    shuffle as one row; only then are the counts matched against the instance
    keys.
    """
    spark = src.spark
    inst_keys = src.cols("subscriber_instance", K).distinct().select(F.col(K).alias("_ik"), F.lit(True).alias("_has"))
    prod_keys = src.cols("product_version", K, "component_id").distinct().select(
        F.col(K).alias("_pk"), F.col("component_id").alias("_pc"), F.lit(True).alias("_hasc")
    )
    parts = []
    for table in ("subscriber_site", "product_version", "identity_version", "device_version", "terminal_version"):
        per_key = src.cols(table, K).groupBy(K).agg(F.count(F.lit(1)).alias("_n"))
        j = per_key.join(inst_keys, per_key[K] == inst_keys["_ik"], "left")
        parts.append(j.agg(
            F.coalesce(F.sum(F.when(F.col("_has").isNull(), F.col("_n"))), F.lit(0)).alias("orphan_rows"),
            F.coalesce(F.sum("_n"), F.lit(0)).alias("total_rows"),
        ).select(F.lit(table).alias("table_name"), F.lit("no_instance").alias("reason"), "orphan_rows", "total_rows"))
    for table in ("identity_version", "device_version"):
        per_key = src.cols(table, K, "component_id").groupBy(K, "component_id").agg(F.count(F.lit(1)).alias("_n"))
        j = per_key.join(prod_keys, (per_key[K] == prod_keys["_pk"]) & (per_key["component_id"] == prod_keys["_pc"]), "left")
        parts.append(j.agg(
            F.coalesce(F.sum(F.when(F.col("_hasc").isNull(), F.col("_n"))), F.lit(0)).alias("orphan_rows"),
            F.coalesce(F.sum("_n"), F.lit(0)).alias("total_rows"),
        ).select(F.lit(table).alias("table_name"), F.lit("no_component").alias("reason"), "orphan_rows", "total_rows"))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "reason", F.col("orphan_rows").cast("long"), F.col("total_rows").cast("long"))


def versions_after_disconnect(src: Sources, tuning: Tuning | None = None) -> DataFrame:
    """Version rows that start after their instance was disconnected."""
    tuning = tuning or Tuning.of(src.spark)
    disc = src.cols("subscriber_instance", K, "disconnect_dttm").where(F.col("disconnect_dttm").isNotNull())
    rows = _history_rows(src).where(F.col(FROM).isNotNull())
    hot = hot_keys(src.cols("product_version", K), [K], tuning)

    def after(left, right):
        return right("disconnect_dttm") < left(FROM)

    j = enrich(rows, disc, K, ["disconnect_dttm"], how="inner", condition=after, hot=hot, tuning=tuning)
    return j.select(
        "history", K, "component_id", FROM, "disconnect_dttm",
        F.expr(f"({FROM} - disconnect_dttm) div interval '1' day").alias("days_after"),
    )


def subscription_plan_changes(src: Sources, tuning: Tuning | None = None) -> DataFrame:
    """Plan migrations: each product version whose plan differs from the version before it.

    A chain is one instance and component (a NULL component is a chain of its
    own); rows without an instance belong to none. Versions are taken in start
    order, NULL starts first, ties broken by plan name and end. The previous
    version is found by numbering each chain with the skew-safe
    ``change_sequence`` and joining position ``n`` to ``n - 1`` on the chain.
    That join is one-to-one, so a long chain spreads over many tasks instead of
    being read in order by one. A NULL plan next to a named plan counts as a
    change.
    """
    tuning = tuning or Tuning.of(src.spark)
    v = src.cols("product_version", K, "component_id", FROM, "subscription_plan_name", TO).where(F.col(K).isNotNull())
    numbered = change_sequence(v, [K, "component_id"], [FROM], name="_n", tuning=tuning)
    cur = numbered.select(K, "component_id", F.col("_n").alias("version_number"),
                          F.col("subscription_plan_name").alias("new_plan"), F.col(FROM).alias("changed_at"))
    prev = numbered.select(F.col(K).alias("_pk"), F.col("component_id").alias("_pc"),
                           (F.col("_n") + 1).alias("_pn"), F.col("subscription_plan_name").alias("previous_plan"))
    cond = (cur[K] == prev["_pk"]) & cur["component_id"].eqNullSafe(prev["_pc"]) & (cur["version_number"] == prev["_pn"])
    return cur.join(prev, cond).where(~F.col("new_plan").eqNullSafe(F.col("previous_plan"))).select(
        K, "component_id", "version_number", "previous_plan", "new_plan", "changed_at"
    )
