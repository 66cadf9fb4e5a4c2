"""The subscription history report and the legacy GX report.

Both combine a subscriber instance with its lookups (site, account, site master),
its product versions, and the identity, device and terminal versions that
overlap each product version.

They differ in join rules:

| | subscriptions | legacy |
| --- | --- | --- |
| missing lookup or version | row kept, NULL-filled | row dropped |
| overlap | inclusive (touching matches) | strict |
| identity and device key | instance and component | instance only |
| scope | every instance | one resolved id (or all, or a list) |

How it runs at scale. Each report row is a *head* (instance × site × account
× site master, all determined by ``unified_instance_id``) joined to a *tail*
(product × identity × device × terminal versions, also keyed by
``unified_instance_id``). Tails never depend on which head they join, so the
report for one instance is the cross product of its heads and its tails. The
numbering sorts on the terminal start, a tail column, so it factors:
``change_order = (tail_rank - 1) * head_count + head_rank``. That is the row
number under the order (tail columns, then head columns), NULLs first, so ties on
the activation time are broken deterministically. The version joins are
equi-joins on the instance (and component) with an overlap residual, salted for
instances with very long histories. The numbering splits hot instances (see
``operators.sequence``).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.ids import all_true, gx_flag, resolve_id, resolved_id_equals
from tidemark.operators.joins import enrich, interval_join
from tidemark.operators.materialize import materialize
from tidemark.operators.sequence import change_sequence
from tidemark.operators.skew import Tuning, fit_shuffles, hot_keys, salted_join
from tidemark.sources.tables import Sources

K = "unified_instance_id"
VERSION_TABLES = ("product_version", "identity_version", "device_version", "terminal_version")

HEAD_COLUMNS = [
    "instance_name",
    "sdp_instance_id",
    "peoplesoft_instance_id",
    "activation_dttm",
    "disconnect_dttm",
    "site_folder_name",
    "site_folder_id",
    "site_id",
    "site_name",
    "site_type",
    "aircraft_tail_number",
    "customer_cle_id",
    "customer_cle_name",
    "customer_account_id",
    "sap_site_id",
]
TAIL_COLUMNS = [
    "subscription_plan_name",
    "subscription_end_date",
    "recommitment_start_date",
    "recommitment_end_date",
    "product_related_from_dttm",
    "network_identity",
    "nsd_type",
    "terminal_provisioning_key",
    "gx_terminal_did",
    "actual_activation_date_time",
    "is_latest",
    "gx_flag",
]
REPORT_COLUMNS = [K] + HEAD_COLUMNS[:5] + HEAD_COLUMNS[5:] + TAIL_COLUMNS + ["change_order"]

LEGACY_COLUMNS = [
    "product_offering_name",
    "cle_id",
    "cle_name",
    "billing_account_id",
    "site_folder_name",
    "site_folder",
    "site_id",
    "site_name",
    "sap_site_id",
    "site_type",
    "imsi",
    "tail_number",
    "subscription_plan_name",
    "nsd_type",
    "terminal_provisioning_key",
    "activation_start_date",
    "subscription_period_end_date",
    "recommitment_start_date",
    "recommitment_end_date",
    "gx_terminal_did",
    "created_date_time",
    "actual_activation_date_time",
    "is_latest",
    "effective_start_date",
    "effective_end_date",
    "product_offering_instance_id",
    "is_current_record__c",
    "gx_flag",
]

SITE_COLUMNS = ["site_folder_name", "site_folder_id", "site_id", "site_name", "site_type", "aircraft_tail_number"]
ACCOUNT_COLUMNS = ["customer_cle_id", "customer_cle_name", "customer_account_id"]
INSTANCE_COLUMNS = [
    K,
    "provisioning_account_id",
    "instance_name",
    "sdp_instance_id",
    "peoplesoft_instance_id",
    "activation_dttm",
    "disconnect_dttm",
]


# Up to this many instances are named in the scans of a report that is restricted to some.
FEW = 1000


def narrowed(src: Sources, instances: DataFrame) -> tuple[Sources, bool]:
    """The sources without rows of other instances, if ``instances`` are few enough to name, and whether they are."""
    keys = [r[0] for r in instances.select(K).where(F.col(K).isNotNull()).distinct().limit(FEW + 1).collect()]
    return (src.only(K, keys), True) if len(keys) <= FEW else (src, False)


# --------------------------------------------------------------------------- heads
def instance_heads(src: Sources, instances: DataFrame | None = None, how: str = "left", tuning: Tuning | None = None) -> DataFrame:
    """Instances with site, account and site-master account number.

    ``how="left"`` keeps instances lacking any lookup (NULL-filled); ``"inner"``
    keeps only full matches. Keeps ``provisioning_account_id``.
    """
    spark = src.spark
    tuning = tuning or Tuning.of(spark)
    inst = instances if instances is not None else src.cols("subscriber_instance", *INSTANCE_COLUMNS)
    site = src.cols("subscriber_site", K, *SITE_COLUMNS)
    account = src.cols("subscriber_account", "provisioning_account_id", *ACCOUNT_COLUMNS)
    master = src.cols("site_master", "cmd_site_id", "account_number")
    inst_hot = hot_keys(src.cols("subscriber_instance", K), [K], tuning)
    acct_hot = hot_keys(src.cols("subscriber_instance", "provisioning_account_id"), ["provisioning_account_id"], tuning)
    site_hot = hot_keys(src.cols("subscriber_site", "site_id"), ["site_id"], tuning)
    h = enrich(inst, site, K, SITE_COLUMNS, how=how, hot=inst_hot, tuning=tuning)
    h = enrich(h, account, "provisioning_account_id", ACCOUNT_COLUMNS, how=how, hot=acct_hot, tuning=tuning)
    h = enrich(h, master, {"site_id": "cmd_site_id"}, {"sap_site_id": "account_number"}, how=how, hot=site_hot, tuning=tuning)
    return h


# --------------------------------------------------------------------------- tails
PRODUCT_COLUMNS = {
    "component_id": "component_id",
    "component_name": "component_name",
    "subscription_plan_name": "subscription_plan_name",
    "subscription_end_date": "subscription_end_date",
    "recommitment_start_date": "recommitment_start_date",
    "recommitment_end_date": "recommitment_end_date",
    "product_related_from_dttm": "related_from_dttm",
    "product_related_to_dttm": "related_to_dttm",
    "product_is_current": "is_current_record",
}
ANCHOR = ("product_related_from_dttm", "product_related_to_dttm")


def products(src: Sources) -> DataFrame:
    p = src.cols("product_version", K, *set(PRODUCT_COLUMNS.values()))
    return p.select(K, *[F.col(s).alias(o) for o, s in PRODUCT_COLUMNS.items()])


def _only(df: DataFrame, ids: DataFrame | None) -> DataFrame:
    if ids is None:
        return df
    return df.join(ids, df[K] == ids["_only_k"], "left_semi")


def tail_growth_hot_keys(src: Sources, tuning: Tuning, ids: DataFrame | None = None) -> list[DataFrame]:
    """Hot instances of each stage of the version joins, from per-instance row counts.

    After joining identity, device and terminal versions in turn, an instance holds
    at most ``p·max(i,1)``, ``p·max(i,1)·max(d,1)`` and ``p·max(i,1)·max(d,1)·max(t,1)``
    rows (``p, i, d, t`` its rows in each version table). The bounds come from
    one map-side-combined count over the instance keys of the four tables, so an
    instance whose rows multiply past ``rows_per_task`` is split at the stage
    where it grows, not only where it starts large. The count and the joins after it get as many partitions as the four tables need.
    """
    fit_shuffles(src.spark, src.rows(*VERSION_TABLES), tuning)
    names = ("_p", "_i", "_d", "_t")
    tagged = [src.cols(t, K).select(K, F.lit(i).alias("_tbl")) for i, t in enumerate(VERSION_TABLES)]
    # one shuffle: the four per-instance counts in one map-side-combined aggregate
    c = reduce(DataFrame.unionByName, tagged).groupBy(K).agg(
        *[F.sum(F.when(F.col("_tbl") == i, 1).otherwise(0)).alias(n) for i, n in enumerate(names)]
    )
    # one row per instance is left to compare with the wanted ones
    c = _only(c.where(F.col("_p") > 0), ids).select(K, *[F.greatest(F.col(n), F.lit(1)).cast("double").alias(n) for n in names])
    c = c.select(K, (F.col("_p") * F.col("_i")).alias("_s1"), (F.col("_p") * F.col("_i") * F.col("_d")).alias("_s2"),
                 (F.col("_p") * F.col("_i") * F.col("_d") * F.col("_t")).alias("_s3"))
    # the max_hot_keys instances with the largest final bound: one bounded collect for all stages
    limit = tuning.rows_per_task
    top = c.where(F.col("_s3") > F.lit(limit)).orderBy(F.col("_s3").desc()).limit(tuning.max_hot_keys).collect()
    schema = T.StructType([c.schema[K], T.StructField("_hot_rows", T.LongType()), T.StructField("_salts", T.IntegerType())])
    empty = c.limit(0).select(K, F.lit(0).cast("long").alias("_hot_rows"), F.lit(0).alias("_salts"))
    out = []
    for stage in ("_s1", "_s2", "_s3"):
        # bounds are products of counts; keep them within a bigint
        rows = [(r[K], int(min(r[stage], 2.0 ** 62)), min(tuning.max_salts, math.ceil(r[stage] / limit)))
                for r in top if r[stage] > limit]
        out.append(src.spark.createDataFrame(rows, schema) if rows else empty)
    return out


def version_tails(
    src: Sources, how: str, inclusive: bool, by_component: bool, tuning: Tuning | None = None, ids: DataFrame | None = None,
    growth: list[DataFrame] | None = None,
) -> DataFrame:
    """Product versions with the identity, device and terminal versions overlapping each.

    Every combination is a row. ``how="left"`` keeps a product version without
    matches (NULL-filled); ``"inner"`` drops it. ``by_component`` also matches
    identity and device on the product's ``component_id``. ``ids`` (column
    ``_only_k``) restricts the joins to those instances.
    ``growth`` is ``tail_growth_hot_keys`` output, computed when omitted.
    """
    tuning = tuning or Tuning.of(src.spark)
    # hot instances are split whatever the component (the hot tables cover the leading key)
    hot1, hot2, hot3 = growth or tail_growth_hot_keys(src, tuning, ids)
    p = _only(products(src), ids)
    if how == "inner":
        # the joins drop what belongs to other instances; looking each table up again would only take memory
        ids = None
    keys = [K, "component_id"] if by_component else [K]
    identity = _only(src.cols("identity_version", K, "component_id", "network_identity", "msisdn_usage",
                              "related_from_dttm", "related_to_dttm", "is_current_record"), ids)
    device = _only(src.cols("device_version", K, "component_id", "nsd_type", "related_from_dttm", "related_to_dttm",
                            "is_current_record"), ids)
    terminal = _only(src.cols("terminal_version", K, "terminal_provisioning_key", "gx_terminal_did", "terminal_network",
                              "related_from_dttm", "related_to_dttm", "is_current_record"), ids)
    t = interval_join(p, identity, keys, ANCHOR,
                      {"network_identity": "network_identity", "msisdn_usage": "msisdn_usage", "identity_is_current": "is_current_record"},
                      how=how, inclusive=inclusive, hot=hot1, tuning=tuning)
    t = interval_join(t, device, keys, ANCHOR, {"nsd_type": "nsd_type", "device_is_current": "is_current_record"},
                      how=how, inclusive=inclusive, hot=hot2, tuning=tuning)
    t = interval_join(t, terminal, [K], ANCHOR,
                      {"terminal_provisioning_key": "terminal_provisioning_key", "gx_terminal_did": "gx_terminal_did",
                       "terminal_network": "terminal_network", "actual_activation_date_time": "related_from_dttm",
                       "is_latest": "is_current_record", "terminal_to": "related_to_dttm"},
                      how=how, inclusive=inclusive, hot=hot3, tuning=tuning)
    return t.withColumn("gx_flag", gx_flag(F.col("component_name"), F.col("msisdn_usage"), F.col("terminal_network")))


# --------------------------------------------------------------------------- reports
def _combine(heads: DataFrame, tails: DataFrame, tuning: Tuning) -> DataFrame:
    """Heads × tails per instance with ``change_order`` from the two ranks."""
    head_rows = heads.select(K, *HEAD_COLUMNS)
    head_hot = hot_keys(head_rows, [K], tuning)
    heads_ranked = change_sequence(head_rows, [K], HEAD_COLUMNS, name="_head_rank", tuning=tuning, hot=head_hot)
    head_counts = heads.groupBy(F.col(K).alias("_kh")).agg(F.count(F.lit(1)).alias("_heads"))
    heads_ranked = salted_join(heads_ranked, head_counts, [(K, "_kh")], "left", hot=head_hot, tuning=tuning).drop("_kh")

    tail_rows = tails.select(K, *TAIL_COLUMNS)
    tail_hot = hot_keys(tail_rows, [K], tuning)
    order = ["actual_activation_date_time"] + [c for c in TAIL_COLUMNS if c != "actual_activation_date_time"]
    tails_ranked = change_sequence(tail_rows, [K], order, name="_tail_rank", tuning=tuning, hot=tail_hot)

    # instances with tails: tails (salted on hot instances) join their heads
    t = tails_ranked.withColumnRenamed(K, "_kt")
    matched = salted_join(t, heads_ranked, [("_kt", K)], "inner", hot=tail_hot.withColumnRenamed(K, "_kt"), tuning=tuning)
    # instances without tails: one NULL-filled row per head
    tail_keys = tails.select(F.col(K).alias("_kt")).distinct()
    unmatched = salted_join(heads_ranked, tail_keys, [(K, "_kt")], "left_anti", hot=head_hot, tuning=tuning)
    tail_types = {f.name: f.dataType for f in tails.schema.fields}
    unmatched = unmatched.withColumns({c: F.lit(None).cast(tail_types[c]) for c in TAIL_COLUMNS})
    # the flag is never NULL: no version carries the label
    unmatched = unmatched.withColumns({"gx_flag": F.lit(False), "_tail_rank": F.lit(1).cast("long")})
    cols = [K] + HEAD_COLUMNS + TAIL_COLUMNS + ["_tail_rank", "_head_rank", "_heads"]
    both = matched.select(*cols).unionByName(unmatched.select(*cols))
    return both.withColumn(
        "change_order", ((F.col("_tail_rank") - 1) * F.col("_heads") + F.col("_head_rank")).cast("long")
    ).select(*REPORT_COLUMNS)


def subscriptions_report(
    src: Sources, sdp_instance_id: str | None = None, instances: DataFrame | None = None, tuning: Tuning | None = None
) -> DataFrame:
    """The subscription history report (29 columns).

    ``sdp_instance_id`` restricts it to instances whose primary id equals the value
    exactly (no fallback), before numbering. ``instances`` restricts it to the
    given instance rows (``INSTANCE_COLUMNS``) the same way.
    """
    tuning = tuning or Tuning.of(src.spark)
    inst = instances if instances is not None else src.cols("subscriber_instance", *INSTANCE_COLUMNS)
    if sdp_instance_id is not None:
        inst = inst.where(F.col("sdp_instance_id") == F.lit(sdp_instance_id))
        src, few = narrowed(src, inst)
    restricted = instances is not None or sdp_instance_id is not None and not few
    ids = inst.select(F.col(K).alias("_only_k")).distinct() if restricted else None
    # both are read several times: to look for hot instances, to rank, to count and to join
    heads = materialize(instance_heads(src, inst, how="left", tuning=tuning).select(K, *HEAD_COLUMNS))
    tails = version_tails(src, how="left", inclusive=True, by_component=True, tuning=tuning, ids=ids)
    tails = materialize(tails)
    return _combine(heads, tails, tuning)


def legacy_rows(src: Sources, instances: DataFrame, tuning: Tuning | None = None, narrow: bool = False) -> DataFrame:
    """Legacy GX rows for the given instance rows (inner joins, strict overlap, instance-only keys).

    With ``narrow``, the scans look for these instances alone if they are few.
    """
    tuning = tuning or Tuning.of(src.spark)
    src, few = narrowed(src, instances) if narrow else (src, False)
    inst = instances.withColumn("product_offering_instance_id", resolve_id())
    heads = instance_heads(src, inst, how="inner", tuning=tuning)
    ids = None if few else heads.select(F.col(K).alias("_only_k")).distinct()
    growth = tail_growth_hot_keys(src, tuning, ids)
    tails = version_tails(src, how="inner", inclusive=False, by_component=False, tuning=tuning, ids=ids, growth=growth)
    tails = tails.where("gx_flag").withColumn(
        "is_current_record__c",
        all_true(F.col("product_is_current"), F.col("identity_is_current"), F.col("device_is_current"), F.col("is_latest")),
    )
    tail_hot = growth[2]
    t = tails.withColumnRenamed(K, "_kt")
    rows = salted_join(t, heads, [("_kt", K)], "inner", hot=tail_hot.withColumnRenamed(K, "_kt"), tuning=tuning)
    return rows.select(
        F.col("instance_name").alias("product_offering_name"),
        F.col("customer_cle_id").alias("cle_id"),
        F.col("customer_cle_name").alias("cle_name"),
        F.col("customer_account_id").alias("billing_account_id"),
        "site_folder_name",
        F.col("site_folder_id").alias("site_folder"),
        "site_id",
        "site_name",
        "sap_site_id",
        "site_type",
        F.col("network_identity").alias("imsi"),
        F.col("aircraft_tail_number").alias("tail_number"),
        "subscription_plan_name",
        "nsd_type",
        "terminal_provisioning_key",
        F.col("activation_dttm").alias("activation_start_date"),
        F.col("subscription_end_date").alias("subscription_period_end_date"),
        "recommitment_start_date",
        "recommitment_end_date",
        "gx_terminal_did",
        F.col("product_related_from_dttm").alias("created_date_time"),
        "actual_activation_date_time",
        "is_latest",
        F.col("activation_dttm").alias("effective_start_date"),
        F.col("disconnect_dttm").alias("effective_end_date"),
        "product_offering_instance_id",
        "is_current_record__c",
        "gx_flag",
    )


def legacy_report(src: Sources, instance_id: str, tuning: Tuning | None = None) -> DataFrame:
    """GX history of the instances whose resolved id equals ``instance_id`` (28 columns)."""
    inst = src.cols("subscriber_instance", *INSTANCE_COLUMNS).where(resolved_id_equals(instance_id))
    return legacy_rows(src, inst, tuning, narrow=True)


def legacy_report_all_ids(src: Sources, tuning: Tuning | None = None) -> DataFrame:
    """The legacy GX history of every instance, without the identifier filter."""
    return legacy_rows(src, src.cols("subscriber_instance", *INSTANCE_COLUMNS), tuning)


def legacy_report_for_ids(src: Sources, ids: list[str], tuning: Tuning | None = None) -> DataFrame:
    """The legacy GX history for a list of identifiers in one run (a listed id never repeats rows)."""
    wanted = sorted({i for i in ids if i is not None})
    inst = src.cols("subscriber_instance", *INSTANCE_COLUMNS).where(resolve_id().isin(wanted))
    return legacy_rows(src, inst, tuning, narrow=True)
