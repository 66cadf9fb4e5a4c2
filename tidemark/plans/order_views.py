"""Views of the order history: volumes, latest orders, and the link to subscriber instances."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import enrich
from tidemark.operators.sequence import change_sequence
from tidemark.operators.skew import Tuning, hot_keys
from tidemark.sources.tables import Sources

KEY = "product_instance_id"


def order_counts_by_month(src: Sources) -> DataFrame:
    """Orders per calendar month of ``order_date`` and stored ``order_type`` (NULLs are groups)."""
    o = src.cols("service_orders", KEY, "sigma_order_number", "order_type", "order_date")
    o = o.withColumn("month", F.to_date(F.date_trunc("month", F.col("order_date"))))
    # pre-aggregate to distinct (month, type, order, instance) so hot months shrink map-side
    return o.groupBy("month", "order_type").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.countDistinct("sigma_order_number").alias("distinct_orders"),
        F.countDistinct(KEY).alias("product_instances"),
    )


def latest_order_per_instance(src: Sources, tuning: Tuning | None = None) -> DataFrame:
    """Per product instance, its orders with the greatest date (NULL dates count as earliest)."""
    tuning = tuning or Tuning.of(src.spark)
    o = src.cols("service_orders", KEY, "sigma_order_number", "order_type", "order_date").where(F.col(KEY).isNotNull())
    latest = o.groupBy(F.col(KEY).alias("_k")).agg(F.max("order_date").alias("_latest"), F.count(F.lit(1)).alias("order_count"))
    hot = hot_keys(src.cols("service_orders", KEY), [KEY], tuning)

    def is_latest(left, right):
        return left("order_date").eqNullSafe(right("_latest"))

    top = enrich(o, latest, {KEY: "_k"}, ["order_count"], how="inner", condition=is_latest, hot=hot, tuning=tuning)
    top = enrich(top, src.cols("offering_instance", KEY, "product_offering_id"), KEY, ["product_offering_id"], hot=hot, tuning=tuning)
    top = enrich(top, src.cols("package_customer", KEY, "customer_division"), KEY, ["customer_division"], hot=hot, tuning=tuning)
    return top.select(KEY, "sigma_order_number", "order_type", "order_date", "product_offering_id", "customer_division", "order_count")


def orders_with_subscriber_instance(src: Sources, tuning: Tuning | None = None) -> DataFrame:
    """Each order with the subscriber instances whose primary id equals its product instance id."""
    tuning = tuning or Tuning.of(src.spark)
    o = src.cols("service_orders", KEY, "sigma_order_number", "order_type", "order_date")
    inst = src.cols("subscriber_instance", "sdp_instance_id", "unified_instance_id", "activation_dttm", "disconnect_dttm")
    hot = hot_keys(src.cols("service_orders", KEY), [KEY], tuning)
    j = enrich(o, inst, {KEY: "sdp_instance_id"}, ["unified_instance_id", "activation_dttm", "disconnect_dttm"], hot=hot, tuning=tuning)
    before = F.when(
        F.col("order_date").isNotNull() & F.col("activation_dttm").isNotNull(), F.col("order_date") < F.col("activation_dttm")
    )
    return j.withColumn("before_activation", before)


def order_subscription_reconciliation(src: Sources) -> DataFrame:
    """Ids of the order history and of subscriber instances, matched exactly, with the side they occur on."""
    o = src.cols("service_orders", KEY).where(F.col(KEY).isNotNull()).groupBy(F.col(KEY).alias("id")).agg(
        F.count(F.lit(1)).alias("order_rows")
    )
    i = (
        src.cols("subscriber_instance", "sdp_instance_id", "unified_instance_id")
        .where(F.col("sdp_instance_id").isNotNull())
        .groupBy(F.col("sdp_instance_id").alias("_iid"))
        .agg(F.countDistinct("unified_instance_id").alias("instance_count"))
    )
    j = o.join(i, o["id"] == i["_iid"], "full")
    return j.select(
        F.coalesce("id", "_iid").alias("id"),
        F.coalesce("order_rows", F.lit(0)).cast("long").alias("order_rows"),
        F.coalesce("instance_count", F.lit(0)).cast("long").alias("instance_count"),
        F.when(F.col("id").isNotNull() & F.col("_iid").isNotNull(), "both")
        .when(F.col("id").isNotNull(), "orders_only")
        .otherwise("subscriptions_only")
        .alias("status"),
    )


def order_subscription_timeline(src: Sources, tuning: Tuning | None = None) -> DataFrame:
    """One time-ordered history per product instance: its orders interleaved with the product,
    identity and terminal versions of the subscriber instances carrying its id.

    ``event_order`` numbers each product instance's events by time (NULLs first),
    then kind and detail.
    """
    tuning = tuning or Tuning.of(src.spark)
    K = "unified_instance_id"
    orders = src.cols("service_orders", KEY, "sigma_order_number", "order_type", "order_date").where(F.col(KEY).isNotNull())
    ev_orders = orders.select(
        KEY, F.col("order_date").alias("event_time"), F.lit("order").alias("event_kind"),
        F.lit(None).cast("long").alias(K), F.col("order_type").alias("detail"),
        F.col("sigma_order_number").cast("string").alias("reference"),
    )
    link = src.cols("subscriber_instance", "sdp_instance_id", K).where(F.col("sdp_instance_id").isNotNull()).distinct()
    versions = []
    specs = {
        "product": ("product_version", "subscription_plan_name", "component_id"),
        "identity": ("identity_version", "network_identity", "component_id"),
        "terminal": ("terminal_version", "terminal_provisioning_key", None),
    }
    for kind, (table, detail, ref) in specs.items():
        cols = [K, "related_from_dttm", detail] + ([ref] if ref else [])
        v = src.cols(table, *cols)
        versions.append(v.select(
            K, F.col("related_from_dttm").alias("event_time"), F.lit(kind).alias("event_kind"),
            F.col(detail).alias("detail"), (F.col(ref).cast("string") if ref else F.lit(None).cast("string")).alias("reference"),
        ))
    ev_versions = reduce(DataFrame.unionByName, versions)
    hot = hot_keys(src.cols("product_version", K), [K], tuning)
    linked = enrich(ev_versions, link, K, {KEY: "sdp_instance_id"}, how="inner", hot=hot, tuning=tuning)
    events = ev_orders.unionByName(linked.select(KEY, "event_time", "event_kind", K, "detail", "reference"))
    order_hot = hot_keys(src.cols("service_orders", KEY), [KEY], tuning)
    return change_sequence(events, [KEY], ["event_time", "event_kind", K, "detail", "reference"], name="event_order",
                           tuning=tuning, hot=order_hot)
