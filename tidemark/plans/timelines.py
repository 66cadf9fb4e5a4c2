"""What was in force together, and what followed what: timelines over the version histories.

``set_timeline`` turns periods with an element each into successive periods with one unchanging set of elements. Periods
of one element that overlap or touch are merged first. After that every start and every end is a real change, so
the stretches between them are the result, and a period join fills in their elements. Nothing gathers an entity's whole history.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import interval_join
from tidemark.operators.materialize import materialize
from tidemark.operators.sequence import running_aggregate
from tidemark.operators.skew import Tuning, hot_keys, salted_join
from tidemark.sources.tables import HISTORY_TABLES, Sources

K = "unified_instance_id"
FROM, TO = "related_from_dttm", "related_to_dttm"
KEY = "product_instance_id"
# Where an open version ends.
FOREVER = dt.datetime(9999, 12, 31, 23, 59, 59)
VALUES = {"product": "subscription_plan_name", "identity": "network_identity", "device": "nsd_type", "terminal": "terminal_provisioning_key"}


def in_force(df: DataFrame) -> DataFrame:
    """Versions with their period as ``start`` and ``end`` (exclusive): open ends closed, reversed bounds swapped, and those never in force dropped."""
    end = F.coalesce(F.col(TO), F.lit(FOREVER).cast("timestamp_ntz"))
    return df.where(F.col(FROM).isNotNull() & (F.col(FROM) != end)).withColumns({"start": F.least(FROM, end), "end": F.greatest(FROM, end)}).drop(FROM, TO)


def merged_periods(periods: DataFrame, by: list[str], tuning: Tuning) -> DataFrame:
    """For each ``by`` group, its periods ``start`` to ``end`` with those that overlap or touch made one."""
    hot = hot_keys(periods, by, tuning)
    distinct = periods.select(*by, "start", "end").distinct()
    reach = running_aggregate(distinct, by, ["start", "end"], [("_reach", "end", "max", False)], tuning=tuning, hot=hot)
    opened = reach.withColumn("_opens", F.when(F.col("start") <= F.col("_reach"), 0).otherwise(1))
    numbered = running_aggregate(opened, by, ["start", "end"], [("_piece", "_opens", "sum", True)], tuning=tuning, hot=hot)
    return numbered.groupBy(*by, "_piece").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_piece")


def set_timeline(periods: DataFrame, by: list[str], element: str, tuning: Tuning | None = None) -> DataFrame:
    """``by``, ``period_start``, ``period_end`` (exclusive) and ``elements``, the sorted set in force then, wherever it isn't empty.

    ``periods`` holds ``by``, ``element``, ``start`` and ``end``.
    """
    tuning = tuning or Tuning.of(periods.sparkSession)
    # stored, as the changes and the elements between them are both read from it
    merged = materialize(merged_periods(periods, [*by, element], tuning))
    changes = merged.select(*by, F.col("start").alias("period_end")).union(merged.select(*by, "end")).distinct()
    stretches = running_aggregate(changes, by, ["period_end"], [("period_start", "period_end", "max", False)], tuning=tuning)
    filled = interval_join(stretches, merged, by, ("period_start", "period_end"), [element], how="inner", inclusive=False, period=("start", "end"), tuning=tuning)
    return filled.groupBy(*by, "period_start", "period_end").agg(F.array_sort(F.collect_set(element)).alias("elements"))


def configuration_timeline(src: Sources, tuning: Tuning | None = None) -> DataFrame:
    """Per instance, the successive periods with one set of plans, identities, devices and terminals, while it has a product in force."""
    named = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.alias("value"))
    rows = [in_force(src.cols(table, K, VALUES[name], FROM, TO)) for name, table in HISTORY_TABLES.items()]
    parts = [r.where(F.col(v).isNotNull()).select(K, named(name, F.col(v)).alias("element"), "start", "end") for (name, v), r in zip(((n, VALUES[n]) for n in HISTORY_TABLES), rows, strict=True)]
    # a product version without a plan name is in force all the same
    parts.append(rows[list(HISTORY_TABLES).index("product")].select(K, named("any product", F.lit("")).alias("element"), "start", "end"))
    line = set_timeline(reduce(DataFrame.unionByName, parts), [K], "element", tuning)
    values = lambda kind: F.transform(F.filter("elements", lambda e: e["kind"] == kind), lambda e: e["value"])
    found = line.where(F.exists("elements", lambda e: e["kind"] == "any product"))
    return found.select(K, "period_start", "period_end", values("product").alias("plans"), values("identity").alias("identities"),
                        values("device").alias("devices"), values("terminal").alias("terminals"))


def simultaneous_use(src: Sources, tuning: Tuning | None = None) -> DataFrame:
    """Periods in which one network identity or terminal is in force under several instances at once."""
    parts = []
    for name in ("identity", "terminal"):
        rows = in_force(src.cols(HISTORY_TABLES[name], K, VALUES[name], FROM, TO)).where(F.col(VALUES[name]).isNotNull())
        parts.append(rows.select(F.lit(name).alias("resource"), F.col(VALUES[name]).alias("value"), K, "start", "end"))
    line = set_timeline(reduce(DataFrame.unionByName, parts), ["resource", "value"], K, tuning)
    return line.where(F.size("elements") > 1).withColumnRenamed("elements", "instances")


def order_fulfilment(src: Sources, tuning: Tuning | None = None) -> DataFrame:
    """For every order, the first change of a matching subscription at or after it, and the whole days until then.

    Orders and changes of a product instance are put in one sequence, back from the latest, and each order
    takes the last change passed. An instance with very many of either is split along time.
    """
    tuning = tuning or Tuning.of(src.spark)
    orders = src.cols("service_orders", "sigma_order_number", KEY, "order_type", "order_date").dropDuplicates(["sigma_order_number"])
    ids = src.cols("subscriber_instance", K, "sdp_instance_id").where("sdp_instance_id is not null").distinct().withColumnRenamed(K, "_k")
    changes = [src.cols(t, K, FROM).where(F.col(FROM).isNotNull()).distinct().withColumn("_rank", F.lit(i)) for i, t in enumerate(HISTORY_TABLES.values())]
    changes = salted_join(reduce(DataFrame.unionByName, changes), ids, [(K, "_k")], "inner", tuning=tuning)
    back = lambda t: F.lit(FOREVER).cast("timestamp_ntz") - F.col(t)
    # the earliest change has the longest way back, and of equal ones the first history counts
    passed = changes.select(F.col("sdp_instance_id").alias(KEY), back(FROM).alias("_back"), F.lit(0).alias("_side"), F.struct(back(FROM).alias("back"), (-F.col("_rank")).alias("rank")).alias("_change")).distinct()
    dated = F.col(KEY).isNotNull() & F.col("order_date").isNotNull()
    own = orders.where(dated).select(KEY, back("order_date").alias("_back"), F.lit(1).alias("_side"), F.struct("sigma_order_number", "order_type", "order_date").alias("_order"))
    line = running_aggregate(own.unionByName(passed, allowMissingColumns=True), [KEY], ["_back", "_side"], [("_next", "_change", "max", True)], tuning=tuning)
    names = F.array(*[F.lit(n) for n in HISTORY_TABLES])
    at = F.lit(FOREVER).cast("timestamp_ntz") - F.col("_next.back")
    found = line.where("_side = 1").select("_order.sigma_order_number", KEY, "_order.order_type", "_order.order_date", at.alias("changed_at"), F.get(names, -F.col("_next.rank")).alias("changed_history"))
    found = found.withColumn("wait_days", F.expr("extract(DAY FROM changed_at - order_date)").cast("bigint"))
    return found.unionByName(orders.where(~dated), allowMissingColumns=True)


def identity_churn_by_account(src: Sources, tuning: Tuning | None = None) -> DataFrame:
    """Per account and month, network identities first seen and last seen under the account's instances."""
    owners = src.cols("subscriber_instance", K, "provisioning_account_id").distinct().withColumnRenamed(K, "_k")
    rows = src.cols("identity_version", K, "network_identity", FROM, TO).where(F.col("network_identity").isNotNull() & F.col(FROM).isNotNull())
    held = salted_join(rows, owners, [(K, "_k")], "inner", tuning=tuning)
    last = F.greatest(FROM, TO)
    is_open = F.col(TO).isNull() | (last >= F.lit(dt.datetime(9999, 12, 31)).cast("timestamp_ntz"))
    seen = held.groupBy("provisioning_account_id", "network_identity").agg(F.min(F.least(FROM, TO)).alias("first"), F.max(last).alias("last"), F.max(is_open).alias("open"))
    month = lambda t: F.trunc(F.col(t).cast("date"), "month")
    lost = F.when(~F.col("open"), month("last"))
    months = seen.select("provisioning_account_id", F.explode(F.array(F.struct(month("first").alias("month"), F.lit(1).alias("new"), F.lit(0).alias("lost")), F.struct(lost.alias("month"), F.lit(0).alias("new"), F.lit(1).alias("lost")))).alias("m"))
    counted = months.select("provisioning_account_id", "m.*").where("month is not null").groupBy("provisioning_account_id", "month")
    return counted.agg(F.sum("new").alias("new_identities"), F.sum("lost").alias("lost_identities"))


def minimum_term_status(src: Sources, tuning: Tuning | None = None) -> DataFrame:
    """For every instance with a minimum subscription period, when it ends and how many days were owed at disconnection."""
    spec, months = "product_specification_id", "minimum_subscription_period"
    sims = src.cols("package_sim", KEY, spec).distinct()
    terms = src.cols("package_product", KEY, spec, months).where(F.col(months).isNotNull()).select(F.col(KEY).alias("_k"), F.col(spec).alias("_s"), months)
    longest = salted_join(sims, terms, [(KEY, "_k"), (spec, "_s")], "inner", tuning=tuning).groupBy(KEY).agg(F.max(months).alias("term_months"))
    instances = src.cols("subscriber_instance", K, "sdp_instance_id", "activation_dttm", "disconnect_dttm").distinct()
    found = salted_join(instances, longest, [("sdp_instance_id", KEY)], "inner", tuning=tuning)
    # no date lies 120,000 months before the last one there is
    until = F.when(F.abs("term_months") < 120_000, F.expr("activation_dttm + make_ym_interval(0, cast(term_months AS int))"))
    found = found.withColumn("committed_until", F.when(F.year(until) <= 9999, until))
    owed = found.withColumn("_left", F.col("committed_until") - F.col("disconnect_dttm"))
    days = F.expr("extract(DAY FROM _left)")
    up = days + F.when(F.col("_left") > F.make_dt_interval(days), 1).otherwise(0)
    return owed.select(K, "sdp_instance_id", "activation_dttm", "disconnect_dttm", F.col("term_months").cast("bigint").alias("term_months"), "committed_until", _never_negative(up).alias("owed_days"))


def _never_negative(days: Column) -> Column:
    return F.when(days < 0, 0).otherwise(days).cast("bigint")


def customer_crosswalk(src: Sources, tuning: Tuning | None = None) -> DataFrame:
    """Each customer folder of the orders with the subscription customer that shares most product instances with it."""
    folders = src.cols("package_customer", KEY, "customer_folder").where("customer_folder is not null").distinct()
    instances = src.cols("subscriber_instance", "sdp_instance_id", "provisioning_account_id").where("sdp_instance_id is not null").distinct()
    accounts = src.cols("subscriber_account", "provisioning_account_id", "customer_cle_id").where("customer_cle_id is not null").distinct().withColumnRenamed("provisioning_account_id", "_a")
    owned = salted_join(instances, accounts, [("provisioning_account_id", "_a")], "inner", tuning=tuning).select("sdp_instance_id", "customer_cle_id").distinct()
    shared = salted_join(folders, owned, [(KEY, "sdp_instance_id")], "inner", tuning=tuning).groupBy("customer_folder", "customer_cle_id").agg(F.count("*").alias("n"))
    best = shared.groupBy(F.col("customer_folder").alias("_f")).agg(F.min(F.struct((-F.col("n")).alias("n"), "customer_cle_id")).alias("best"), F.count("*").alias("candidates"))
    sizes = folders.groupBy("customer_folder").agg(F.count(KEY).alias("folder_instances"))
    none = F.lit(0).cast("bigint")
    return sizes.join(best, F.col("customer_folder") == F.col("_f"), "left").select(
        "customer_folder", "best.customer_cle_id", F.coalesce(-F.col("best.n"), none).alias("shared_instances"), "folder_instances", F.coalesce("candidates", none).alias("candidates"))
