"""The order history report and its variants.

Every service order is combined with every offering, customer and remote-site row
of its product instance. A missing side contributes one NULL-filled row, and a NULL
``product_instance_id`` matches nothing, yet the order is kept. ``change_order``
then numbers each product instance's rows from 1 by ascending ``order_date``,
NULL dates first.

How it runs at scale. All three lookups hang off the same key, so an order with
``o``, ``c`` and ``s`` lookup matches yields ``max(1,o)*max(1,c)*max(1,s)`` rows,
and that factor ``f`` is the same for every order of the product instance. The
numbering therefore factors: rank the orders of each instance (on the narrow
order table, before any fan-out), rank the lookup combinations of each instance
(on the small lookup side), and after one join a row's number is
``(order_rank - 1) * f + combo_rank``. That is the row number under the order
``(order_date, order columns, lookup columns)``. No window runs over the
fanned-out rows. One aggregate counts each instance's rows in every table, which gives the factor ``f`` and tells
where joins multiply rows. It is stored, since several steps need it. Instances with many rows, in whichever table, are split
there (see ``operators.skew``).
Among equal order dates the remaining order columns decide, then the lookup
columns, with NULLs first, so reruns give the same rows.
"""

from __future__ import annotations

from functools import reduce
from operator import add, mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.materialize import materialize
from tidemark.operators.sequence import change_sequence
from tidemark.operators.skew import Tuning, hot_from_counts, hot_keys, hot_pairs, salted_join
from tidemark.sources.tables import Sources

KEY = "product_instance_id"
SPECIFICATION = "product_specification_id"
TERM = "minimum_subscription_period"
ORDER_COLUMNS = ["product_instance_id", "sigma_order_number", "order_type", "order_subtype", "order_date"]
ORDER_SORT = ["order_date", "sigma_order_number", "order_type", "order_subtype"]
LOOKUP_COLUMNS = ["product_offering_id", "secondary_flag", "customer_division", "customer_folder", "remote_site_id"]
REPORT_COLUMNS = [
    "product_instance_id",
    "sigma_order_number",
    "order_type",
    "modify_order_type",
    "order_date",
    "product_offering_id",
    "secondary_flag",
    "customer_division",
    "customer_folder",
    "remote_site_id",
    "change_order",
]


def lookup_counts(orders: DataFrame, lookups: list[DataFrame]) -> DataFrame:
    """Rows per product instance: ``_orders``, and ``_n0``, ``_n1``, ... of the lookups, in one aggregate."""
    tagged = [df.select(KEY, F.lit(i).alias("_table")) for i, df in enumerate([orders, *(df.where(F.col(KEY).isNotNull()) for df in lookups)])]
    names = ["_orders", *(f"_n{i}" for i in range(len(lookups)))]
    return reduce(DataFrame.union, tagged).groupBy(KEY).agg(*[F.count_if(F.col("_table") == i).alias(n) for i, n in enumerate(names)])


def heavy_instances(counts: DataFrame, lookups: int, tuning: Tuning) -> DataFrame:
    """The rows of ``lookup_counts`` whose instance may fill more than one task in some step, at most ``max_hot_keys`` of them.

    No step gives an instance more rows than the report does, so those with few report rows are never split.
    """
    rows = reduce(mul, [F.greatest(F.col(n), F.lit(1)).cast("double") for n in ["_orders", *(f"_n{i}" for i in range(lookups))]])
    return hot_from_counts(counts.withColumn("_all", F.least(rows, F.lit(2.0**62))), counts.columns, "_all", tuning).select(*counts.columns)


def lookup_combinations(counts: DataFrame, heavy: DataFrame, lookups: list[DataFrame], tuning: Tuning) -> DataFrame:
    """Per product instance, every combination of its rows in the lookups.

    A lookup without rows contributes one NULL row, as a chain of left joins would
    (instances with no lookup row at all get no combination: their orders stay
    NULL-filled). Adds ``_combo_rank`` and ``_f`` (combinations of the instance). ``heavy`` has the counts of the
    instances that may need splitting.
    """
    combos, so_far = counts.where(" + ".join(f"_n{i}" for i in range(len(lookups))) + " > 0").select(KEY), F.lit(1.0)
    for i, lookup in enumerate(lookups):
        hot = hot_pairs(heavy.withColumn("_so_far", so_far), [KEY], "_so_far", f"_n{i}", tuning)
        combos = salted_join(combos, lookup.withColumnRenamed(KEY, "_k"), [(KEY, "_k")], "left", hot=hot, tuning=tuning).drop("_k")
        so_far = so_far * F.greatest(F.col(f"_n{i}"), F.lit(1))
    sizes = counts.select(F.col(KEY).alias("_k"), so_far.cast("long").alias("_f"))
    hot = hot_pairs(heavy.withColumn("_all", so_far), [KEY], "_all", "_orders", tuning).drop("_right_salts")
    ranked = change_sequence(combos, [KEY], combos.columns[1:], name="_combo_rank", tuning=tuning, hot=hot)
    return salted_join(ranked, sizes, [(KEY, "_k")], "left", hot=hot, tuning=tuning).drop("_k")


def number_orders(orders: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Rank the orders of each product instance by date, NULLs first (adds ``_order_rank``)."""
    return change_sequence(orders, [KEY], ORDER_SORT, name="_order_rank", hot=hot)


def orders_with_lookups(
    src: Sources, orders: DataFrame, tuning: Tuning | None = None, keys: DataFrame | None = None, more: list[DataFrame] | None = None
) -> DataFrame:
    """Numbered order rows joined to their lookup combinations (all helper columns kept).

    ``keys`` (column ``_only_k``) restricts the lookups to those product instances. ``more`` holds further lookups by
    ``product_instance_id``.
    """
    tuning = tuning or Tuning.of(orders.sparkSession)
    lookups = [
        src.cols("offering_instance", KEY, "product_offering_id", "secondary_flag"),
        src.cols("package_customer", KEY, "customer_division", "customer_folder"),
        src.cols("package_site", KEY, "remote_site_id"),
        *(more or []),
    ]
    if keys is not None:
        lookups = [df.join(keys, df[KEY] == keys["_only_k"], "left_semi") for df in lookups]
    counts = materialize(lookup_counts(orders, lookups))
    heavy = heavy_instances(counts, len(lookups), tuning)
    every = reduce(mul, [F.greatest(F.col(f"_n{i}"), F.lit(1)).cast("double") for i in range(len(lookups))])
    ranked = number_orders(orders, hot=hot_keys(heavy, [KEY], tuning, weight=F.col("_orders")))
    right = lookup_combinations(counts, heavy, lookups, tuning).withColumnRenamed(KEY, "_kl")
    known = F.when(reduce(add, [F.col(f"_n{i}") for i in range(len(lookups))]) > 0, every).otherwise(0)
    hot = hot_pairs(heavy.withColumn("_f", known), [KEY], "_orders", "_f", tuning)
    joined = salted_join(ranked, right, [(KEY, "_kl")], "left", hot=hot, tuning=tuning)
    return joined.withColumn(
        "change_order",
        ((F.col("_order_rank") - 1) * F.coalesce(F.col("_f"), F.lit(1)) + F.coalesce(F.col("_combo_rank"), F.lit(1))).cast("long"),
    )


def orders_report(src: Sources, instance_id: str | None = None, tuning: Tuning | None = None) -> DataFrame:
    """The order history report (11 columns).

    ``instance_id`` restricts it to one product instance before numbering (exact
    match; ``None`` means every instance).
    """
    orders = src.cols("service_orders", *ORDER_COLUMNS)
    keys = None
    if instance_id is not None:
        orders = orders.where(F.col(KEY) == F.lit(instance_id))
        keys = orders.sparkSession.createDataFrame([(instance_id,)], "_only_k string")
    out = orders_with_lookups(src, orders, tuning=tuning, keys=keys)
    return out.select(
        KEY,
        "sigma_order_number",
        "order_type",
        F.col("order_subtype").alias("modify_order_type"),
        "order_date",
        *LOOKUP_COLUMNS,
        "change_order",
    )


def _with_sims(src: Sources, sims: DataFrame, added: list[str], tuning: Tuning | None) -> DataFrame:
    out = orders_with_lookups(src, src.cols("service_orders", *ORDER_COLUMNS), tuning=tuning, more=[sims.select(KEY, *added)])
    return out.select(KEY, "sigma_order_number", "order_type", F.col("order_subtype").alias("modify_order_type"),
                      "order_date", *LOOKUP_COLUMNS, *added, "change_order")


def orders_with_sims(src: Sources, tuning: Tuning | None = None) -> DataFrame:
    """Order report variant with one row per SIM card of the product instance.

    The SIM's ``product_specification_id`` is reported (NULL when the instance has
    no SIM), in place of the site's. Numbering follows the report rule over the
    SIM rows.
    """
    return _with_sims(src, src.cols("package_sim", KEY, SPECIFICATION), [SPECIFICATION], tuning)


def orders_with_sim_terms(src: Sources, tuning: Tuning | None = None) -> DataFrame:
    """The variant with SIM cards, and each one's ``minimum_subscription_period`` by instance and specification.

    A specification with several terms repeats the SIM; one without any leaves the period NULL.
    """
    sims = src.cols("package_sim", KEY, SPECIFICATION)
    terms = src.cols("package_product", KEY, SPECIFICATION, TERM).select(F.col(KEY).alias("_k"), F.col(SPECIFICATION).alias("_s"), TERM)
    priced = salted_join(sims, terms, [(KEY, "_k"), (SPECIFICATION, "_s")], "left", tuning=tuning)
    return _with_sims(src, priced, [SPECIFICATION, TERM], tuning)
