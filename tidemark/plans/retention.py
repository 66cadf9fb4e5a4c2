"""How likely active instances are to be disconnected, learned from what became of earlier ones.

The past is looked at as the present is: at some moments before, each ``days`` apart, take the instances that were active, note what
was known of them then, and see which were disconnected within ``days``. Instances alike in the years since activation
and in having a product and a terminal in force form a class. An instance's risk is the share of its class that was
disconnected, drawn towards the overall share where the class is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.materialize import materialize
from tidemark.sources.tables import Sources

K = "unified_instance_id"
CLASS = ["years", "has_product", "has_terminal"]
# Earlier moments to learn from, and the weight of the overall share in a class, in instances.
MOMENTS = 3
WEIGHT = 100


def states(src: Sources, moments: list[dt.datetime], days: int) -> DataFrame:
    """The instances active at each of the moments (numbered ``moment``), their class then, and whether they are ``disconnected`` within ``days``."""
    at = [F.lit(m).cast("timestamp_ntz") for m in moments]

    def in_force(table: str, name: str) -> DataFrame:
        """Per instance, for each moment whether it has a version in force. An open end never passes."""
        started = [(F.col("related_from_dttm") < m) & F.coalesce(F.col("related_to_dttm") >= m, F.lit(True)) for m in at]
        versions = src.cols(table, K, "related_from_dttm", "related_to_dttm")
        return versions.groupBy(K).agg(*[F.max(F.coalesce(s, F.lit(False))).alias(f"{name}{k}") for k, s in enumerate(started)])

    instances = src.cols("subscriber_instance", K, "activation_dttm", "disconnect_dttm").groupBy(K).agg(F.min("activation_dttm").alias("begin"), F.min("disconnect_dttm").alias("end"))
    known = instances.join(in_force("product_version", "p"), K, "left").join(in_force("terminal_version", "t"), K, "left")
    each = F.array(*[
        F.struct(F.lit(k).alias("moment"), m.alias("at"), F.coalesce(f"p{k}", F.lit(False)).alias("has_product"), F.coalesce(f"t{k}", F.lit(False)).alias("has_terminal"))
        for k, m in enumerate(at)
    ])
    rows = known.select(K, "begin", "end", F.inline(each)).where((F.col("begin") < F.col("at")) & F.coalesce(F.col("end") >= F.col("at"), F.lit(True)))
    disconnected = F.coalesce(F.col("end") < F.col("at") + F.make_dt_interval(F.lit(days)), F.lit(False))
    return rows.select(K, "moment", F.floor(F.datediff("at", "begin") / 365).cast("int").alias("years"), "has_product", "has_terminal", disconnected.alias("disconnected"))


def disconnect_risk(src: Sources, as_of: dt.datetime, days: int) -> DataFrame:
    """Each instance active at ``as_of`` with its ``risk`` of disconnection within ``days``, and whether the sources show one.

    Nothing from ``as_of`` on changes a risk. Repeated rows count once. Without any earlier instance every risk is 0.
    """
    rows = materialize(states(src, [as_of - dt.timedelta(days=days * k) for k in range(MOMENTS + 1)], days))
    past, now = rows.where("moment > 0"), rows.where("moment = 0")
    # Instances older than any class of some size are judged like the oldest of these.
    oldest = past.groupBy("years").count().where(F.col("count") >= WEIGHT).agg(F.max("years")).first()[0]
    capped = lambda df: df if oldest is None else df.withColumn("years", F.least("years", F.lit(oldest)))
    share = past.agg(F.avg(F.col("disconnected").cast("int"))).first()[0] or 0.0
    seen = capped(past).groupBy(*CLASS).agg(F.count("*").alias("n"), F.count_if("disconnected").alias("gone"))
    risk = (F.coalesce("gone", F.lit(0)) + WEIGHT * share) / (F.coalesce("n", F.lit(0)) + WEIGHT)
    return capped(now).join(seen, CLASS, "left").select(K, risk.cast("double").alias("risk"), "disconnected")
