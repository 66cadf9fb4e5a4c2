"""Version histories made sound: one version per chain at any moment, and one current record.

A chain is the versions of one instance and component (terminals: of one instance) in one history. Each version is cut
where the next one begins. Long chains are split along time, as in all running aggregates here.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.materialize import materialize
from tidemark.operators.sequence import change_sequence, running_aggregate
from tidemark.operators.skew import Tuning
from tidemark.plans.timelines import FOREVER, FROM, TO, K
from tidemark.sources.sinks import replace_table
from tidemark.sources.tables import HISTORY_TABLES, SCHEMAS, Sources


def repaired_history(rows: DataFrame, chain: list[str], tuning: Tuning) -> DataFrame:
    """``row`` (as it was), its ``start``, ``end`` and ``current`` flag after the repair, and ``reason`` if it is set aside: NULL, or why.

    Open ends become the last day of 9999 and reversed bounds are swapped. Set aside are versions without a start or without length and, of
    several that start together, all but one with the latest end.
    """
    forever = F.lit(FOREVER).cast("timestamp_ntz")
    end = F.coalesce(F.col(TO), forever)
    reason = F.when(F.col(FROM).isNull(), "no start").when(F.col(FROM) == end, "no length")
    whole = rows.select(*[F.col(c).alias(f"_{c}") for c in chain], F.struct(*rows.columns).alias("row"), F.least(FROM, end).alias("start"), F.greatest(FROM, end).alias("end"), reason.alias("reason"))
    usable, by = whole.where("reason is null"), [f"_{c}" for c in chain]
    latest_first = usable.withColumn("_rest", forever - F.col("end"))
    numbered = materialize(change_sequence(latest_first, [*by, "start"], ["_rest"], name="_n", tuning=tuning))
    # back from the latest start, the one passed last is the next in time
    kept = numbered.where("_n = 1").withColumn("_back", forever - F.col("start"))
    ahead = running_aggregate(kept, by, ["_back"], [("_next", "_back", "max", False)], tuning=tuning)
    following = forever - F.col("_next")
    good = ahead.select("row", "start", F.least("end", following).alias("end"), F.col("_next").isNull().alias("current"), "reason")
    beside = numbered.where("_n > 1").withColumn("reason", F.lit("starts with another")).unionByName(whole.where("reason is not null"), allowMissingColumns=True)
    return good.unionByName(beside.select("row", "reason"), allowMissingColumns=True)


def repair_version_histories(src: Sources, place: str, tuning: Tuning | None = None) -> DataFrame:
    """Store the four repaired histories, and what was set aside, in place of earlier ones; return the versions kept.

    The stored tables have the sources' columns: ``<place>/<table>``, and ``<place>/<table>_set_aside`` with ``history`` and ``reason`` besides.
    """
    tuning, out = tuning or Tuning.of(src.spark), []
    for name, table in HISTORY_TABLES.items():
        columns = [c for c, _ in SCHEMAS[table]]
        chain = [K, "component_id"] if "component_id" in columns else [K]
        found = materialize(repaired_history(src.cols(table, *columns), chain, tuning))
        new = {FROM: F.col("start"), TO: F.col("end"), "is_current_record": F.col("current")}
        good = found.where("reason is null").select(*[new.get(c, F.col(f"row.{c}")).alias(c) for c in columns])
        stored = replace_table(good, f"{place}/{table}")
        replace_table(found.where("reason is not null").select(F.lit(name).alias("history"), "reason", "row.*"), f"{place}/{table}_set_aside")
        component = F.col("component_id") if len(chain) > 1 else F.lit(None).cast("bigint")
        out.append(stored.select(F.lit(name).alias("history"), K, component.alias("component_id"), FROM, TO, "is_current_record"))
    return reduce(DataFrame.unionByName, out)
