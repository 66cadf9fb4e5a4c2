"""Activity over time: months in force, service periods, reuse of identities and hardware.

Month-level activity uses one bit per calendar month, January 2015 to December
2026. A version row becomes a mask of the months it is in force (inclusive
overlap with ``[first instant, first instant of next month]``). Masks are OR-ed
per entity with a map-side-combined aggregate, so a hot entity costs one row per
map task, and the monthly distinct counts are sums of mask bits. Nothing is
exploded per month, and the counts are exact.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ids import GX
from tidemark.operators.components import connected_components, star_edges, with_component_size
from tidemark.operators.joins import enrich
from tidemark.operators.sequence import change_sequence, running_aggregate
from tidemark.operators.skew import Tuning, hot_keys, salted_join
from tidemark.plans.subscriptions import K
from tidemark.sources.tables import HISTORY_TABLES, Sources

FROM, TO = "related_from_dttm", "related_to_dttm"
# Ends from here on stand for versions that have not ended.
OPEN = dt.datetime(9999, 1, 1)
FIRST_YEAR, LAST_YEAR = 2015, 2026
MONTHS = (LAST_YEAR - FIRST_YEAR + 1) * 12
WORDS = (MONTHS + 63) // 64


def _month_index(ts: Column) -> Column:
    return (F.year(ts) - F.lit(FIRST_YEAR)) * 12 + F.month(ts) - 1


def _active_month_range(v_from: Column, v_to: Column) -> tuple[Column, Column]:
    """First and last month index in force under the inclusive rule (may fall outside 0..MONTHS-1).

    With ``lo``/``hi`` the smaller/larger non-NULL bound, month m is in force when
    ``start(m+1) >= lo`` and ``start(m) <= hi``. A ``lo`` exactly at a month's first
    instant also touches the month before.
    """
    lo = F.least(v_from, v_to)
    hi = F.greatest(v_from, v_to)
    at_start = (F.dayofmonth(lo) == 1) & (F.date_trunc("day", lo) == lo)
    first = _month_index(lo) - F.when(at_start, 1).otherwise(0)
    last = _month_index(hi)
    return first, last


def _range_mask_words(first: str, last: str) -> list[Column]:
    """The month range [first, last] (column names) clipped to the calendar, as WORDS 64-bit masks."""
    words = []
    for w in range(WORDS):
        base = w * 64
        lo = f"greatest({first} - {base}, 0)"
        hi = f"least({last} - {base}, 63)"
        # bits lo..hi set, with bitwise operations only (no arithmetic overflow at bit 63)
        upto_hi = f"(CASE WHEN {hi} >= 63 THEN -1L ELSE ~shiftleft(-1L, {hi} + 1) END)"
        from_lo = f"shiftleft(-1L, {lo})"
        words.append(F.expr(
            f"CASE WHEN {first} IS NULL OR {last} IS NULL OR {hi} < {lo} THEN 0L ELSE {upto_hi} & {from_lo} END"
        ))
    return words


def _month_counts(entities: DataFrame, masks_prefix: str) -> DataFrame:
    """Per month index, how many entities have the month's bit set: (idx, n), all months present.

    Each entity's set bits become month rows inside its task, and the per-month
    count is combined map-side, so only a few rows per task cross the shuffle.
    """
    words = ", ".join(f"{masks_prefix}{w}" for w in range(WORDS))
    months = F.expr(
        f"filter(sequence(0, {MONTHS - 1}), m -> (shiftright(array({words})[m div 64], m % 64) & 1L) = 1L)"
    )
    counts = entities.select(F.explode(months).alias("idx")).groupBy("idx").agg(F.count(F.lit(1)).alias("n"))
    calendar = entities.sparkSession.range(MONTHS).select(F.col("id").cast("int").alias("_cal"))
    return calendar.join(counts, calendar["_cal"] == counts["idx"], "left").select(
        F.col("_cal").alias("idx"), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def _month_date(idx: Column) -> Column:
    return F.make_date(F.lit(FIRST_YEAR) + F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1))


def _masks(df: DataFrame, key: list[str], prefix: str, where: Column | None = None) -> DataFrame:
    first, last = _active_month_range(F.col(FROM), F.col(TO))
    rows = df if where is None else df.where(where)
    rows = rows.select(*key, first.alias("_first"), last.alias("_last"))
    rows = rows.select(*key, *[w.alias(f"_w{i}") for i, w in enumerate(_range_mask_words("_first", "_last"))])
    return rows.groupBy(*key).agg(*[F.bit_or(f"_w{i}").alias(f"{prefix}{i}") for i in range(WORDS)])


def monthly_active_instances(src: Sources) -> DataFrame:
    """Distinct instances with a product version in force per month, and those with an exact-GX one."""
    p = src.cols("product_version", K, "component_name", FROM, TO)
    first, last = _active_month_range(F.col(FROM), F.col(TO))
    p = p.select(K, "component_name", first.alias("_first"), last.alias("_last"))
    words = _range_mask_words("_first", "_last")
    is_gx = F.col("component_name") == F.lit(GX)
    rows = p.select(
        K,
        *[w.alias(f"_a{i}") for i, w in enumerate(words)],
        *[F.when(is_gx, w).otherwise(F.lit(0).cast("long")).alias(f"_g{i}") for i, w in enumerate(words)],
    )
    per = rows.groupBy(K).agg(
        *[F.bit_or(f"_a{i}").alias(f"_a{i}") for i in range(WORDS)],
        *[F.bit_or(f"_g{i}").alias(f"_g{i}") for i in range(WORDS)],
    )
    active = _month_counts(per, "_a")
    gx = _month_counts(per, "_g").withColumnRenamed("n", "gx")
    return active.join(gx, "idx").select(
        _month_date(F.col("idx")).alias("month"), F.col("n").alias("active_instances"), F.col("gx").alias("gx_instances")
    )


def plan_mix_by_month(src: Sources) -> DataFrame:
    """Per subscription plan and month, the instances with a product version of that plan in force.

    Same inclusive rule as ``monthly_active_instances``. The months run from the earliest to the latest
    bound in the table; an end in the year 9999 means open and adds no months. Rows without a
    plan or an instance count nowhere; only (plan, month) pairs with at least one
    instance appear. A version becomes one row for each year it is in force, with a bit per month. The bits are
    OR-ed per (plan, instance, year), then each set bit is a month row counted with a
    map-side-combined aggregate, so a plan held by most instances costs a few rows per task.
    """
    plan = "subscription_plan_name"
    p = src.cols("product_version", plan, K, FROM, TO).where(F.col(plan).isNotNull() & F.col(K).isNotNull())
    first, last = _active_month_range(F.col(FROM), F.col(TO))
    closed = [F.when(F.col(c) < F.lit(OPEN), F.col(c)) for c in (FROM, TO)]
    final = p.agg(F.max(_month_index(F.greatest(*closed)))).first()[0]
    ranges = p.select(plan, K, first.alias("first"), F.least(last, F.lit(final).cast("int")).alias("last")).where("first <= last")
    year = lambda month: F.floor(F.col(month) / 12).cast("int")
    years = ranges.select("*", F.explode(F.sequence(year("first"), year("last"))).alias("year"))
    bits = F.expr("shiftleft(1, least(last - 12 * year, 11) + 1) - shiftleft(1, greatest(first - 12 * year, 0))")
    per = years.groupBy(plan, K, "year").agg(F.bit_or(bits).alias("bits"))
    months = F.expr("filter(sequence(0, 11), m -> (shiftright(bits, m) & 1) = 1)")
    counts = per.select(plan, "year", F.explode(months).alias("m")).groupBy(plan, "year", "m").agg(F.count(F.lit(1)).alias("active_instances"))
    return counts.select(plan, F.make_date(F.col("year") + FIRST_YEAR, F.col("m") + 1, F.lit(1)).alias("month"), "active_instances")


def approx_monthly_active_identities(src: Sources) -> DataFrame:
    """Distinct network identities in force per month (exact, via month masks per identity)."""
    ident = src.cols("identity_version", "network_identity", FROM, TO).where(F.col("network_identity").isNotNull())
    per = _masks(ident, ["network_identity"], "_a")
    counts = _month_counts(per, "_a")
    return counts.select(_month_date(F.col("idx")).alias("month"), F.col("n").cast("double").alias("est_identities"))


def active_service_periods(src: Sources, tuning: Tuning | None = None) -> DataFrame:
    """Per instance, maximal continuous periods covered by its product versions (overlap or touch merges).

    A version opens a new piece when its start is after every end seen before it
    in start order: a running maximum, computed by the skew-safe running
    aggregate. Piece numbers are then a running count of openings.
    """
    p = src.cols("product_version", K, FROM, TO).where(F.col(FROM).isNotNull() & F.col(TO).isNotNull())
    v = p.select(K, F.least(F.col(FROM), F.col(TO)).alias("_lo"), F.greatest(F.col(FROM), F.col(TO)).alias("_hi"))
    v = v.groupBy(K, "_lo", "_hi").agg(F.count(F.lit(1)).alias("_n"))
    run = running_aggregate(v, [K], ["_lo", "_hi"], [("_prev_hi", "_hi", "max", False)], tuning=tuning)
    run = run.withColumn("_open", F.when(F.col("_prev_hi").isNull() | (F.col("_lo") > F.col("_prev_hi")), 1).otherwise(0))
    pieces = running_aggregate(run, [K], ["_lo", "_hi"], [("_piece", "_open", "sum", True)], tuning=tuning)
    return pieces.groupBy(K, "_piece").agg(
        F.min("_lo").alias("period_start"), F.max("_hi").alias("period_end"), F.sum("_n").cast("long").alias("version_count")
    ).drop("_piece")


def terminal_gaps_in_service(src: Sources, tuning: Tuning | None = None) -> DataFrame:
    """Per instance, the maximal stretches inside its product coverage with no terminal version in force.

    Periods are taken with bounds in either order and count only with both bounds
    present and positive length, as half-open ``[start, end)``; rows without an
    instance are left out. A sweep over each instance's bound events keeps
    running counts of open product and terminal periods (the skew-safe running
    aggregate, so a long history does not sit in one task). The span from one
    event to the next is a gap when a product period is open and no terminal
    period is. Consecutive gap spans merge: along the events, event position
    minus the running count of gap spans is constant within a run of gaps. A
    gap ends at the event that follows its run, joined one-to-one by position.
    """
    tuning = tuning or Tuning.of(src.spark)

    def events(table: str, product: int) -> DataFrame:
        v = src.cols(table, K, FROM, TO).where(F.col(K).isNotNull() & F.col(FROM).isNotNull() & F.col(TO).isNotNull())
        lo, hi = F.least(F.col(FROM), F.col(TO)), F.greatest(F.col(FROM), F.col(TO))
        v = v.where(lo < hi)
        opened = v.select(K, lo.alias("_at"), F.lit(product).alias("_dp"), F.lit(1 - product).alias("_dt"))
        closed = v.select(K, hi.alias("_at"), F.lit(-product).alias("_dp"), F.lit(product - 1).alias("_dt"))
        return opened.unionByName(closed)

    ev = events("product_version", 1).unionByName(events("terminal_version", 0))
    # one row per instance and instant: a hot instance's events combine map-side
    e = ev.groupBy(K, "_at").agg(F.sum("_dp").alias("_dp"), F.sum("_dt").alias("_dt"), F.lit(1).alias("_one"))
    run = running_aggregate(
        e, [K], ["_at"], [("_p", "_dp", "sum", True), ("_t", "_dt", "sum", True), ("_pos", "_one", "sum", True)], tuning=tuning
    )
    run = run.withColumn("_gap", ((F.col("_p") > 0) & (F.col("_t") == 0)).cast("int"))
    run = running_aggregate(run, [K], ["_at"], [("_gaps", "_gap", "sum", True)], tuning=tuning)
    runs = run.where(F.col("_gap") == 1).groupBy(K, (F.col("_pos") - F.col("_gaps")).alias("_run")).agg(
        F.min("_at").alias("gap_start"), F.max("_pos").alias("_last")
    )
    nxt = run.select(F.col(K).alias("_nk"), F.col("_pos").alias("_np"), F.col("_at").alias("gap_end"))
    out = runs.join(nxt, (runs[K] == nxt["_nk"]) & (runs["_last"] + 1 == nxt["_np"]))
    return out.select(K, "gap_start", "gap_end")


def account_churn_by_month(src: Sources) -> DataFrame:
    """Per customer account and calendar month: instances activated and instances disconnected.

    Counts distinct instances (repeated instance rows count once; rows without an
    instance count nowhere); a NULL account is a group of its own. Only months
    with an activation or a disconnection appear. Each (account, month,
    instance, event) is made distinct first, then counted with a map-side
    combined aggregate, so a large account never sends its instances to one task.
    """
    inst = src.cols("subscriber_instance", K, "provisioning_account_id", "activation_dttm", "disconnect_dttm").where(
        F.col(K).isNotNull()
    )
    acct = "provisioning_account_id"
    ev = inst.where(F.col("activation_dttm").isNotNull()).select(
        acct, F.trunc(F.col("activation_dttm").cast("date"), "month").alias("month"), K, F.lit(1).alias("_a"), F.lit(0).alias("_d")
    ).unionByName(inst.where(F.col("disconnect_dttm").isNotNull()).select(
        acct, F.trunc(F.col("disconnect_dttm").cast("date"), "month").alias("month"), K, F.lit(0).alias("_a"), F.lit(1).alias("_d")
    ))
    return ev.distinct().groupBy(acct, "month").agg(
        F.sum("_a").cast("long").alias("activated_instances"), F.sum("_d").cast("long").alias("disconnected_instances")
    )


def _with_group_count(df: DataFrame, by: list[str], value: str, name: str) -> DataFrame:
    """Add the number of rows of ``df`` sharing ``by`` (``df`` already distinct on by + value)."""
    counts = df.groupBy(*[F.col(b).alias(f"_g_{b}") for b in by]).agg(F.count(F.lit(1)).alias(name))
    # a value shared by very many rows is split across tasks
    hot = hot_keys(df, by, Tuning.of(df.sparkSession))
    return salted_join(df, counts, [(b, f"_g_{b}") for b in by], "inner", hot=hot).drop(*[f"_g_{b}" for b in by])


def identity_reuse(src: Sources) -> DataFrame:
    """Network identities held by two or more instances, with each instance's span."""
    ident = src.cols("identity_version", "network_identity", K, FROM, TO).where(F.col("network_identity").isNotNull())
    per = ident.groupBy("network_identity", K).agg(
        F.min(FROM).alias("first_from"), F.max(TO).alias("last_to"), F.count(F.lit(1)).alias("version_rows")
    )
    return _with_group_count(per, ["network_identity"], K, "instance_count").where(F.col("instance_count") >= 2)


def terminal_moves(src: Sources, tuning: Tuning | None = None) -> DataFrame:
    """Terminal keys used by two or more instances, numbered by when each instance first used them."""
    t = src.cols("terminal_version", "terminal_provisioning_key", K, FROM).where(F.col("terminal_provisioning_key").isNotNull())
    per = t.groupBy("terminal_provisioning_key", K).agg(F.min(FROM).alias("first_from"))
    counted = _with_group_count(per, ["terminal_provisioning_key"], K, "instance_count").where(F.col("instance_count") >= 2)
    numbered = change_sequence(counted, ["terminal_provisioning_key"], ["first_from", K], name="move_order", tuning=tuning)
    return numbered.select("terminal_provisioning_key", K, "first_from", "move_order", "instance_count")


def tail_number_history(src: Sources, tuning: Tuning | None = None) -> DataFrame:
    """Per aircraft tail number, the instances it carried, in order of activation."""
    site = src.cols("subscriber_site", "aircraft_tail_number", K).where(F.col("aircraft_tail_number").isNotNull()).distinct()
    inst = src.cols("subscriber_instance", K, "activation_dttm", "disconnect_dttm").groupBy(F.col(K).alias("_ik")).agg(
        F.min("activation_dttm").alias("activation_dttm"), F.max("disconnect_dttm").alias("disconnect_dttm")
    )
    pairs = site.join(inst, site[K] == inst["_ik"], "left").drop("_ik")
    counted = _with_group_count(pairs, ["aircraft_tail_number"], K, "instance_count")
    numbered = change_sequence(counted, ["aircraft_tail_number"], ["activation_dttm", K], name="instance_order", tuning=tuning)
    return numbered.select("aircraft_tail_number", K, "activation_dttm", "disconnect_dttm", "instance_order", "instance_count")


def linked_instance_clusters(src: Sources) -> DataFrame:
    """Instances connected through shared network identities or moved terminals, at any time."""
    ident = src.cols("identity_version", K, "network_identity").select(K, F.concat(F.lit("i:"), "network_identity").alias("_v"))
    term = src.cols("terminal_version", K, "terminal_provisioning_key").select(
        K, F.concat(F.lit("t:"), "terminal_provisioning_key").alias("_v")
    )
    holders = ident.unionByName(term)
    edges = star_edges(holders, "_v", K)
    nodes = holders.select(F.col(K).alias("node")).distinct()
    labels = with_component_size(connected_components(nodes, edges))
    return labels.select(F.col("node").alias(K), F.col("component").alias("cluster_id"), F.col("component_size").alias("cluster_size"))


def approx_distinct_identities_per_account(src: Sources, tuning: Tuning | None = None) -> DataFrame:
    """Distinct network identities and instances per account, over the whole history.

    Counted exactly with a two-level aggregate: distinct (account, value) pairs
    first, combined map-side and spread by the pair's hash so a hot account is
    split, then a count per account. A sketch could not keep small accounts
    within a few percent (a single register collision among a dozen values is
    already 8%), and the exact form shuffles no more than one row per distinct pair.
    """
    tuning = tuning or Tuning.of(src.spark)
    ident = src.cols("identity_version", K, "network_identity").where(F.col("network_identity").isNotNull())
    owners = src.cols("subscriber_instance", K, "provisioning_account_id").distinct()
    hot = hot_keys(src.cols("identity_version", K), [K], tuning)
    j = enrich(ident, owners, K, ["provisioning_account_id"], how="inner", hot=hot, tuning=tuning)
    acct = "provisioning_account_id"
    ids = j.select(acct, "network_identity").distinct().groupBy(acct).agg(F.count(F.lit(1)).alias("est_identities"))
    insts = j.select(acct, K).distinct().groupBy(F.col(acct).alias("_a")).agg(F.count(F.lit(1)).alias("est_instances"))
    out = ids.join(insts, ids[acct].eqNullSafe(insts["_a"]))
    return out.select(acct, F.col("est_identities").cast("double"), F.col("est_instances").cast("double"))


def approx_version_duration_quantiles(src: Sources, accuracy: int = 1_000_000) -> DataFrame:
    """Estimated median and 90th percentile of version lengths in days, per history table."""
    parts = []
    for name, table in HISTORY_TABLES.items():
        v = src.cols(table, FROM, TO).where(F.col(FROM).isNotNull() & F.col(TO).isNotNull() & (F.col(TO) < F.lit(OPEN)))
        micros = F.abs(F.expr(f"({TO} - {FROM}) div interval '0.000001' second"))
        d = v.select((micros / F.lit(86_400_000_000.0)).alias("_d"))
        parts.append(d.agg(
            F.count(F.lit(1)).alias("rows_used"),
            F.percentile_approx("_d", [0.5, 0.9], accuracy).alias("_q"),
        ).select(F.lit(name).alias("history"), "rows_used", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days")))
    return reduce(DataFrame.unionByName, parts)


def upcoming_contract_ends(src: Sources, start: dt.date, end: dt.date, tuning: Tuning | None = None) -> DataFrame:
    """Current product versions whose subscription or recommitment end date falls in [start, end]."""
    tuning = tuning or Tuning.of(src.spark)
    s, e = F.lit(start), F.lit(end)
    p = src.cols("product_version", K, "component_id", "subscription_plan_name", "subscription_end_date",
                 "recommitment_end_date", "is_current_record")
    sub_in = F.col("subscription_end_date").between(s, e)
    rec_in = F.col("recommitment_end_date").between(s, e)
    p = p.where(F.col("is_current_record") & (sub_in | rec_in))
    ending = F.when(sub_in & rec_in, "both").when(sub_in, "subscription").otherwise("recommitment")
    p = p.withColumn("ending", ending)
    inst = src.cols("subscriber_instance", K, "sdp_instance_id")
    hot = hot_keys(src.cols("product_version", K), [K], tuning)
    j = enrich(p, inst, K, ["sdp_instance_id"], how="left", hot=hot, tuning=tuning)
    return j.select(K, "sdp_instance_id", "component_id", "subscription_plan_name", "subscription_end_date",
                    "recommitment_end_date", "ending")
