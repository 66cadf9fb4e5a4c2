"""Period joins on keys with very many rows, cut along time.

``sliced_interval_join(left, right, ...)`` equals

    left JOIN right ON equal keys AND the left period overlaps the right one

for keys so frequent, on either side, that their rows must not meet in one task. The time of such a key is cut into
slices that begin at quantiles of its periods' starts. Each row goes to the slices that its period touches, mostly
one or two, and a pair of rows counts only in the slice where the later of the two starts lies, so it comes up once.
A row is copied as often as its own period is long, never as often as the key is hot on the other side. Where many
periods start at one instant, time can't part them: then the side with more rows is dealt out by a hash within
each slice, and the other side is copied.

A left join also needs the rows without any match, once each. One exists if, among right periods that start
before the left one ends, the latest end lies behind the left one's start: a running maximum in time order tells, without another join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.periods import never_null, overlaps
from tidemark.operators.materialize import materialize
from tidemark.operators.sequence import running_aggregate
from tidemark.operators.skew import Tuning, null_safe_on

# Most slices per key; beyond, slices are dealt out by hash as well.
SLICES = 64


def time_slices(left: DataFrame, right: DataFrame, hot: DataFrame, pairs: Sequence[tuple[str, str]], starts: tuple[Column, Column]) -> DataFrame:
    """For each hot key: ``_cuts`` (where slices begin), ``_pieces`` per slice, and ``_deal_left``, whether the left side is the one dealt out."""
    keys = [c for c in hot.columns if c not in ("_hot_rows", "_salts")]
    both = left.select(*[F.col(lk).alias(f"_s_{k}") for k, (lk, _) in zip(keys, pairs, strict=False)], starts[0].alias("_start"), F.lit(1).alias("_left"))
    both = both.unionByName(right.select(*[F.col(rk).alias(f"_s_{k}") for k, (_, rk) in zip(keys, pairs, strict=False)], starts[1].alias("_start"), F.lit(0).alias("_left")))
    # at most max_hot_keys rows
    both = both.join(F.broadcast(hot), null_safe_on(both, hot, [(f"_s_{k}", k) for k in keys]))
    quantiles = F.percentile_approx("_start", F.array(*[F.lit(k / SLICES) for k in range(1, SLICES)]), 10_000)
    found = both.groupBy(*keys).agg(quantiles.alias("_q"), F.max("_salts").alias("_salts"), (2 * F.sum("_left") >= F.count("*")).alias("_deal_left"))
    # as many cuts as pieces are wanted, evenly spread over the quantiles
    wanted = F.least(F.lit(SLICES), F.col("_salts"))
    picked = F.filter(F.transform("_q", lambda q, k: F.when((F.floor((k + 1) * wanted / SLICES) > F.floor(k * wanted / SLICES)), q)), lambda q: q.isNotNull())
    cuts = F.coalesce(F.array_distinct(picked), F.array().cast(found.schema["_q"].dataType))
    found = found.withColumn("_cuts", cuts)
    pieces = F.ceil(F.col("_salts") / (F.size("_cuts") + 1)).cast("int")
    return found.select(*[F.col(k).alias(f"_cut_{k}") for k in keys], "_cuts", pieces.alias("_pieces"), "_deal_left")


def _sliced(rows: DataFrame, cuts: DataFrame, on: Sequence[tuple[str, str]], low: Column, high: Column, is_left: bool) -> DataFrame:
    """The rows of hot keys, once per slice they touch: ``_slice``, ``_piece`` and ``_first``, the slice of their start."""
    names = rows.columns
    slice_of = lambda t: F.size(F.filter("_cuts", lambda c: c <= t))
    rows = rows.join(F.broadcast(cuts), null_safe_on(rows, cuts, on))
    dealt = F.col("_deal_left") if is_left else ~F.col("_deal_left")
    own = F.pmod(F.xxhash64(*names), F.col("_pieces")).cast("int")
    pieces = F.when(dealt, F.array(own)).otherwise(F.sequence(F.lit(0), F.col("_pieces") - 1))
    placed = rows.select(*names, slice_of(low).alias("_first"), slice_of(high).alias("_last"), pieces.alias("_all"))
    placed = placed.select(*names, "_first", "_all", F.explode(F.sequence("_first", "_last")).alias("_slice"))
    return placed.select(*names, "_first", "_slice", F.explode("_all").alias("_piece"))


def sliced_interval_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[tuple[str, str]],
    anchor: tuple[str, str],
    period: tuple[str, str],
    how: str,
    inclusive: bool,
    hot: DataFrame,
    tuning: Tuning,
) -> DataFrame:
    """All columns of both sides. ``hot`` holds the keys to slice (see ``operators.skew``), or the leading part of them; all other keys take a plain join.

    ``how`` is ``inner`` or ``left``. The two sides share no column names. The left side is stored first, as several steps read it.
    """
    keys = [c for c in hot.columns if c not in ("_hot_rows", "_salts")]
    hot_keys = F.broadcast(hot.select(*[F.col(k).alias(f"_hot_{k}") for k in keys], F.lit(True).alias("_is_hot")))
    tag = lambda df, names: df.join(hot_keys, null_safe_on(df, hot_keys, [(n, f"_hot_{k}") for n, k in zip(names, keys, strict=False)]), "left").drop(*[f"_hot_{k}" for k in keys])
    lefts, rights = materialize(tag(left, [lk for lk, _ in on])), tag(right, [rk for _, rk in on])
    split = lambda df, is_hot: df.where(F.col("_is_hot").isNotNull() if is_hot else F.col("_is_hot").isNull()).drop("_is_hot")

    def condition(lt: DataFrame, rt: DataFrame) -> Column:
        cond = overlaps(lt[anchor[0]], lt[anchor[1]], rt[period[0]], rt[period[1]], inclusive)
        for lk, rk in on:
            cond = cond & (lt[lk] == rt[rk])
        return cond

    cold_left, cold_right = split(lefts, False), split(rights, False)
    plain = cold_left.join(cold_right, condition(cold_left, cold_right), how)

    # a period with a NULL bound on the left, or none on the right, overlaps nothing
    usable = F.col(anchor[0]).isNotNull() & F.col(anchor[1]).isNotNull()
    l_low, l_high = F.least(*anchor), F.greatest(*anchor)
    r_low, r_high = F.least(*period), F.greatest(*period)
    every = split(lefts, True)
    hot_left, hot_right = every.where(usable), split(rights, True).where(r_low.isNotNull())
    cuts = materialize(time_slices(hot_left, hot_right, hot, on, (l_low, r_low)))
    named = lambda side: [(pair[side], f"_cut_{k}") for pair, k in zip(on, keys, strict=False)]
    lt = _sliced(hot_left, cuts, named(0), l_low, l_high, True)
    rt = _sliced(hot_right, cuts, named(1), r_low, r_high, False)
    rt = rt.select(*hot_right.columns, *[F.col(c).alias(f"_r{c}") for c in ("_first", "_slice", "_piece")])
    home = (lt["_slice"] == rt["_r_slice"]) & (lt["_piece"] == rt["_r_piece"]) & (lt["_slice"] == F.greatest(lt["_first"], rt["_r_first"]))
    columns = [*left.columns, *right.columns]
    found = plain.select(*columns).unionByName(lt.join(rt, condition(lt, rt) & home).select(*columns))
    if how == "inner":
        return found

    # periods in the order of time: left ones stand at their end, right ones at their start
    by = [f"_k{i}" for i in range(len(on))]
    row = F.struct(*[F.col(c) for c in left.columns])
    ends = hot_left.select(*[F.col(lk).alias(b) for b, (lk, _) in zip(by, on, strict=True)], F.col(anchor[1]).alias("_at"), F.lit(1).alias("_side"), row.alias("_row"))
    begins = hot_right.select(*[F.col(rk).alias(b) for b, (_, rk) in zip(by, on, strict=True)], r_low.alias("_at"), F.lit(0 if inclusive else 2).alias("_side"), r_high.alias("_end"))
    reach = running_aggregate(ends.unionByName(begins, allowMissingColumns=True), by, ["_at", "_side"], [("_reach", "_end", "max", True)], tuning=tuning)
    start = F.col("_row")[anchor[0]]
    met = F.col("_reach") >= start if inclusive else F.col("_reach") > start
    for b in by:
        met = met & F.col(b).isNotNull()
    alone = reach.where((F.col("_side") == 1) & ~never_null(met)).select("_row.*").unionByName(every.where(~usable))
    return found.unionByName(alone, allowMissingColumns=True)
