"""Lookups and period joins, the building blocks of the reports.

``enrich`` adds chosen columns of a lookup table to every row whose key matches,
as an inner or left join: repeated lookup keys multiply rows, NULL keys never
match, and a left join keeps unmatched rows with NULLs. ``interval_join`` does
the same with a period-overlap predicate on top of the equality keys. Spark plans
it as an equi-join with a cheap residual test, never a nested loop. Lookups
split the hot keys of the driving side (see ``operators.skew``); period joins cut the time of keys that are hot on either side (see ``operators.intervals``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.periods import overlaps
from tidemark.operators.intervals import sliced_interval_join
from tidemark.operators.skew import Tuning, has_rows, hot_keys, salted_join


def _pairs(on: str | Sequence[str] | Mapping[str, str]) -> list[tuple[str, str]]:
    if isinstance(on, str):
        return [(on, on)]
    if isinstance(on, Mapping):
        return list(on.items())
    return [(k, k) for k in on]


def enrich(
    df: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    columns: Mapping[str, str] | Sequence[str],
    how: str = "left",
    condition=None,
    hot: DataFrame | None = None,
    tuning: Tuning | None = None,
) -> DataFrame:
    """Append ``columns`` of ``dim`` (``{output: source}`` or names) to ``df`` by key.

    ``on`` maps left key to right key (a name or list when they are equal).
    ``condition(left_cols, right_cols)`` adds a residual predicate: it receives two
    callables that turn a column name of either side into a Column.
    """
    pairs = _pairs(on)
    if not isinstance(columns, Mapping):
        columns = {c: c for c in columns}
    needed: list[str] = []
    for _, rk in pairs:
        if rk not in needed:
            needed.append(rk)
    for src in columns.values():
        if src not in needed:
            needed.append(src)
    if condition is not None:
        for c in dim.columns:
            if c not in needed:
                needed.append(c)
    prefix = "_r_"
    right = dim.select(*[dim[c].alias(prefix + c) for c in needed])
    rpairs = [(lk, prefix + rk) for lk, rk in pairs]

    cond_fn = None
    if condition is not None:
        def cond_fn(lt: DataFrame, rt: DataFrame) -> Column:
            return condition(lambda c: lt[c], lambda c: rt[prefix + c])

    joined = salted_join(df, right, rpairs, how, condition=cond_fn, hot=hot, tuning=tuning)
    return joined.select(*[joined[c] for c in df.columns], *[joined[prefix + src].alias(out) for out, src in columns.items()])


def interval_join(
    df: DataFrame,
    history: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    anchor: tuple[str, str],
    columns: Mapping[str, str] | Sequence[str],
    how: str = "left",
    inclusive: bool = True,
    period: tuple[str, str] = ("related_from_dttm", "related_to_dttm"),
    hot: DataFrame | None = None,
    tuning: Tuning | None = None,
) -> DataFrame:
    """Join versions of ``history`` whose period overlaps the anchor period of ``df``.

    The overlap is part of the join condition, so a left join keeps rows with no
    overlapping version. ``anchor`` names the left row's period columns, and
    ``period`` the history's. The anchor period is never narrowed.
    """
    tuning = tuning or Tuning.of(df.sparkSession)
    pairs = _pairs(on)
    if hot is None:
        sides = df.select(*[F.col(lk) for lk, _ in pairs]).union(history.select(*[F.col(rk) for _, rk in pairs]))
        hot = hot_keys(sides, [lk for lk, _ in pairs], tuning)
    if has_rows(hot):
        if not isinstance(columns, Mapping):
            columns = {c: c for c in columns}
        needed = dict.fromkeys([rk for _, rk in pairs] + list(period) + list(columns.values()))
        right = history.select(*[F.col(c).alias(f"_r_{c}") for c in needed])
        joined = sliced_interval_join(df, right, [(lk, f"_r_{rk}") for lk, rk in pairs], anchor, (f"_r_{period[0]}", f"_r_{period[1]}"), how, inclusive, hot, tuning)
        return joined.select(*df.columns, *[F.col(f"_r_{src}").alias(out) for out, src in columns.items()])

    def cond(left, right):
        return overlaps(left(anchor[0]), left(anchor[1]), right(period[0]), right(period[1]), inclusive)

    return enrich(df, history, on, columns, how=how, condition=cond, hot=hot, tuning=tuning)
