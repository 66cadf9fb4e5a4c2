"""Running aggregates and row numbering per entity, without sending a hot entity to one task.

``change_sequence(df, by, order_by)`` equals

    row_number() OVER (PARTITION BY by ORDER BY order_by, <every other column>)

with every key ascending and NULLs first. Ties on ``order_by`` are broken by the
remaining columns in column order, so the numbering is deterministic: rows that
still tie are identical, and which copy takes which number does not matter.

``running_aggregate`` is the general form: running sums and maxima of columns
over each group in sort order, inclusive or exclusive of the current row.

A plain window puts every row of a partition key into one task. Here, groups above ``rows_per_task`` rows (at most
``max_hot_keys`` of them, a bounded table) are split:

1. Their rows are range-partitioned on the group and its sort key, so each partition holds a range of
   few groups, and a group as many ranges as it needs. The partition is stored with the rows, so that later
   steps and reruns see the same ranges.
2. Each (group, range) is windowed on its own.
3. Each range's running value is combined with the totals (sum or max) of the group's earlier ranges. There is
   one total per range, and no sort key ever reaches the driver or all tasks.

All other groups take the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.materialize import materialize
from tidemark.operators.skew import Tuning, has_rows, hot_keys, null_safe_on, tag_hot


def running_aggregate(
    df: DataFrame,
    by: Sequence[str],
    sort_cols: Sequence[str],
    aggs: Sequence[tuple[str, str, str, bool]],
    tuning: Tuning | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates over each ``by`` group in ``sort_cols`` order (asc, NULLs first).

    ``aggs`` holds ``(output, column, kind, inclusive)`` with ``kind`` ``"sum"`` or
    ``"max"``. ``inclusive`` says whether the current row counts. Rows that tie
    on every sort column are taken in an arbitrary order, so make ``sort_cols``
    total where that matters. ``hot`` is the hot-group table (``hot_keys`` output over ``by``), computed from ``df`` when omitted.
    """
    tuning = tuning or Tuning.of(df.sparkSession)
    by, cols = list(by), df.columns
    if hot is None:
        hot = hot_keys(df, by, tuning)
    order = [F.col(c).asc_nulls_first() for c in sort_cols]

    def windowed(rows: DataFrame, group: list[str]) -> DataFrame:
        win = Window.partitionBy(*group).orderBy(*order)
        outs = []
        for out, col, kind, inclusive in aggs:
            v = (F.sum if kind == "sum" else F.max)(col).over(win.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
            outs.append((F.coalesce(v, F.lit(0)) if kind == "sum" else v).alias(out))
        return rows.select(*rows.columns, *outs)

    if not has_rows(hot):
        return windowed(df, by)
    tagged = tag_hot(df, by, hot)
    plain = windowed(tagged.where("_salts is null").drop("_salts"), by)
    split = tagged.where("_salts is not null").drop("_salts").repartitionByRange(*[F.col(b).asc_nulls_first() for b in by], *order)
    split = materialize(split.withColumn("_range", F.spark_partition_id()))

    totals = split.groupBy(*by, "_range").agg(*[(F.sum if kind == "sum" else F.max)(col).alias(f"_t_{out}") for out, col, kind, _ in aggs])
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        *[F.col(b).alias(f"_b_{b}") for b in by],
        F.col("_range").alias("_b_range"),
        *[(F.sum if kind == "sum" else F.max)(f"_t_{out}").over(earlier).alias(f"_before_{out}") for out, _, kind, _ in aggs],
    )
    ranges = windowed(split, [*by, "_range"])
    joined = ranges.join(before, (F.col("_range") == F.col("_b_range")) & null_safe_on(ranges, before, [(b, f"_b_{b}") for b in by]), "left")
    outs = []
    for out, _, kind, _ in aggs:
        own, rest = F.col(out), F.col(f"_before_{out}")
        outs.append((own + F.coalesce(rest, F.lit(0)) if kind == "sum" else F.greatest(own, rest)).alias(out))
    return plain.unionByName(joined.select(*cols, *outs))


def change_sequence(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    name: str = "change_order",
    tuning: Tuning | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Add ``name`` (bigint): each row's 1-based position within its ``by`` group.

    ``hot`` optionally supplies the hot groups (``hot_keys`` output over the
    ``by`` columns), for instance computed from a cheaper source. Any table gives
    correct numbers; it only decides which groups are split.
    """
    by, order_by, cols = list(by), list(order_by), df.columns
    tuning = tuning or Tuning.of(df.sparkSession)
    rest = [c for c in cols if c not in by and c not in order_by]
    if hot is None:
        hot = hot_keys(df, by, tuning)
    if not has_rows(hot):
        # every group fits one task: a plain window, one shuffle
        w = Window.partitionBy(*by).orderBy(*[F.col(c).asc_nulls_first() for c in order_by + rest])
        return df.select(*cols, F.row_number().over(w).cast("long").alias(name))
    # copies of a row take any order among themselves; a random last key lets them be split like other rows
    counted = df.withColumns({"_one": F.lit(1).cast("long"), "_tie": F.rand(17)})
    numbered = running_aggregate(counted, by, [*order_by, *rest, "_tie"], [(name, "_one", "sum", True)], tuning=tuning, hot=hot)
    return numbered.select(*cols, name)


def numbered_overall(df: DataFrame, order_by: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name`` (bigint): each row's 1-based position among all rows in ``order_by`` order.

    Rows are range-partitioned on the order, numbered inside their partition, and moved on by the rows of the
    partitions before. Only one total per partition reaches the driver. Rows that tie take any order.
    """
    placed = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # the id holds the partition in its upper bits and the row's place in it in the lower 33
    placed = materialize(placed.withColumn("_at", F.monotonically_increasing_id()))
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    totals = sorted(placed.groupBy(part.alias("_part")).count().collect())
    before = list(accumulate((n for _, n in totals), initial=0))
    starts = df.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(totals, before, strict=False)], "_part bigint, _before bigint")
    return placed.join(starts, part == F.col("_part")).select(*df.columns, (F.col("_before") + place + 1).alias(name))
