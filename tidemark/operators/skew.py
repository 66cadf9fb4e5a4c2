"""Hot-key detection and salted equi-joins.

Any join key may be hot: one product instance can hold a tenth or more of all
orders, one account a tenth of all instances. A plain shuffle join sends all of
a hot key's rows to one task. Here the hot keys of the big side are found with a
cheap, map-side-combined count over the key columns only. The result is cut to the
``max_hot_keys`` largest, so its size is bounded: it is brought to the driver and
held as a local table, which is safe to broadcast. When no key is hot the joins
and numberings take the plain path and the plan carries no salting at all.
Every other key takes the ordinary shuffle path, which handles it exactly.

A hot key's rows are dealt out by a hash of the row, which a rerun repeats. Which side is dealt into how many pieces
follows from both sides' counts: the rows of one side are copied once per piece of the other, so the side with many
rows is dealt and the one with few is copied. Rows of a left join whose key is NULL match nothing and are
spread over all tasks, however many there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CONF_PREFIX = "tidemark"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@dataclass(frozen=True)
class Tuning:
    """Sizing knobs, read from the session conf so a cluster sets them once.

    rows_per_task: a key or group with more rows than this is split.
    max_salts: upper bound on the pieces one hot key is split into.
    max_hot_keys: upper bound on the hot keys handled by salting (the broadcast bound).
        Unless set, both grow with the shuffle partitions to at least four times their number. Of n keys the
        smallest has at most an n-th of all rows, so what is left unsplit is below a quarter of an even partition.
    sample_per_split: sampled rows per split when choosing split points.
    rows_per_partition: where rows would be more than this for each of the session's shuffle partitions, ``partitions_for`` and ``fit_shuffles`` give them more.
    """

    rows_per_task: int = 2_000_000
    max_salts: int = 512
    max_hot_keys: int = 1000
    sample_per_split: int = 32
    rows_per_partition: int = 250_000

    @staticmethod
    def of(spark: SparkSession) -> "Tuning":
        def get(name: str, default: int) -> int:
            return int(spark.conf.get(f"{CONF_PREFIX}.skew.{name}", str(default)))

        d, even = Tuning(), 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        return Tuning(
            rows_per_task=get("rowsPerTask", d.rows_per_task),
            max_salts=get("maxSalts", max(d.max_salts, even)),
            max_hot_keys=get("maxHotKeys", max(d.max_hot_keys, even)),
            sample_per_split=get("samplePerSplit", d.sample_per_split),
            rows_per_partition=get("rowsPerPartition", d.rows_per_partition),
        )


def partitions_for(spark: SparkSession, rows: int, tuning: Tuning) -> int | None:
    """How many partitions so many rows need, so that what a task holds stays bounded; None if the session's shuffle partitions are enough."""
    wanted = -(-rows // tuning.rows_per_partition)
    return wanted if wanted > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def fit_shuffles(spark: SparkSession, rows: int, tuning: Tuning) -> None:
    """Let shuffles begin with as many partitions as so many rows need, so that what a task sorts or hashes does not grow with the input.

    Adaptive execution joins partitions that turn out small. Its setting is raised for the session, as reports are run after they are
    planned, and never lowered; ``spark.sql.shuffle.partitions`` stays.
    """
    wanted = partitions_for(spark, rows, tuning)
    if wanted and wanted > int(spark.conf.get(INITIAL_PARTITIONS, None) or 0):
        spark.conf.set(INITIAL_PARTITIONS, str(wanted))


def hot_keys(df: DataFrame, keys: Sequence[str], tuning: Tuning, weight: Column | None = None) -> DataFrame:
    """Keys with more than ``rows_per_task`` rows, and how many pieces to cut each into.

    Returns columns ``keys + [_hot_rows, _salts]`` with at most ``max_hot_keys``
    rows (the largest keys), so callers may broadcast it. A NULL key counts as
    one key, since NULL partition keys form one group.
    """
    w = F.lit(1) if weight is None else weight
    counts = df.select(*keys, w.cast("long").alias("_w")).groupBy(*keys).agg(F.sum("_w").alias("_hot_rows"))
    return hot_from_counts(counts, keys, "_hot_rows", tuning)


def hot_from_counts(counts: DataFrame, keys: Sequence[str], rows: str, tuning: Tuning) -> DataFrame:
    """``hot_keys`` from a table that already holds (an upper bound of) the rows per key in column ``rows``."""
    limit = tuning.rows_per_task
    top = (
        counts.where(F.col(rows) > F.lit(limit))
        .orderBy(F.col(rows).desc())
        .limit(tuning.max_hot_keys)
        .select(
            *keys,
            F.col(rows).cast("long").alias("_hot_rows"),
            F.least(F.lit(tuning.max_salts), F.ceil(F.col(rows) / F.lit(limit))).cast("int").alias("_salts"),
        )
    )
    # at most max_hot_keys rows, so collecting is bounded
    found = top.collect()
    if not found:
        # an empty table the optimizer folds away, so checking it runs no job
        return top.limit(0)
    return counts.sparkSession.createDataFrame(found, top.schema)


def has_rows(hot: DataFrame) -> bool:
    """Whether a hot-key table holds any key (no Spark job is run when it is empty)."""
    return not hot.isEmpty()


def hot_pairs(counts: DataFrame, keys: Sequence[str], left: str, right: str, tuning: Tuning) -> DataFrame:
    """Keys to split in a join, from a table with (an upper bound of) each side's rows per key in columns ``left`` and ``right``.

    Returns ``keys``, ``_hot_rows``, ``_salts`` and ``_right_salts``, the pieces of either side, for at most ``max_hot_keys`` keys: those
    with the most rows to read or to return. A key without rows on the right is split on the left only.
    """
    rows, others = F.greatest(F.col(left), F.lit(1)).cast("double"), F.greatest(F.col(right), F.lit(1)).cast("double")
    limit = F.lit(tuning.rows_per_task)
    pieces = F.least(F.lit(tuning.max_salts), F.ceil(F.greatest(rows, others, rows * others) / limit)).cast("double")
    # copies are fewest where each piece has as many rows of both sides
    dealt = F.least(pieces, F.greatest(F.lit(1.0), F.round(F.sqrt(pieces * rows / others))))
    top = counts.where(rows * others > limit).orderBy((rows * others).desc()).limit(tuning.max_hot_keys)
    top = top.select(*keys, F.least(rows * others, F.lit(2.0**62)).cast("long").alias("_hot_rows"), dealt.cast("int").alias("_salts"), F.ceil(pieces / dealt).cast("int").alias("_right_salts"))
    found = top.collect()
    return counts.sparkSession.createDataFrame(found, top.schema) if found else top.limit(0)


def _side_counts(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows per key of both sides, in one aggregate: the left key's columns, ``_l`` and ``_r``."""
    both = left.select(*[F.col(lk) for lk, _ in on], F.lit(1).alias("_is_left"))
    both = both.union(right.select(*[F.col(rk) for _, rk in on], F.lit(0)))
    return both.groupBy(*[lk for lk, _ in on]).agg(F.sum("_is_left").alias("_l"), F.sum(1 - F.col("_is_left")).alias("_r"))


def null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for lk, rk in pairs:
        c = left[lk].eqNullSafe(right[rk])
        cond = c if cond is None else cond & c
    return cond


def tag_hot(df: DataFrame, keys: Sequence[str], hot: DataFrame, hot_keys_cols: Sequence[str] | None = None, pieces: Sequence[str] = ("_salts",)) -> DataFrame:
    """Attach the columns ``pieces`` (NULL when the key is not hot) by a broadcast lookup in the bounded hot-key table."""
    renamed = hot.select(*[F.col(h).alias(f"_hk{i}") for i, h in enumerate(hot_keys_cols or keys)], *pieces)
    joined = df.join(F.broadcast(renamed), null_safe_on(df, renamed, [(k, f"_hk{i}") for i, k in enumerate(keys)]), "left")
    return joined.drop(*[f"_hk{i}" for i in range(len(keys))])


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[tuple[str, str]],
    how: str,
    condition=None,
    hot: DataFrame | None = None,
    tuning: Tuning | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """``left JOIN right ON equal keys [AND condition]``, with hot keys split.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``condition`` is an optional callable
    ``(left_df, right_df) -> Column`` for a residual predicate (an overlap test,
    say). ``hot`` is the hot-key table (see ``hot_keys`` and ``hot_pairs``); it is
    computed from both sides when omitted, and may cover only the leading join
    keys (a hot instance is split whatever its component). The right side is dealt out only where a row's matches may come
    from several tasks: in inner joins, and in left joins without ``condition``. Keys compare with ``=``, so NULL keys
    never match, unless ``null_safe`` (then NULL equals NULL). Output holds all
    columns of both sides (the left side's only, for semi and anti joins).
    """
    tuning = tuning or Tuning.of(left.sparkSession)
    lkeys, rkeys = [lk for lk, _ in on], [rk for _, rk in on]
    whole = hot is None or {*lkeys} <= {*hot.columns}
    both_ways = how == "inner" or how == "left" and condition is None and whole
    if hot is None and both_ways:
        counts = _side_counts(left, right, on)
        hot = hot_pairs(counts if null_safe else counts.dropna(subset=lkeys), lkeys, "_l", "_r", tuning)
    elif hot is None:
        hot = hot_keys(left, lkeys, tuning)

    def matched(lt: DataFrame, rt: DataFrame) -> Column:
        cond = F.lit(True)
        for lk, rk in on:
            cond = cond & (lt[lk].eqNullSafe(rt[rk]) if null_safe else lt[lk] == rt[rk])
        return cond & condition(lt, rt) if condition is not None else cond

    lone = how == "left" and not null_safe
    if lone:
        # NULL keys would all meet in one task
        missing = lambda df, keys: reduce(or_, [df[k].isNull() for k in keys])
        spread = F.when(missing(left, lkeys), F.pmod(F.xxhash64(*left.columns), F.lit(1 << 20)) + 1).otherwise(0)
        left = left.withColumn("_lone", spread)
        right = right.withColumn("_r_lone", F.when(missing(right, rkeys), F.lit(-1).cast("long")).otherwise(0))
    alone = lambda lt, rt: lt["_lone"] == rt["_r_lone"] if lone else F.lit(True)
    if not has_rows(hot):
        return left.join(right, matched(left, right) & alone(left, right), how).drop("_lone", "_r_lone")

    # the hot table may be keyed on a leading part of the join keys
    hot_cols = [c for c in hot.columns if c not in ("_hot_rows", "_salts", "_right_salts")]
    n = len(hot_cols)
    if not both_ways or "_right_salts" not in hot.columns:
        hot = hot.withColumn("_right_salts", F.lit(1))
    pieces = ("_salts", "_right_salts")

    def dealt(df: DataFrame, keys: list[str], own: str, other: str, names: tuple[str, str]) -> DataFrame:
        """Each row in its own piece, once per piece of the other side."""
        tagged = tag_hot(df, keys[:n], hot, hot_cols, pieces)
        piece = F.coalesce(F.pmod(F.xxhash64(*df.columns), F.col(own)), F.lit(0)).cast("int")
        tagged = tagged.withColumn(names[0], piece)
        return tagged.withColumn(names[1], F.explode(F.sequence(F.lit(0), F.coalesce(F.col(other), F.lit(1)) - 1)))

    lt = dealt(left, lkeys, "_salts", "_right_salts", ("_piece", "_copy")).drop("_salts")
    rt = dealt(right, rkeys, "_right_salts", "_salts", ("_r_piece", "_r_copy")).drop(*pieces)
    cond = matched(lt, rt) & alone(lt, rt) & (lt["_piece"] == rt["_r_copy"]) & (lt["_copy"] == rt["_r_piece"])
    joined = lt.join(rt, cond, how)
    if how == "left" and both_ways:
        # where the right side is dealt out, every left row has a match in some piece; others stay empty-handed
        joined = joined.where((F.coalesce(F.col("_right_salts"), F.lit(1)) == 1) | F.col("_r_piece").isNotNull())
    return joined.drop("_right_salts", "_piece", "_copy", "_r_piece", "_r_copy", "_lone", "_r_lone")
