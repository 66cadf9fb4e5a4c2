"""Skew-safe numbering and running aggregates against a plain window."""

from __future__ import annotations

import collections
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.sequence import change_sequence, running_aggregate


def _rows(seed=3, n=1500):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        g = rnd.choice(["hot"] * 6 + ["a", "b", None, "c"])
        t = rnd.choice([None, 1, 2, 2, 2, 3, 4, 5])
        x = rnd.choice(["p", "q", None])
        rows.append((g, t, x))
    rows += [("hot", 2, "p")] * 300  # one row copied many times
    rows += [(None, None, None)] * 60  # NULL group key and NULL sort values
    return rows


def test_change_sequence_equals_row_number(spark):
    df = spark.createDataFrame(_rows(), "g string, t int, x string")
    got = change_sequence(df, ["g"], ["t"], name="rn")
    w = Window.partitionBy("g").orderBy(F.col("t").asc_nulls_first(), F.col("x").asc_nulls_first())
    exp = df.withColumn("rn", F.row_number().over(w).cast("long"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, exp.collect()), key=str)


def test_change_sequence_numbers_each_group_without_gaps(spark):
    df = spark.createDataFrame(_rows(seed=5), "g string, t int, x string")
    got = change_sequence(df, ["g"], ["t", "x"], name="rn")
    per = got.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.min("rn").alias("lo"), F.max("rn").alias("hi"),
                               F.countDistinct("rn").alias("d")).collect()
    for r in per:
        assert (r.lo, r.hi, r.d) == (1, r.n, r.n)


def test_change_sequence_is_stable_across_partitionings(spark):
    df = spark.createDataFrame(_rows(seed=7), "g string, t int, x string")
    a = change_sequence(df, ["g"], ["t"], name="rn")
    b = change_sequence(df.repartition(5, "x"), ["g"], ["t"], name="rn")
    assert collections.Counter(map(tuple, a.collect())) == collections.Counter(map(tuple, b.collect()))


def test_running_aggregate_sum_and_max(spark):
    rows = [(g, t, x) for g, t, x in _rows(seed=11) if t is not None]
    df = spark.createDataFrame(rows, "g string, t int, x string").groupBy("g", "t", "x").count()
    got = running_aggregate(df, ["g"], ["t", "x"], [("rs", "count", "sum", False), ("rm", "t", "max", True)])
    w = Window.partitionBy("g").orderBy(F.col("t").asc_nulls_first(), F.col("x").asc_nulls_first())
    exp = df.withColumn("rs", F.coalesce(F.sum("count").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long"))
    exp = exp.withColumn("rm", F.max("t").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    assert sorted(map(tuple, got.select("g", "t", "x", "rs", "rm").collect()), key=str) == sorted(
        map(tuple, exp.select("g", "t", "x", "rs", "rm").collect()), key=str
    )
