"""Salted joins give exactly the rows of plain joins, hot keys and NULL keys included."""

from __future__ import annotations

import collections
import random

from pyspark.sql import functions as F

from tidemark.operators.joins import enrich, interval_join
from tidemark.operators.skew import Tuning, hot_keys, hot_pairs, salted_join


def _data(spark):
    rnd = random.Random(1)
    left = [(rnd.choice(["h"] * 8 + ["a", "b", None]), i % 7, rnd.randint(0, 30)) for i in range(900)]
    left += [("h", 1, 5)] * 50
    right = [("h", "x1", 3, 9), ("h", "x2", 8, 20), ("a", "y", 0, 30), ("a", "y", 0, 30), (None, "z", 0, 30), ("c", "w", 1, 2)]
    l = spark.createDataFrame(left, "k string, v int, t int")
    r = spark.createDataFrame(right, "k string, name string, lo int, hi int")
    return l, r


def test_salted_left_join_equals_plain(spark):
    l, r = _data(spark)
    assert hot_keys(l, ["k"], Tuning.of(spark)).count() >= 1
    got = salted_join(l, r.withColumnRenamed("k", "rk"), [("k", "rk")], "left").drop("rk")
    exp = l.join(r.withColumnRenamed("k", "rk"), l["k"] == F.col("rk"), "left").drop("rk")
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(map(tuple, exp.collect()))


def test_enrich_inner_with_condition(spark):
    l, r = _data(spark)
    got = enrich(l, r, "k", ["name"], how="inner", condition=lambda a, b: (a("t") >= b("lo")) & (a("t") <= b("hi")))
    exp = l.join(r.withColumnRenamed("k", "rk"), (l["k"] == F.col("rk")) & (l["t"] >= F.col("lo")) & (l["t"] <= F.col("hi")))
    exp = exp.select("k", "v", "t", "name")
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(map(tuple, exp.collect()))


def test_interval_join_keeps_unmatched_left_rows(spark):
    import datetime as dt

    def d(n):
        return dt.datetime(2020, 1, n)

    a = spark.createDataFrame([(1, d(10), d(20)), (1, None, d(20)), (2, d(1), d(2))], "k long, af timestamp_ntz, at timestamp_ntz")
    b = spark.createDataFrame([(1, d(20), d(25), "touch"), (1, d(12), d(14), "inside")],
                              "k long, related_from_dttm timestamp_ntz, related_to_dttm timestamp_ntz, name string")
    strict = interval_join(a, b, "k", ("af", "at"), ["name"], how="left", inclusive=False).collect()
    incl = interval_join(a, b, "k", ("af", "at"), ["name"], how="left", inclusive=True).collect()
    assert sorted((r.k, r.af is None, r.name or "") for r in strict) == [(1, False, "inside"), (1, True, ""), (2, False, "")]
    assert sorted((r.k, r.af is None, r.name or "") for r in incl) == [
        (1, False, "inside"), (1, False, "touch"), (1, True, ""), (2, False, "")]


def test_salted_semi_and_anti_joins_equal_plain(spark):
    l, r = _data(spark)
    # a NULL key among the hot keys, so the NULL-safe form is exercised on the split path
    l = l.unionByName(spark.createDataFrame([(None, 0, 0)] * 60, "k string, v int, t int"))
    keys = r.select(F.col("k").alias("rk")).distinct()
    for null_safe in (False, True):
        for how in ("left_semi", "left_anti"):
            got = salted_join(l, keys, [("k", "rk")], how, null_safe=null_safe)
            cond = l["k"].eqNullSafe(keys["rk"]) if null_safe else l["k"] == keys["rk"]
            exp = l.join(keys, cond, how)
            assert collections.Counter(map(tuple, got.collect())) == collections.Counter(map(tuple, exp.collect())), (how, null_safe)


def test_the_side_with_more_rows_of_a_key_is_dealt_out(spark):
    few = spark.createDataFrame([("h", 1), ("h", 2), ("x", 3), (None, 4)], "k string, v int")
    many = spark.createDataFrame([("h", k) for k in range(2000)] + [("x", 1), ("x", 1), (None, 2)], "rk string, w int")
    for left, right, on in ((few, many, ("k", "rk")), (many, few, ("rk", "k"))):
        for how in ("inner", "left"):
            got, want = salted_join(left, right, [on], how), left.join(right, left[on[0]] == right[on[1]], how)
            assert collections.Counter(map(tuple, got.collect())) == collections.Counter(map(tuple, want.collect())), (on, how)
    hot = hot_pairs(spark.createDataFrame([("h", 1, 2000), ("y", 2000, 0), ("z", 300, 300)], "k string, l int, r int"), ["k"], "l", "r", Tuning.of(spark))
    assert {r["k"]: (r["_salts"], r["_right_salts"]) for r in hot.collect()} == {"h": (1, 8), "y": (8, 1), "z": (3, 3)}


def test_left_rows_without_a_key_are_spread(spark):
    left = spark.createDataFrame([(None, k) for k in range(4000)], "k string, v int")
    right = spark.createDataFrame([(str(k), k) for k in range(4000)], "rk string, w int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = salted_join(left.hint("merge"), right, [("k", "rk")], "left").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(n for _, n in tasks) == 4000 and max(n for _, n in tasks) < 1500
