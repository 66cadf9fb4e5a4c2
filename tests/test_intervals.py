"""Period joins on hot keys against plain joins, and how often they copy rows."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.functions.periods import overlaps
from tidemark.operators import intervals
from tidemark.operators.joins import interval_join
from tidemark.operators.skew import Tuning, hot_keys

LEFT = "k string, c int, af timestamp_ntz, at timestamp_ntz, note string"
RIGHT = "k string, c int, related_from_dttm timestamp_ntz, related_to_dttm timestamp_ntz, name string"


def moment(n):
    return None if n is None else dt.datetime(2020, 1, 1) + dt.timedelta(days=n)


def periods(seed: int, n: int, hot: float, span: int = 400):
    """Made-up periods: short, long, open, reversed, empty, and without one or both bounds."""
    rnd = random.Random(seed)
    rows = []
    for k in range(n):
        start = rnd.randrange(span)
        end = start + rnd.choice([0, 1, 5, 5, 9, span, -3])
        bounds = rnd.choice([(start, end)] * 8 + [(None, end), (start, None), (None, None)])
        rows.append(("h" if rnd.random() < hot else rnd.choice(["a", "b", None]), rnd.choice([1, 1, 2, None]), *map(moment, bounds), f"n{k % 50}"))
    return rows + rows[:20]


def counted(df):
    return collections.Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize(("on", "shares", "span"), [(["k", "c"], (0.9, 0.9), 400), (["k"], (0.01, 0.9), 400), (["k"], (0.9, 0.02), 400), (["k"], (0.7, 0.7), 1)])
def test_equals_a_plain_join(spark, how, inclusive, on, shares, span):
    a, b = spark.createDataFrame(periods(1, 300, shares[0], span), LEFT), spark.createDataFrame(periods(2, 300, shares[1], span), RIGHT)
    got = interval_join(a, b, on, ("af", "at"), ["name"], how=how, inclusive=inclusive)
    r = b.select(*[F.col(c).alias(f"r_{c}") for c in b.columns])
    cond = overlaps(a["af"], a["at"], r["r_related_from_dttm"], r["r_related_to_dttm"], inclusive)
    for c in on:
        cond = cond & (a[c] == r[f"r_{c}"])
    assert counted(got) == counted(a.join(r, cond, how).select(*a.columns, F.col("r_name").alias("name")))


def test_rows_are_copied_by_their_own_length_only(spark, monkeypatch):
    """One left row against a key that is hot on the right: every right row with a short period moves once or twice."""
    made = []
    sliced = intervals._sliced
    monkeypatch.setattr(intervals, "_sliced", lambda *args: made.append(sliced(*args)) or made[-1])
    a = spark.createDataFrame([("h", 1, moment(0), moment(1000), "whole")], LEFT)
    b = spark.createDataFrame([("h", 1, moment(k), moment(k + 1), str(k)) for k in range(1000)], RIGHT)
    assert interval_join(a, b, "k", ("af", "at"), ["name"], how="left").count() == 1000
    slices = Tuning.of(spark).max_salts
    assert hot_keys(b, ["k"], Tuning.of(spark)).first()["_salts"] == slices
    assert [df.count() for df in made] == [slices, 1000 + slices - 1]
