"""Overlap rules, identifier fallback and flags, on hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions.ids import all_true, gx_flag, resolve_id, resolved_id_equals
from tidemark.functions.periods import in_force_at, never_null, overlaps


def day(n):
    return None if n is None else dt.datetime(2020, 1, n)


# (case, anchor from, anchor to, other from, other to, strict, inclusive); days of one month
OVERLAP_CASES = [
    ("disjoint, earlier", 10, 20, 1, 5, False, False),
    ("disjoint, later", 10, 20, 25, 30, False, False),
    ("partial overlap", 10, 20, 15, 25, True, True),
    ("other inside anchor", 10, 20, 12, 18, True, True),
    ("anchor inside other", 10, 20, 5, 25, True, True),
    ("identical", 10, 20, 10, 20, True, True),
    ("touches anchor start", 10, 20, 5, 10, False, True),
    ("touches anchor end", 10, 20, 20, 25, False, True),
    ("zero-length other, inside", 10, 20, 15, 15, True, True),
    ("zero-length other, on edge", 10, 20, 10, 10, False, True),
    ("zero-length anchor, inside", 15, 15, 10, 20, True, True),
    ("reversed other", 10, 20, 25, 15, True, True),
    ("reversed anchor, partly covered", 20, 10, 15, 25, False, False),
    ("reversed anchor, fully covered", 20, 10, 5, 25, True, True),
    ("NULL other end, starts inside", 10, 20, 15, None, True, True),
    ("NULL other end, starts earlier", 10, 20, 5, None, False, False),
    ("NULL other end, same start", 10, 20, 10, None, False, True),
    ("NULL other start, ends inside", 10, 20, None, 15, True, True),
    ("NULL other start, ends later", 10, 20, None, 25, False, False),
    ("both other bounds NULL", 10, 20, None, None, False, False),
    ("NULL anchor end", 10, None, 5, 25, False, False),
    ("NULL anchor start", None, 20, 5, 25, False, False),
]


def or_form(af, at, bf, bt, strict):
    """The rule as written: (a.to > b.from OR a.to > b.to) AND (a.from < b.to OR a.from < b.from), NULL failing."""
    def gt(x, y):
        return None if x is None or y is None else x > y

    def lt(x, y):
        return None if x is None or y is None else x < y

    def ge(x, y):
        return None if x is None or y is None else x >= y

    def le(x, y):
        return None if x is None or y is None else x <= y

    g, l = (gt, lt) if strict else (ge, le)

    def or3(x, y):
        if x is True or y is True:
            return True
        if x is None or y is None:
            return None
        return False

    def and3(x, y):
        if x is False or y is False:
            return False
        if x is None or y is None:
            return None
        return True

    return and3(or3(g(at, bf), g(at, bt)), or3(l(af, bt), l(af, bf)))


def test_overlap_cases(spark):
    rows = [(c, day(a), day(b), day(x), day(y)) for c, a, b, x, y, _, _ in OVERLAP_CASES]
    df = spark.createDataFrame(rows, "case string, af timestamp_ntz, at timestamp_ntz, bf timestamp_ntz, bt timestamp_ntz")
    out = df.select(
        "case",
        never_null(overlaps(F.col("af"), F.col("at"), F.col("bf"), F.col("bt"), False)).alias("strict"),
        never_null(overlaps(F.col("af"), F.col("at"), F.col("bf"), F.col("bt"), True)).alias("inclusive"),
    ).collect()
    got = {r.case: (r.strict, r.inclusive) for r in out}
    for case, a, b, x, y, strict, inclusive in OVERLAP_CASES:
        assert got[case] == (strict, inclusive), case
        # the least/greatest form is true exactly where the OR form is true
        assert (or_form(day(a), day(b), day(x), day(y), True) is True) == strict, case
        assert (or_form(day(a), day(b), day(x), day(y), False) is True) == inclusive, case


def test_strict_matches_are_inclusive_matches(spark):
    rows = [(day(a), day(b), day(x), day(y)) for _, a, b, x, y, _, _ in OVERLAP_CASES]
    df = spark.createDataFrame(rows, "af timestamp_ntz, at timestamp_ntz, bf timestamp_ntz, bt timestamp_ntz")
    s = overlaps(F.col("af"), F.col("at"), F.col("bf"), F.col("bt"), False)
    i = overlaps(F.col("af"), F.col("at"), F.col("bf"), F.col("bt"), True)
    assert df.where(never_null(s) & ~never_null(i)).count() == 0


def test_in_force_at_is_point_overlap(spark):
    df = spark.createDataFrame([(day(10), day(20)), (day(20), day(10)), (day(15), None), (None, None)], "f timestamp_ntz, t timestamp_ntz")
    got = [r[0] for r in df.select(never_null(in_force_at(F.lit(day(15)), F.col("f"), F.col("t")))).collect()]
    assert got == [True, True, True, False]


@pytest.mark.parametrize(
    "primary, fallback, expected",
    [("A", "B", "A"), (None, "B", "B"), ("", "B", ""), (None, None, None), (" A", "B", " A")],
)
def test_resolve_id(spark, primary, fallback, expected):
    df = spark.createDataFrame([(primary, fallback)], "sdp_instance_id string, peoplesoft_instance_id string")
    r = df.select(resolve_id().alias("r")).first()
    assert r.r == expected
    if expected is not None:
        assert df.where(resolved_id_equals(expected)).count() == 1
    if fallback is not None and expected != fallback:
        # a fallback hidden by a present primary id is never found
        assert df.where(resolved_id_equals(fallback)).count() == 0


def test_flags_never_null(spark):
    rows = [
        (True, True, True, True, None, "GX", None),
        (True, True, None, True, "OTHER", None, "gx"),
        (True, False, None, True, None, None, None),
        (None, None, None, None, "GX ", "Gx", " GX"),
    ]
    df = spark.createDataFrame(rows, "a boolean, b boolean, c boolean, d boolean, x string, y string, z string")
    out = df.select(
        all_true(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("cur"),
        gx_flag(F.col("x"), F.col("y"), F.col("z")).alias("gx"),
    ).collect()
    assert [(r.cur, r.gx) for r in out] == [(True, True), (False, False), (False, False), (False, False)]
