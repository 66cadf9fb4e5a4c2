"""Timelines of what was in force together (rows made up for the tests)."""

from __future__ import annotations

from small import day

from tidemark.plans.timelines import set_timeline


def test_periods_are_merged_once(spark, capsys):
    rows = [(1, "a", day(1), day(5)), (1, "a", day(5), day(9)), (1, "a", day(5), day(9)), (1, "b", day(3), day(7)), (None, "c", day(1), day(2))]
    line = set_timeline(spark.createDataFrame(rows, "k int, e string, start timestamp_ntz, end timestamp_ntz"), ["k"], "e")
    found = {tuple(r) for r in line.where("k = 1").select("period_start", "period_end", "elements").rdd.map(lambda r: (r[0], r[1], tuple(r[2]))).collect()}
    assert found == {(day(1), day(3), ("a",)), (day(3), day(7), ("a", "b")), (day(7), day(9), ("a",))}
    line.explain()
    # what is left to compute is the order of the changes; the merged periods are read from storage
    assert capsys.readouterr().out.count("Window ") == 1
