"""Stored refreshes, staging, samples and incremental merges (rows made up for the tests)."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F
from small import day, sources, table

from tidemark.operators.skew import Tuning, hot_keys
from tidemark.plans import maintenance
from tidemark.plans.orders import orders_report
from tidemark.plans.subscriptions import subscriptions_report
from tidemark.sources.tables import SUBSCRIBER_TABLES, Sources


def rows(df):
    return collections.Counter(map(tuple, df.collect()))


def order_case(spark, late: bool):
    orders = [
        {"product_instance_id": "A", "sigma_order_number": 1, "order_type": "New", "order_date": day(5)},
        {"product_instance_id": "A", "sigma_order_number": 2, "order_type": "Modify", "order_date": day(9)},
        {"product_instance_id": "B", "sigma_order_number": 3, "order_type": "New", "order_date": day(2)},
        {"product_instance_id": None, "sigma_order_number": 4, "order_type": "New", "order_date": day(3)},
        {"product_instance_id": "C", "sigma_order_number": 6, "order_type": "New", "order_date": day(1)},
    ]
    if late:
        # a late order dated before the instance's earlier orders, a new instance, and a repeat
        orders += [
            {"product_instance_id": "A", "sigma_order_number": 5, "order_type": "New", "order_date": day(1)},
            {"product_instance_id": "D", "sigma_order_number": 7, "order_type": "New", "order_date": day(8)},
            {"product_instance_id": "B", "sigma_order_number": 3, "order_type": "New", "order_date": day(2)},
        ]
    return sources(
        spark,
        service_orders=orders,
        package_site=[{"product_instance_id": "A", "remote_site_id": "s1"}, {"product_instance_id": "A", "remote_site_id": "s2"}],
        offering_instance=[{"product_instance_id": "B", "product_offering_id": "O1"}],
    )


def test_subscriptions_incremental_equals_full_rebuild(spark, scratch):
    from test_reports_small import subscriber_case

    cur = subscriber_case(spark)
    prev = cur.with_tables(
        terminal_version=cur["terminal_version"].where(F.col("related_from_dttm") < F.lit(day(5))),
        subscriber_account=cur["subscriber_account"].withColumn("customer_cle_name", F.lit("Old name")),
    )
    out = maintenance.subscriptions_report_incremental(prev, cur, f"{scratch}/subs")
    assert rows(out) == rows(subscriptions_report(cur))


def test_subscriptions_incremental_with_repeated_and_empty_rows(spark, scratch):
    from test_reports_small import subscriber_case

    case = subscriber_case(spark)
    bare = table(spark, "subscriber_instance", [{"unified_instance_id": 3}, {"unified_instance_id": 4, "provisioning_account_id": 7}])
    cur = case.with_tables(**{t: case[t].unionByName(case[t]) for t in SUBSCRIBER_TABLES})
    cur = cur.with_tables(subscriber_instance=cur["subscriber_instance"].unionByName(bare))
    path = f"{scratch}/repeated"
    out = maintenance.subscriptions_report_incremental(case, cur, path)
    assert rows(out) == rows(subscriptions_report(cur))
    # 2 comes twice, 3 once, and the account of 4 twice; none has a product version
    assert sorted(map(tuple, out.where("unified_instance_id > 1").select("unified_instance_id", "change_order").collect())) == [(2, 1), (2, 2), (3, 1), (4, 1), (4, 2)]


def test_subscriptions_report_reads_lookups_once(spark, scratch):
    from test_reports_small import subscriber_case

    case = subscriber_case(spark)
    for t in SUBSCRIBER_TABLES:
        case[t].write.parquet(f"{scratch}/{t}.parquet")
    report = subscriptions_report(Sources(spark, scratch))
    # all that the last step needs is stored by then
    assert "FileScan" not in report._jdf.queryExecution().executedPlan().toString()
    assert rows(report) == rows(subscriptions_report(case))


def test_busy_keys_of_a_report_are_found_from_its_numbering(spark):
    counts = {"A": 9, "B": 4, "C": 5, None: 6}
    report = spark.createDataFrame([(k, n + 1) for k, rows_ in counts.items() for n in range(rows_)], "k string, change_order bigint")
    tuning = Tuning(rows_per_task=4)
    found = maintenance.numbered_hot_keys(report, "k", tuning)
    assert rows(found) == rows(hot_keys(report, ["k"], tuning)) == {("A", 9, 3): 1, ("C", 5, 2): 1, (None, 6, 2): 1}
    assert maintenance.numbered_hot_keys(report, "k", Tuning(rows_per_task=9)).isEmpty()


def test_snapshot_diff_counts_copies(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k int, v string")
    new = spark.createDataFrame([(1, "a"), (3, "c"), (3, "c")], "k int, v string")
    got = sorted(map(tuple, maintenance.snapshot_diff(old, new).collect()))
    assert got == [("appeared", 3, "c", 2), ("disappeared", 1, "a", 1), ("disappeared", 2, "b", 1)]


def test_snapshot_diff_moves_rows_once(spark, capsys):
    old = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (None, 1, None), (2, None, "c")], "k int, n int, v string")
    new = spark.createDataFrame([(1, 1, "a"), (1, 2, "x"), (None, 1, None), (None, 1, None)], "k int, n int, v string")
    expected = {("disappeared", 1, 2, "b", 1): 1, ("appeared", 1, 2, "x", 1): 1, ("appeared", None, 1, None, 1): 1, ("disappeared", 2, None, "c", 1): 1}
    for near in (None, {"k": 1, "n": 2}):
        found = maintenance.snapshot_diff(old, new, near)
        found.explain()
        assert capsys.readouterr().out.count("Exchange ") == 1
        assert rows(found) == expected
