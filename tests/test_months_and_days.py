"""Months and whole days follow from the data alone, not from a fixed calendar or the session's time zone."""

from __future__ import annotations

import datetime as dt

from small import sources

from tidemark.operators.skew import Tuning
from tidemark.plans.activity import approx_version_duration_quantiles, plan_mix_by_month
from tidemark.plans.histories import versions_after_disconnect


def version(start, end, plan="basic", key=1):
    return {"unified_instance_id": key, "component_id": 1, "subscription_plan_name": plan, "related_from_dttm": start, "related_to_dttm": end}


def test_plan_mix_covers_the_months_in_the_table(spark):
    src = sources(spark, product_version=[
        version(dt.datetime(2027, 1, 5), dt.datetime(2027, 6, 9)),
        version(dt.datetime(2027, 5, 2), dt.datetime(9999, 12, 31), key=2),
        version(dt.datetime(2009, 12, 15), dt.datetime(2010, 1, 15), "old"),
        version(None, None, "none"),
    ])
    found = {(r.subscription_plan_name, r.month.isoformat()[:7]): r.active_instances for r in plan_mix_by_month(src).collect()}
    assert found == {**{("basic", f"2027-0{m}"): 1 + (m > 4) for m in range(1, 7)}, ("old", "2009-12"): 1, ("old", "2010-01"): 1}


def test_plan_mix_of_an_empty_table(spark):
    assert plan_mix_by_month(sources(spark)).isEmpty()


def test_days_do_not_depend_on_the_time_zone(spark):
    """The clocks in New York went forward on 14 March 2021."""
    start, end = dt.datetime(2021, 3, 14), dt.datetime(2021, 3, 15)
    src = sources(spark, product_version=[version(end, end + dt.timedelta(1)), version(start, end)], subscriber_instance=[{"unified_instance_id": 1, "disconnect_dttm": start}])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r.days_after for r in versions_after_disconnect(src).collect()] == [1]
        assert [r.p90_days for r in approx_version_duration_quantiles(src).where("history = 'product' or history = 'product_version'").collect()] == [1.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_split_limits_grow_with_the_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2000")
    try:
        assert Tuning.of(spark).max_hot_keys == 8000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
