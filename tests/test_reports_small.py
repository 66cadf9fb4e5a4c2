"""The three reports on hand-worked inputs (rows made up for the tests)."""

from __future__ import annotations

from small import day, sources

from tidemark.operators.skew import Tuning
from tidemark.plans.orders import orders_report
from tidemark.plans.subscriptions import legacy_report, subscriptions_report
from tidemark.sources.tables import ORDER_TABLES, Sources


def subscriber_case(spark):
    return sources(
        spark,
        subscriber_instance=[
            {"unified_instance_id": 1, "provisioning_account_id": 7, "sdp_instance_id": "ID_1", "instance_name": "one"},
            {"unified_instance_id": 2, "sdp_instance_id": "ID_2", "peoplesoft_instance_id": "ID_1"},
        ],
        subscriber_site=[{"unified_instance_id": 1, "site_id": 100, "site_name": "S"}],
        subscriber_account=[{"provisioning_account_id": 7, "customer_cle_name": "Acme"}],
        site_master=[{"cmd_site_id": 100, "account_number": "0001"}],
        product_version=[
            {"unified_instance_id": 1, "component_id": 1, "component_name": "GX", "subscription_plan_name": "P",
             "related_from_dttm": day(1), "related_to_dttm": day(10), "is_current_record": False},
            {"unified_instance_id": 1, "component_id": 1, "component_name": "OTHER", "subscription_plan_name": "P",
             "related_from_dttm": day(10), "related_to_dttm": day(20), "is_current_record": True},
        ],
        identity_version=[
            {"unified_instance_id": 1, "component_id": 1, "network_identity": "i1", "msisdn_usage": "OTHER",
             "related_from_dttm": day(1), "related_to_dttm": day(10), "is_current_record": False},
            {"unified_instance_id": 1, "component_id": 2, "network_identity": "i2", "msisdn_usage": "GX",
             "related_from_dttm": day(12), "related_to_dttm": day(20), "is_current_record": True},
        ],
        device_version=[
            {"unified_instance_id": 1, "component_id": 1, "nsd_type": "d1", "related_from_dttm": day(1),
             "related_to_dttm": day(20), "is_current_record": True},
        ],
        terminal_version=[
            {"unified_instance_id": 1, "terminal_provisioning_key": "t1", "terminal_network": "OTHER",
             "related_from_dttm": day(2), "related_to_dttm": day(11), "is_current_record": False},
            {"unified_instance_id": 1, "terminal_provisioning_key": "t2", "terminal_network": None,
             "related_from_dttm": day(11), "related_to_dttm": day(20), "is_current_record": True},
            {"unified_instance_id": 2, "terminal_provisioning_key": "t3", "terminal_network": "GX",
             "related_from_dttm": day(1), "related_to_dttm": day(20), "is_current_record": True},
        ],
    )


def test_subscriptions_report_hand_worked(spark):
    out = subscriptions_report(subscriber_case(spark)).collect()
    got = sorted(
        (r.unified_instance_id, r.product_related_from_dttm, r.network_identity, r.nsd_type, r.terminal_provisioning_key,
         r.gx_flag, r.is_latest, r.change_order)
        for r in out
    )
    assert got == [
        (1, day(1), "i1", "d1", "t1", True, False, 1),
        (1, day(10), "i1", "d1", "t1", False, False, 2),
        (1, day(10), "i1", "d1", "t2", False, True, 3),
        (2, None, None, None, None, False, None, 1),
    ]
    assert len(out[0]) == 29
    assert all(r.sap_site_id == "0001" and r.customer_cle_name == "Acme" for r in out if r.unified_instance_id == 1)


def test_legacy_report_hand_worked(spark):
    src = subscriber_case(spark)
    got = sorted(
        (r.created_date_time, r.imsi, r.terminal_provisioning_key, r.is_latest, r.is_current_record__c, r.gx_flag)
        for r in legacy_report(src, "ID_1").collect()
    )
    assert got == [
        (day(1), "i1", "t1", False, False, True),
        (day(10), "i2", "t1", False, False, True),
        (day(10), "i2", "t2", True, True, True),
    ]
    # instance 2 has no site, so its id gives nothing; its fallback id is hidden by its primary id
    assert legacy_report(src, "ID_2").count() == 0


def test_orders_report_hand_worked(spark):
    src = sources(
        spark,
        service_orders=[
            {"product_instance_id": "A", "sigma_order_number": 1, "order_date": day(5)},
            {"product_instance_id": "A", "sigma_order_number": 2, "order_date": day(9)},
            {"product_instance_id": "A", "sigma_order_number": 3, "order_date": None},
            {"product_instance_id": "B", "sigma_order_number": 4, "order_date": day(1)},
            {"product_instance_id": None, "sigma_order_number": 5, "order_date": day(2)},
            {"product_instance_id": None, "sigma_order_number": 6, "order_date": day(3)},
        ],
        package_site=[
            {"product_instance_id": "A", "remote_site_id": "s1"},
            {"product_instance_id": "A", "remote_site_id": "s2"},
        ],
    )
    got = sorted(
        ((r.product_instance_id or ""), r.change_order, r.sigma_order_number, r.remote_site_id)
        for r in orders_report(src).collect()
    )
    assert got == [
        ("", 1, 5, None), ("", 2, 6, None),
        ("A", 1, 3, "s1"), ("A", 2, 3, "s2"), ("A", 3, 1, "s1"), ("A", 4, 1, "s2"), ("A", 5, 2, "s1"), ("A", 6, 2, "s2"),
        ("B", 1, 4, None),
    ]


def uneven_orders(spark):
    """One busy instance, some with lookups or orders only, orders without an instance, and rows that come twice."""
    orders = [{"product_instance_id": k, "sigma_order_number": n, "order_date": day(n % 9 + 1) if n % 4 else None}
              for n, k in enumerate(["A"] * 12 + [None] * 7 + ["B", "B", "C"])]
    sites = [{"product_instance_id": k, "remote_site_id": f"s{n}"} for n, k in enumerate(["A", "A", "A", "B", "D", None])]
    return sources(
        spark, service_orders=orders + orders[:14], package_site=sites + sites[:1],
        package_customer=[{"product_instance_id": "A", "customer_folder": f"c{n}"} for n in range(4)],
        offering_instance=[{"product_instance_id": "C", "product_offering_id": None}],
    )


def test_orders_report_is_the_same_however_instances_are_split(spark):
    src = uneven_orders(spark)
    whole, split = (sorted(map(str, orders_report(src, tuning=Tuning(rows_per_task=n)).collect())) for n in (10**6, 3))
    # A: 24 orders with 4 x 4 lookup combinations
    assert whole == split and len(whole) == 24 * 16 + 9 + 2 + 1


def test_orders_report_reads_each_table_once_after_counting(spark, scratch):
    src = uneven_orders(spark)
    for t in ORDER_TABLES:
        src[t].write.parquet(f"{scratch}/{t}.parquet")
    plan = orders_report(Sources(spark, scratch), tuning=Tuning())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == len(ORDER_TABLES)


def test_extra_source_column_changes_nothing(spark):
    src = subscriber_case(spark)
    wider = src.with_tables(product_version=src["product_version"].withColumn("unused", src["product_version"]["component_id"] * 2))
    a = sorted(map(tuple, subscriptions_report(src).collect()), key=str)
    b = sorted(map(tuple, subscriptions_report(wider).collect()), key=str)
    assert a == b
