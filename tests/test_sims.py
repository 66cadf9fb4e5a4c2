"""Order history by SIM card, on small made-up rows."""

from __future__ import annotations

from small import day, sources

from tidemark.plans.orders import orders_with_sim_terms, orders_with_sims


def example(spark):
    return sources(
        spark,
        service_orders=[{"product_instance_id": p, "sigma_order_number": n, "order_date": day(n)} for p, n in (("none", 1), ("one", 2), ("two", 3), ("two", 4), (None, 5))],
        package_site=[{"product_instance_id": "two", "product_specification_id": "site", "remote_site_id": "r"}],
        package_sim=[{"product_instance_id": p, "product_specification_id": s} for p, s in (("one", "A"), ("two", "A"), ("two", "B"), ("other", "A"))],
        package_product=[
            {"product_instance_id": "one", "product_specification_id": "A", "minimum_subscription_period": 12},
            {"product_instance_id": "one", "product_specification_id": "A", "minimum_subscription_period": 24},
            {"product_instance_id": "two", "product_specification_id": "b", "minimum_subscription_period": 36},
            {"product_instance_id": "two", "product_specification_id": "B", "minimum_subscription_period": 60},
        ],
    )


def test_one_row_per_sim(spark):
    got = orders_with_sims(example(spark)).collect()
    assert sorted((r.sigma_order_number, r.product_specification_id or "", r.change_order) for r in got) == [
        (1, "", 1), (2, "A", 1), (3, "A", 1), (3, "B", 2), (4, "A", 3), (4, "B", 4), (5, "", 1)]


def test_terms_follow_the_sims_specification(spark):
    """A doubled term row repeats the SIM; a specification spelt otherwise has no term."""
    got = orders_with_sim_terms(example(spark)).collect()
    assert sorted((r.sigma_order_number, r.product_specification_id or "", r.minimum_subscription_period or 0, r.change_order) for r in got) == [
        (1, "", 0, 1), (2, "A", 12, 1), (2, "A", 24, 2), (3, "A", 0, 1), (3, "B", 60, 2), (4, "A", 0, 3), (4, "B", 60, 4), (5, "", 0, 1)]
