"""Per-stage growth bounds of the version joins (rows made up for the test)."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.small import day, sources
from tidemark.operators.skew import INITIAL_PARTITIONS, Tuning
from tidemark.plans.subscriptions import tail_growth_hot_keys, version_tails


def rows(k, n):
    return [{"unified_instance_id": k, "component_id": 1, "related_from_dttm": day(1), "related_to_dttm": day(9)}] * n


def test_instance_that_multiplies_is_hot_from_the_stage_where_it_grows(spark):
    # instance 1: 2 products x 30 identities x 1 device x 2 terminals; instance 2: small everywhere
    src = sources(
        spark,
        product_version=rows(1, 2) + rows(2, 1),
        identity_version=rows(1, 30) + rows(2, 2),
        device_version=rows(1, 1),
        terminal_version=rows(1, 2) + rows(2, 1),
    )
    tuning = Tuning(rows_per_task=50, max_salts=8, max_hot_keys=10)
    s1, s2, s3 = [{r.unified_instance_id: (r._hot_rows, r._salts) for r in h.collect()} for h in tail_growth_hot_keys(src, tuning)]
    assert s1 == {1: (60, 2)} and s2 == {1: (60, 2)} and s3 == {1: (120, 3)}


def test_tasks_of_the_version_joins_hold_a_bounded_number_of_rows(spark):
    """With more rows, more tasks share them, whatever the session's number of shuffle partitions."""
    tables = ("product_version", "identity_version", "device_version", "terminal_version")
    versions = [r for k in range(400) for r in rows(k, 1)]
    src, changed = sources(spark, **dict.fromkeys(tables, versions)), {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1", "spark.sql.autoBroadcastJoinThreshold": "-1"
    }
    before = {k: spark.conf.get(k, None) for k in (*changed, INITIAL_PARTITIONS)}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        tails = version_tails(src, how="left", inclusive=True, by_component=True, tuning=Tuning(rows_per_partition=20))
        sizes = [r["count"] for r in tails.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert sum(sizes) == 400 and len(sizes) > 40 and max(sizes) <= 20
