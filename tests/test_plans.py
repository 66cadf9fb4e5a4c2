"""Plan shape: no Cartesian products or nested loops, no Python in the reports,
and filters and column pruning reach the Parquet scans."""

from __future__ import annotations

import os

import pytest

from test_reports_small import subscriber_case

from tidemark import jobs
from tidemark.plans import subscriptions


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["orders_report", "legacy_report", "legacy_report_all_ids", "product_identity_overlap_strict"])
def test_reports_have_no_nested_loops_or_python(spark, data_dir, name):
    p = plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in p, bad


def test_identifier_filter_reaches_the_scan(spark, data_dir):
    df = jobs.instances_for_resolved_id(spark, os.path.join(data_dir, "sf0.001"), "ID_x")
    p = plan(df)
    assert "PushedFilters: [" in p and "sdp_instance_id" in p.split("PushedFilters: [", 1)[1].split("]", 1)[0]


def test_scans_read_only_needed_columns(spark, data_dir):
    p = plan(jobs.resolved_ids(spark, os.path.join(data_dir, "sf0.001")))
    schema = p.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "activation_dttm" not in schema and "sdp_instance_id" in schema


def test_reports_of_one_identifier_look_for_its_instances_only(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    p = plan(jobs.legacy_report(spark, root))
    scans = [s for s in p.split("FileScan parquet")[1:] if "related_from_dttm" in s.split("ReadSchema", 1)[1]]
    assert scans and all("unified_instance_id" in s.split("PushedFilters: [", 1)[1].split("ReadSchema", 1)[0].replace("IsNotNull(unified_instance_id)", "") for s in scans)


@pytest.mark.parametrize("few", [0, 1000])
def test_few_and_many_instances_give_the_same_rows(spark, monkeypatch, few):
    monkeypatch.setattr(subscriptions, "FEW", few)
    src = subscriber_case(spark)
    rows = lambda df: sorted(map(str, df.collect()))
    whole = subscriptions.subscriptions_report(src)
    assert rows(subscriptions.subscriptions_report(src, "ID_1")) == rows(whole.where("sdp_instance_id = 'ID_1'"))
    assert rows(subscriptions.legacy_report(src, "ID_1")) == rows(subscriptions.legacy_report_all_ids(src).where("product_offering_instance_id = 'ID_1'")) != []
    assert rows(subscriptions.legacy_report(src, "none")) == rows(subscriptions.subscriptions_report(src, "none")) == []
