"""NULL and unknown ids give empty reports, and a value that changes its column counts as a change."""

from __future__ import annotations

import os

import pytest

from tidemark import jobs
from tidemark.plans.maintenance import changed_keys


@pytest.mark.parametrize("job", [jobs.orders_report_for_instance, jobs.subscriptions_report_for_instance])
@pytest.mark.parametrize("instance", [None, "no such id"])
def test_no_rows_without_a_known_id(spark, data_dir, job, instance):
    assert job(spark, os.path.join(data_dir, "sf0.001"), instance).isEmpty()


def test_value_moving_to_a_null_column_is_a_change(spark):
    schema = "k int, a string, b string"
    old, new = spark.createDataFrame([(1, "x", None), (2, "y", None)], schema), spark.createDataFrame([(1, None, "x"), (2, "y", None)], schema)
    assert [r._ck for r in changed_keys(old, new, "k").collect()] == [1]
