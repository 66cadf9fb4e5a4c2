"""Repaired version histories, on made-up versions."""

from __future__ import annotations

import collections
import random

from small import day, sources

from tidemark.operators.skew import Tuning
from tidemark.plans.repair import repair_version_histories, repaired_history
from tidemark.sources.tables import SCHEMAS


def version(instance, component, start, end, plan="p"):
    return {"unified_instance_id": instance, "component_id": component, "related_from_dttm": day(start), "related_to_dttm": day(end), "subscription_plan_name": plan}


def test_repairing_twice_changes_nothing(spark):
    """Also for a chain that is split because it is long."""
    rnd, columns = random.Random(2), [c for c, _ in SCHEMAS["product_version"]]
    rows = [version(rnd.choice([1, 1, 1, 2]), 1, rnd.randint(1, 28), rnd.choice([None, *range(1, 29)]), str(k)) for k in range(200)]
    src, tuning = sources(spark, product_version=rows), Tuning.of(spark)
    once = repaired_history(src["product_version"], ["unified_instance_id"], tuning)
    assert once.count() == 200
    new = {"related_from_dttm": "start", "related_to_dttm": "end", "is_current_record": "current"}
    fixed = once.where("reason is null").selectExpr(*[f"{new.get(c, f'row.{c}')} AS {c}" for c in columns])
    twice = repaired_history(fixed, ["unified_instance_id"], tuning).selectExpr("reason", *[f"{new.get(c, f'row.{c}')} AS {c}" for c in columns])
    assert collections.Counter((None, *r) for r in fixed.collect()) == collections.Counter(map(tuple, twice.collect()))
    spans = sorted((r.unified_instance_id, r.related_from_dttm, r.related_to_dttm) for r in fixed.collect())
    assert all(a[0] != b[0] or a[2] <= b[1] for a, b in zip(spans, spans[1:], strict=False))
