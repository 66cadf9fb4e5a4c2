"""Disconnection risks: known outcomes, lift over chance, and no look into the future."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from small import sources

from tidemark.plans.retention import disconnect_risk
from tidemark.sources.tables import Sources

AS_OF = dt.datetime(2024, 12, 31)


def test_share_of_a_class_and_who_is_active(spark):
    year = lambda n: dt.datetime(n, 6, 1)
    # Of 300 instances begun in 2023, 60 end within the year after 2023-12-31; the others were never active then.
    old = [{"unified_instance_id": k, "activation_dttm": year(2023), "disconnect_dttm": year(2024) if k < 60 else None} for k in range(300)]
    new = [
        {"unified_instance_id": 1000, "activation_dttm": year(2024), "disconnect_dttm": dt.datetime(2025, 12, 31)},
        {"unified_instance_id": 1001, "activation_dttm": year(2024), "disconnect_dttm": year(2025)},
        {"unified_instance_id": 1002, "activation_dttm": year(2025)},
        {"unified_instance_id": 1003},
    ]
    found = {r.unified_instance_id: r for r in disconnect_risk(sources(spark, subscriber_instance=old + new + new), AS_OF, 365).collect()}
    assert set(found) == {*range(60, 300), 1000, 1001}
    assert {k for k, r in found.items() if r.disconnected} == {1001}
    assert all(r.risk == pytest.approx(0.2) for r in found.values())
    assert disconnect_risk(sources(spark), AS_OF, 365).isEmpty()


def test_risks_rank_and_do_not_use_the_future(spark, data_dir):
    src = Sources(spark, os.path.join(data_dir, "sf0.1"))
    rows = sorted(disconnect_risk(src, AS_OF, 365).collect(), key=lambda r: (r.risk, r.unified_instance_id))
    share = lambda part: sum(r.disconnected for r in part) / len(part)
    tenth = len(rows) // 10
    assert share(rows[-tenth:]) > share(rows[:tenth])
    assert sum(r.risk for r in rows) / len(rows) == pytest.approx(share(rows), rel=0.25)

    def blind(name):
        df = src[name]
        times = [c for c, t in df.dtypes if t == "timestamp_ntz"]
        return df.withColumns({c: F.when(F.col(c) < F.lit(AS_OF).cast("timestamp_ntz"), F.col(c)) for c in times}).union(df.limit(0))

    names = ["subscriber_instance", "product_version", "terminal_version"]
    again = disconnect_risk(src.with_tables(**{n: blind(n).union(blind(n)) for n in names}), AS_OF, 365).collect()
    assert {r.unified_instance_id: r.risk for r in again} == {r.unified_instance_id: r.risk for r in rows}
