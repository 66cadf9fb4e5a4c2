"""Estimates stay within their stated error of the exact values."""

from __future__ import annotations

import os

import duckdb

from tidemark.plans import activity
from tidemark.sources.tables import Sources, table_path


def test_distinct_identities_per_account_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r.provisioning_account_id: (r.est_identities, r.est_instances)
           for r in activity.approx_distinct_identities_per_account(Sources(spark, root)).collect()}
    con = duckdb.connect()
    exact = con.execute(f"""
        SELECT i.provisioning_account_id, count(DISTINCT v.network_identity), count(DISTINCT v.unified_instance_id)
        FROM read_parquet('{table_path(root, 'identity_version')}') AS v
        JOIN (SELECT DISTINCT unified_instance_id, provisioning_account_id
              FROM read_parquet('{table_path(root, 'subscriber_instance')}')) AS i USING (unified_instance_id)
        WHERE v.network_identity IS NOT NULL GROUP BY 1""").fetchall()
    assert len(exact) == len(got)
    for acct, ids, insts in exact:
        e_ids, e_insts = got[acct]
        assert abs(e_ids - ids) <= 0.05 * ids
        assert abs(e_insts - insts) <= 0.05 * insts


def test_duration_quantiles_within_two_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r.history: r for r in activity.approx_version_duration_quantiles(Sources(spark, root)).collect()}
    con = duckdb.connect()
    for history, table in (("product", "product_version"), ("identity", "identity_version"),
                           ("device", "device_version"), ("terminal", "terminal_version")):
        d = [r[0] for r in con.execute(f"""
            SELECT abs(epoch_us(related_to_dttm) - epoch_us(related_from_dttm)) / 86400000000.0
            FROM read_parquet('{table_path(root, table)}')
            WHERE related_from_dttm IS NOT NULL AND related_to_dttm IS NOT NULL
              AND related_to_dttm < TIMESTAMP '9999-01-01'""").fetchall()]
        d.sort()
        n = len(d)
        assert got[history].rows_used == n
        for q, est in ((0.5, got[history].p50_days), (0.9, got[history].p90_days)):
            exact = next(x for i, x in enumerate(d) if i + 1 >= q * n)
            assert abs(est - exact) <= 0.02 * abs(exact)
