"""Each query with a DuckDB statement returns exactly the statement's rows, on the
dirty copy of the tables (NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import collections
import datetime as dt
import os
from importlib import resources

import duckdb
import pytest

from tidemark import jobs
from tidemark.plans.sql import statement
from tidemark.sources.tables import SCHEMAS, table_path

NAMES = sorted(p.name[:-4] for p in resources.files("tidemark.plans.sql").iterdir() if p.name.endswith(".sql"))


def _norm(row):
    return tuple(round(x, 9) if isinstance(x, float) else tuple(x) if isinstance(x, list) else x for x in row)


@pytest.fixture(scope="module")
def odd(data_dir):
    root = os.path.join(data_dir, "..", "odd") if not os.path.isdir(os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")
    con = duckdb.connect()
    for t in SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(root, t)}')")
    return root, con


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_statement(spark, odd, name):
    root, con = odd
    got = collections.Counter(_norm(tuple(r)) for r in getattr(jobs, name)(spark, root).collect())
    exp = collections.Counter(_norm(tuple(r)) for r in con.execute(statement(name)).fetchall())
    assert got == exp
