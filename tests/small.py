"""Building small source tables for tests (rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from tidemark.sources.tables import SCHEMAS, Sources, declared_schema


def day(n):
    return None if n is None else dt.datetime(2020, 1, n)


def table(spark, name, rows: list[dict]):
    cols = [c for c, _ in SCHEMAS[name]]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], declared_schema(name))


def sources(spark, **tables: list[dict]) -> Sources:
    frames = {t: table(spark, t, tables.get(t, [])) for t in SCHEMAS}
    return Sources(spark, None, frames)
