"""Cutting lineage at expensive intermediate results.

A job that reuses an expensive intermediate (the version joins of the
subscription report, an iteration of a graph algorithm) writes it once to the
cluster's shared checkpoint folder (``spark.checkpoint.dir``). Later passes read
the stored copy, and a lost executor does not send Spark back through the joins.
When the session names no checkpoint folder, one is set below the shared
warehouse folder (see ``session.warehouse``).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tidemark.session import checkpoint_dir, warehouse


def ensure_checkpoint_dir(spark) -> str:
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    d = checkpoint_dir(spark) or f"{warehouse(spark)}/_checkpoints"
    sc.setCheckpointDir(d)
    return d


@contextmanager
def shuffles_freed(spark) -> Iterator[None]:
    """Queries run inside remove their shuffle files as they end, not when the session next collects garbage.

    For queries whose result is stored: nothing reads their shuffles again. A long job then needs disk for one step at a time.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def materialize(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    with shuffles_freed(df.sparkSession):
        return df.checkpoint(eager=True)
