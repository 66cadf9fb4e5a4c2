"""Session settings the jobs rely on, and where they keep their stored tables."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job expects: adaptive execution re-plans joins from runtime sizes
# (a broadcast happens only when the measured side is below the threshold), splits
# skewed sort-merge partitions and coalesces small ones. Timestamps are
# zone-free, and UTC keeps any zoned input stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

WAREHOUSE_CONF = "tidemark.warehouse"


def local_session(app: str = "tidemark", cores: int | str = "*", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A local session for development and tests (UI off, recommended settings on)."""
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", os.environ.get("TIDEMARK_DRIVER_MEMORY", "8g"))
    )
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    for k, v in (extra or {}).items():
        b = b.config(k, str(v))
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def warehouse(spark: SparkSession) -> str:
    """Root folder of stored reports: ``tidemark.warehouse``, else Spark's warehouse dir.

    Both name a location shared by the cluster; nothing here falls back to a
    machine-local temporary folder.
    """
    path = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, as configured in ``spark.checkpoint.dir``."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None)
