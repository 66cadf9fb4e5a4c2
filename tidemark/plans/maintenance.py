"""Jobs that store tables: report refresh, staged loads, coherent samples, incremental merges.

Every stored table is a ``StoredTable``: a refresh writes a new table and
points a view at it in one step, so a failed or stopped run leaves the previous version
readable, and a rerun reaches the same content. Incremental refreshes find the
keys whose inputs changed by comparing per-key fingerprints (row count and two
independent sums of row hashes, combined map-side), recompute only those keys,
and commit the merged table as one new version.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.materialize import materialize
from tidemark.operators.skew import Tuning, fit_shuffles, hot_keys, partitions_for, salted_join
from tidemark.plans import orders as _orders
from tidemark.plans import subscriptions as _subs
from tidemark.sources.sinks import StoredTable
from tidemark.sources.tables import (
    ALL_TABLES,
    HISTORY_TABLES,
    LOOKUP_KEYS,
    ORDER_TABLES,
    SCHEMAS,
    SUBSCRIBER_TABLES,
    Sources,
    declared_schema,
    read_table,
    table_path,
)

K = "unified_instance_id"
OK = "product_instance_id"


def _summary(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small result table listing what a job stored (one row per stored table)."""
    return spark.createDataFrame(rows, schema)


# --------------------------------------------------------------------------- refresh
def refresh_reports(src: Sources, root: str) -> DataFrame:
    """Rebuild the stored orders and subscriptions reports below ``root``.

    The two reports are independent; each replacement is all-or-nothing. If one
    fails, the other is still rebuilt before the error is raised. Returns
    one row per report with the stored row and column counts.
    """
    spark = src.spark
    out, failed = [], []
    for name, build in (("orders", _orders.orders_report), ("subscriptions", _subs.subscriptions_report)):
        table = StoredTable(spark, f"{root}/{name}")
        try:
            table.replace(build(src))
        except Exception as error:
            error.add_note(f"while rebuilding the {name} report")
            failed.append(error)
            continue
        stored = table.read()
        out.append((name, stored.count(), len(stored.columns)))
    if failed:
        raise ExceptionGroup("reports not rebuilt", failed)
    return _summary(spark, out, "report string, row_count bigint, column_count bigint")


# --------------------------------------------------------------------------- staged load
def source_snapshot_load(spark: SparkSession, raw_root: str, staging_root: str) -> DataFrame:
    """Check, stage and count the twelve raw sources.

    Every table's declared columns and types are checked before anything is
    written, so a bad source fails the whole load. A looked-up table's rows with a
    NULL join key are set aside (no report can use them), and all other rows are
    staged unchanged. Each staged or set-aside table replaces its previous version.
    """
    frames = {t: read_table(spark, raw_root, t) for t in ALL_TABLES}
    out = []
    for t in ALL_TABLES:
        df = frames[t]
        key = LOOKUP_KEYS.get(t)
        if key is None:
            staged, aside = df, df.where(F.lit(False))
        else:
            staged, aside = df.where(F.col(key).isNotNull()), df.where(F.col(key).isNull())
        st = StoredTable(spark, f"{staging_root}/staged/{t}")
        st.replace(staged)
        at = StoredTable(spark, f"{staging_root}/set_aside/{t}")
        at.replace(aside.select(F.lit(t).alias("table_name"), *df.columns))
        n_staged, n_aside = st.read().count(), at.read().count()
        out.append((t, n_staged + n_aside, n_staged, n_aside))
    return _summary(spark, out, "table_name string, rows_read bigint, rows_staged bigint, rows_set_aside bigint")


def staged_sources(spark: SparkSession, staging_root: str) -> Sources:
    """The staged tables, as sources for the reports."""
    return Sources(spark, None, {t: StoredTable(spark, f"{staging_root}/staged/{t}").read() for t in ALL_TABLES})


# --------------------------------------------------------------------------- coherent sample
def consistent_instance_sample(src: Sources, fraction: float, out_root: str, accuracy: int = 100_000) -> DataFrame:
    """Store a subset holding about ``fraction`` of the instances, with all their rows in every table.

    An instance is kept when a hash of its id falls at or below the fraction's
    quantile of all instance hashes, so the choice is a row-local test that every
    table applies without a join, and it is the same instance set everywhere.
    Accounts and site-master rows are kept when a kept instance or site row
    refers to them.
    """
    spark = src.spark
    h = F.xxhash64(F.col(K))
    if fraction >= 1:
        keep = F.lit(True)
    else:
        ids = src.cols("subscriber_instance", K).distinct().select(h.alias("_h"))
        cut = ids.agg(F.percentile_approx("_h", float(fraction), accuracy)).first()[0]
        keep = F.lit(False) if cut is None else (h <= F.lit(cut))
    kept: dict[str, DataFrame] = {}
    for t in ("subscriber_instance", "subscriber_site", "product_version", "identity_version", "device_version", "terminal_version"):
        kept[t] = src[t].where(keep)
    accounts = kept["subscriber_instance"].select(F.col("provisioning_account_id").alias("_a")).where(F.col("_a").isNotNull()).distinct()
    acc = src["subscriber_account"]
    kept["subscriber_account"] = acc.join(accounts, acc["provisioning_account_id"] == accounts["_a"], "left_semi")
    sites = kept["subscriber_site"].select(F.col("site_id").alias("_s")).where(F.col("_s").isNotNull()).distinct()
    sm = src["site_master"]
    kept["site_master"] = sm.join(sites, sm["cmd_site_id"] == sites["_s"], "left_semi")
    out = []
    for t in SUBSCRIBER_TABLES:
        vt = StoredTable(spark, f"{out_root}/{t}")
        vt.replace(kept[t])
        out.append((t, vt.read().count()))
    return _summary(spark, out, "table_name string, rows_kept bigint")


# --------------------------------------------------------------------------- change detection
def key_fingerprints(df: DataFrame, key: str) -> DataFrame:
    """Per key: row count and two sums of independent row hashes (order-insensitive).

    Spark's hashes pass over NULLs, so the NULL flags are hashed as well: a value that moves to
    a neighbouring column changes the row.
    """
    cols = [c for name in df.columns for c in (F.col(name), F.col(name).isNull())]
    return df.groupBy(F.col(key).alias("_fk")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.hash(*cols).cast("long")).alias("_h2"),
    )


def changed_keys(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Keys (column ``_ck``; NULL counts as a key) whose multiset of rows differs between two states."""
    a, b = key_fingerprints(old, key), key_fingerprints(new, key)
    j = a.join(b, a["_fk"].eqNullSafe(b["_fk"]), "full")
    same = a["_n"].eqNullSafe(b["_n"]) & a["_h1"].eqNullSafe(b["_h1"]) & a["_h2"].eqNullSafe(b["_h2"])
    seen_both = a["_n"].isNotNull() & b["_n"].isNotNull()
    return j.where(~(seen_both & same)).select(F.coalesce(a["_fk"], b["_fk"]).alias("_ck"))


def numbered_hot_keys(report: DataFrame, key: str, tuning: Tuning) -> DataFrame:
    """``hot_keys`` of a stored report, whose ``change_order`` numbers the rows of each key from 1.

    Only keys with many rows have high numbers, so the scan passes over files without any. The first row beyond ``rows_per_task``
    stands for those before it.
    """
    number, limit = F.col("change_order"), tuning.rows_per_task
    return hot_keys(report.where(number > limit), [key], tuning, weight=F.when(number == limit + 1, limit + 1).otherwise(1))


def _merge(table: StoredTable, key: str, changed: DataFrame, recomputed: DataFrame, **info) -> int | None:
    """Replace the rows of changed keys in one commit; returns the version's number, or None when nothing changed."""
    if changed.limit(1).count() == 0:
        return None
    current = table.read()
    hot = numbered_hot_keys(current, key, Tuning.of(current.sparkSession))
    keep = salted_join(current, changed, [(key, "_ck")], "left_anti", hot=hot, null_safe=True)
    merged = keep.unionByName(recomputed.select(*current.columns))
    return table.replace(merged, **info)


def orders_report_incremental(previous: Sources, current: Sources, table_path_: str) -> DataFrame:
    """Bring the stored orders report from the previous inputs to the current ones.

    Stores the previous report first when the table does not exist yet. Product
    instances whose orders, offering, customer or site rows changed are
    recomputed and merged in one commit; the others keep their stored rows.
    Returns the stored report.
    """
    spark = current.spark
    table = StoredTable(spark, table_path_)
    if not table.exists():
        table.replace(_orders.orders_report(previous))
    parts = []
    for t in ORDER_TABLES:
        cols = [c for c, _ in SCHEMAS[t]]
        parts.append(changed_keys(previous.cols(t, *cols), current.cols(t, *cols), OK))
    changed = materialize(reduce(DataFrame.unionByName, parts).distinct())
    orders = current.cols("service_orders", *_orders.ORDER_COLUMNS)
    hot = hot_keys(orders.select(OK), [OK], Tuning.of(spark))
    affected = materialize(salted_join(orders, changed, [(OK, "_ck")], "left_semi", hot=hot, null_safe=True))
    keys = changed.select(F.col("_ck").alias("_only_k"))
    rebuilt = _orders.orders_with_lookups(current, affected, keys=keys).select(
        OK, "sigma_order_number", "order_type", F.col("order_subtype").alias("modify_order_type"), "order_date",
        *_orders.LOOKUP_COLUMNS, "change_order",
    )
    _merge(table, OK, changed, rebuilt)
    return table.read()


def affected_instances(previous: Sources, current: Sources) -> DataFrame:
    """Instances (column ``_ck``) whose report rows may change between two input states."""
    parts = []
    for t in ("subscriber_instance", "subscriber_site", "product_version", "identity_version", "device_version", "terminal_version"):
        cols = [c for c, _ in SCHEMAS[t]]
        parts.append(changed_keys(previous.cols(t, *cols), current.cols(t, *cols), K))
    # accounts and site-master rows reach instances through the instance and site rows
    acct = changed_keys(previous["subscriber_account"], current["subscriber_account"], "provisioning_account_id")
    for state in (previous, current):
        inst = state.cols("subscriber_instance", K, "provisioning_account_id")
        hot = hot_keys(inst, ["provisioning_account_id"], Tuning.of(state.spark))
        parts.append(salted_join(inst, acct, [("provisioning_account_id", "_ck")], "left_semi", hot=hot).select(F.col(K).alias("_ck")))
    master = changed_keys(previous["site_master"], current["site_master"], "cmd_site_id")
    for state in (previous, current):
        site = state.cols("subscriber_site", K, "site_id")
        parts.append(site.join(master, site["site_id"] == master["_ck"], "left_semi").select(F.col(K).alias("_ck")))
    return reduce(DataFrame.unionByName, parts).where(F.col("_ck").isNotNull()).distinct()


def subscriptions_report_incremental(previous: Sources, current: Sources, table_path_: str) -> DataFrame:
    """Bring the stored subscriptions report from the previous inputs to the current ones.

    Instances touched through any of the eight sources are recomputed and merged
    in one commit. Returns the stored report.
    """
    spark = current.spark
    fit_shuffles(spark, current.rows(*HISTORY_TABLES.values()), Tuning.of(spark))
    table = StoredTable(spark, table_path_)
    if not table.exists():
        table.replace(_subs.subscriptions_report(previous))
    changed = materialize(affected_instances(previous, current))
    inst = current.cols("subscriber_instance", *_subs.INSTANCE_COLUMNS)
    touched = materialize(inst.join(changed, inst[K] == changed["_ck"], "left_semi"))
    rebuilt = _subs.subscriptions_report(current, instances=touched)
    _merge(table, K, changed, rebuilt)
    return table.read()


def snapshot_diff(old: DataFrame, new: DataFrame, near: Mapping[str, int] | None = None) -> DataFrame:
    """Rows that appeared in or disappeared from a stored table between two versions.

    Rows compare whole (NULL equals NULL) as multisets: ``change`` is
    ``appeared`` or ``disappeared`` and ``copies`` how many more copies the newer
    (or older) version holds.

    Both versions move once, together. ``near`` names columns by which stored rows lie in order, each with a step (1: every value is its own): rows
    in the same steps move side by side, so that what they repeat is compressed. Small steps in one of them keep
    a frequent value of another out of one task.
    """
    cols = old.columns
    both = old.withColumn("_d", F.lit(-1).cast("long")).unionByName(new.select(*cols, F.lit(1).cast("long").alias("_d")))
    steps = [f"_step_{c}" for c in near or {}]
    if near:
        both = both.withColumns({s: F.floor(F.col(c) / n) if n > 1 else F.col(c) for s, (c, n) in zip(steps, near.items(), strict=True)})
        partitions = partitions_for(old.sparkSession, both.count(), Tuning.of(old.sparkSession))
        both = both.repartition(partitions, *steps) if partitions else both.repartition(*steps)
    out = both.groupBy(*steps, *cols).agg(F.sum("_d").alias("_d")).where(F.col("_d") != 0)
    return out.select(
        F.when(F.col("_d") > 0, "appeared").otherwise("disappeared").alias("change"),
        *cols, F.abs("_d").cast("long").alias("copies"),
    )


def report_snapshot_diff(table_path_: str, spark: SparkSession, older_seq: int, newer_seq: int | None = None) -> DataFrame:
    """Change log between two committed versions of a stored report (by commit sequence)."""
    t = StoredTable(spark, table_path_)
    old, new = t.read_version(older_seq), t.read_version(newer_seq) if newer_seq else t.read()
    # reports hold the changes of an entity one after the other
    key = next((k for k in (K, OK) if {k, "change_order"} <= {*old.columns}), None)
    return snapshot_diff(old, new, {key: 1, "change_order": 1000} if key else None)
