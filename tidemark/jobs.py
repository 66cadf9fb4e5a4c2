"""One entry point per query: ``job(spark, root) -> DataFrame``.

``root`` is the folder that holds the raw sources as ``<table>.parquet``. Each
job reads what it needs, applies the documented default parameters, and returns
a DataFrame. Jobs that store tables, the orders and subscriptions reports among them, write
below ``session.warehouse(spark)`` and return what is stored; the others only read.
"""

from __future__ import annotations

import datetime as _dt
import hashlib as _hashlib

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import activity as _act
from tidemark.plans import histories as _hist
from tidemark.plans import identifiers as _ids
from tidemark.plans import maintenance as _maint
from tidemark.plans import order_views as _ov
from tidemark.plans import orders as _orders
from tidemark.plans import quality as _q
from tidemark.plans import repair as _repair
from tidemark.plans import retention as _ret
from tidemark.plans import subscriptions as _subs
from tidemark.plans import timelines as _lines
from tidemark.session import warehouse as _warehouse
from tidemark.sources.sinks import replace_table as _replace_table
from tidemark.sources.tables import Sources

# Example identifier used when a single-identifier job is run without one: the
# fleet-wide product instance, which has orders and GX history.
EXAMPLE_ID = "ID_v3k8q1m0zt"
# Example moment and renewal window for the snapshot and contract-end jobs.
EXAMPLE_MOMENT = _dt.datetime(2021, 1, 1)
EXAMPLE_WINDOW = (_dt.date(2025, 1, 1), _dt.date(2025, 12, 31))


def orders_report(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored orders report: every service order with its offering, customer and site, numbered in time per product instance."""
    return _replaced(spark, root, "orders", _orders.orders_report(Sources(spark, root)))


def orders_report_for_instance(spark: SparkSession, root: str, instance_id: str = EXAMPLE_ID) -> DataFrame:
    """Store the order history of one product instance, numbered as in the full report; none for a NULL id."""
    report = _orders.orders_report(Sources(spark, root), instance_id=instance_id)
    return _replaced(spark, root, "orders-of-instance", report if instance_id is not None else report.limit(0))


def orders_with_sims(spark: SparkSession, root: str) -> DataFrame:
    """The order history with one row per SIM card, giving the SIM's specification."""
    return _orders.orders_with_sims(Sources(spark, root))


def orders_with_sim_terms(spark: SparkSession, root: str) -> DataFrame:
    """The order history with one row per SIM card and the minimum subscription period of its specification."""
    return _orders.orders_with_sim_terms(Sources(spark, root))


def subscriptions_report(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored subscriptions report: every subscriber instance with its lookups and overlapping version history, flagged and numbered."""
    return _replaced(spark, root, "subscriptions", _subs.subscriptions_report(Sources(spark, root)))


def subscriptions_report_for_instance(spark: SparkSession, root: str, sdp_instance_id: str = EXAMPLE_ID) -> DataFrame:
    """Store the subscription history of the instances with one primary id (no fallback), numbered on its own; none for a NULL id."""
    report = _subs.subscriptions_report(Sources(spark, root), sdp_instance_id=sdp_instance_id)
    return _replaced(spark, root, "subscriptions-of-instance", report if sdp_instance_id is not None else report.limit(0))


def legacy_report(spark: SparkSession, root: str, instance_id: str = EXAMPLE_ID) -> DataFrame:
    """The legacy GX history of the instances whose resolved id equals ``instance_id``."""
    return _subs.legacy_report(Sources(spark, root), instance_id)


def legacy_report_all_ids(spark: SparkSession, root: str) -> DataFrame:
    """The legacy GX history of every instance in one pass."""
    return _subs.legacy_report_all_ids(Sources(spark, root))


def legacy_report_for_ids(spark: SparkSession, root: str, ids: list[str] | None = None) -> DataFrame:
    """The legacy GX history for a list of resolved ids in one pass."""
    ids = ids if ids is not None else [EXAMPLE_ID, "ID_002h4pj7mk", EXAMPLE_ID]
    return _subs.legacy_report_for_ids(Sources(spark, root), ids)


# ---------------------------------------------------------------- histories
def product_identity_overlap_strict(spark: SparkSession, root: str) -> DataFrame:
    """Product and identity versions of one instance whose periods overlap strictly (legacy rule)."""
    return _hist.version_pairs(Sources(spark, root), "identity", inclusive=False, by_component=False)


def product_identity_overlap_by_component(spark: SparkSession, root: str) -> DataFrame:
    """Product and identity versions of one instance and component that overlap or touch (subscription rule)."""
    return _hist.version_pairs(Sources(spark, root), "identity", inclusive=True, by_component=True)


def product_device_overlap_strict(spark: SparkSession, root: str) -> DataFrame:
    """Product and device versions of one instance whose periods overlap strictly (legacy rule)."""
    return _hist.version_pairs(Sources(spark, root), "device", inclusive=False, by_component=False)


def product_device_overlap_by_component(spark: SparkSession, root: str) -> DataFrame:
    """Product and device versions of one instance and component that overlap or touch (subscription rule)."""
    return _hist.version_pairs(Sources(spark, root), "device", inclusive=True, by_component=True)


def product_terminal_overlap_strict(spark: SparkSession, root: str) -> DataFrame:
    """Product and terminal versions of one instance whose periods overlap strictly (legacy rule)."""
    return _hist.version_pairs(Sources(spark, root), "terminal", inclusive=False, by_component=False)


def product_terminal_overlap_inclusive(spark: SparkSession, root: str) -> DataFrame:
    """Product and terminal versions of one instance that overlap or touch (subscription rule)."""
    return _hist.version_pairs(Sources(spark, root), "terminal", inclusive=True, by_component=False)


def aligned_versions_strict(spark: SparkSession, root: str) -> DataFrame:
    """Every product version with the strictly overlapping identity, device and terminal versions, flagged."""
    return _hist.aligned_versions_strict(Sources(spark, root))


def current_configuration(spark: SparkSession, root: str) -> DataFrame:
    """Per instance, the aligned version combinations whose four versions are all current."""
    return _hist.current_configuration(Sources(spark, root))


def overlap_rule_differences(spark: SparkSession, root: str) -> DataFrame:
    """Version pairs the inclusive rule matches and the strict rule does not, per history table."""
    return _hist.overlap_rule_differences(Sources(spark, root))


def product_expansion(spark: SparkSession, root: str) -> DataFrame:
    """Each instance with every one of its product versions, NULL-filled when it has none."""
    return _hist.product_expansion(Sources(spark, root))


def instance_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each instance with its site, account and site-master number, keeping partial matches."""
    return _hist.instance_profile(Sources(spark, root))


def instance_profile_inner(spark: SparkSession, root: str) -> DataFrame:
    """Instances whose site, account and site-master rows are all present."""
    return _hist.instance_profile(Sources(spark, root), inner=True)


def subscriptions_active_at(spark: SparkSession, root: str, ts: _dt.datetime = EXAMPLE_MOMENT) -> DataFrame:
    """Every instance with the versions in force at one moment."""
    return _hist.subscriptions_active_at(Sources(spark, root), ts)


def history_period_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Version rows with NULL bounds or reversed or zero-length periods."""
    return _hist.history_period_anomalies(Sources(spark, root))


def version_chain_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Version chains holding versions whose periods overlap, with how many pairs do."""
    return _hist.version_chain_overlaps(Sources(spark, root))


def current_flag_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Version chains whose current flags do not mark exactly one version."""
    return _hist.current_flag_conflicts(Sources(spark, root))


def orphan_history_rows(spark: SparkSession, root: str) -> DataFrame:
    """Site and version rows that no report can attach to an instance (or component)."""
    return _hist.orphan_history_rows(Sources(spark, root))


def versions_after_disconnect(spark: SparkSession, root: str) -> DataFrame:
    """Version rows that start after their instance was disconnected."""
    return _hist.versions_after_disconnect(Sources(spark, root))


def subscription_plan_changes(spark: SparkSession, root: str) -> DataFrame:
    """Plan migrations along each product version chain."""
    return _hist.subscription_plan_changes(Sources(spark, root))


# ---------------------------------------------------------------- identifiers
def resolved_ids(spark: SparkSession, root: str) -> DataFrame:
    """The resolved external id of each instance: its primary id, else its fallback id."""
    return _ids.resolved_ids(Sources(spark, root))


def instances_for_resolved_id(spark: SparkSession, root: str, value: str | None = EXAMPLE_ID) -> DataFrame:
    """The instances whose resolved id equals ``value``."""
    return _ids.instances_for_resolved_id(Sources(spark, root), value)


def resolved_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Resolved ids shared by two or more instances."""
    return _ids.resolved_id_collisions(Sources(spark, root))


def shadowed_fallback_ids(spark: SparkSession, root: str) -> DataFrame:
    """Fallback ids a single-id lookup cannot reach, because their instance has a primary id."""
    return _ids.shadowed_fallback_ids(Sources(spark, root))


def blank_or_empty_ids(spark: SparkSession, root: str) -> DataFrame:
    """Id values that are empty or carry leading or trailing white space."""
    return _ids.blank_or_empty_ids(Sources(spark, root))


def resolved_id_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Instances linked, directly or through a chain, by sharing an external id string."""
    return _ids.resolved_id_clusters(Sources(spark, root))


# ---------------------------------------------------------------- activity
def monthly_active_instances(spark: SparkSession, root: str) -> DataFrame:
    """Instances with a product version in force per month, and those with a GX one."""
    return _act.monthly_active_instances(Sources(spark, root))


def approx_monthly_active_identities(spark: SparkSession, root: str) -> DataFrame:
    """Network identities in force per month."""
    return _act.approx_monthly_active_identities(Sources(spark, root))


def active_service_periods(spark: SparkSession, root: str) -> DataFrame:
    """Per instance, the maximal continuous periods covered by its product versions."""
    return _act.active_service_periods(Sources(spark, root))


def identity_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Network identities held by two or more instances, with each instance's span."""
    return _act.identity_reuse(Sources(spark, root))


def terminal_moves(spark: SparkSession, root: str) -> DataFrame:
    """Terminals used by two or more instances, in the order the instances first used them."""
    return _act.terminal_moves(Sources(spark, root))


def tail_number_history(spark: SparkSession, root: str) -> DataFrame:
    """Per aircraft tail number, the instances it carried, in order of activation."""
    return _act.tail_number_history(Sources(spark, root))


def plan_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per subscription plan and month, the instances with a version of that plan in force."""
    return _act.plan_mix_by_month(Sources(spark, root))


def account_churn_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per account and month, the instances activated and disconnected."""
    return _act.account_churn_by_month(Sources(spark, root))


def terminal_gaps_in_service(spark: SparkSession, root: str) -> DataFrame:
    """Per instance, stretches of product coverage with no terminal version in force."""
    return _act.terminal_gaps_in_service(Sources(spark, root))


def linked_instance_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Instances connected through shared network identities or moved terminals."""
    return _act.linked_instance_clusters(Sources(spark, root))


def approx_distinct_identities_per_account(spark: SparkSession, root: str) -> DataFrame:
    """Distinct network identities and instances per account over the whole history."""
    return _act.approx_distinct_identities_per_account(Sources(spark, root))


def approx_version_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of version lengths in days, per history table."""
    return _act.approx_version_duration_quantiles(Sources(spark, root))


def upcoming_contract_ends(spark: SparkSession, root: str, start: _dt.date = EXAMPLE_WINDOW[0],
                           end: _dt.date = EXAMPLE_WINDOW[1]) -> DataFrame:
    """Current product versions whose subscription or recommitment end falls in a window."""
    return _act.upcoming_contract_ends(Sources(spark, root), start, end)


# ---------------------------------------------------------------- orders views
def order_counts_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders per calendar month and order type."""
    return _ov.order_counts_by_month(Sources(spark, root))


def latest_order_per_instance(spark: SparkSession, root: str) -> DataFrame:
    """The most recent order of each product instance, with its lookups."""
    return _ov.latest_order_per_instance(Sources(spark, root))


def orders_with_subscriber_instance(spark: SparkSession, root: str) -> DataFrame:
    """Each order with the subscriber instance that carries its product instance id."""
    return _ov.orders_with_subscriber_instance(Sources(spark, root))


def order_subscription_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the order history and of subscriber instances, matched, with where each occurs."""
    return _ov.order_subscription_reconciliation(Sources(spark, root))


def order_subscription_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per product instance, its orders interleaved with its product version changes in time."""
    return _ov.order_subscription_timeline(Sources(spark, root))


# ---------------------------------------------------------------- quality and sizing
def duplicate_source_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per source table, total rows, distinct rows and extra copies."""
    return _q.duplicate_source_rows(Sources(spark, root))


def dimension_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Lookup keys that occur more than once where the reports expect one row per key."""
    return _q.dimension_key_duplicates(Sources(spark, root))


def report_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per report and lookup, how many driving rows find no match."""
    return _q.report_coverage(Sources(spark, root))


def network_label_variants(spark: SparkSession, root: str) -> DataFrame:
    """Label values that read as GX after trimming and case folding but fail the exact match."""
    return _q.network_label_variants(Sources(spark, root))


def report_fanout_by_instance(spark: SparkSession, root: str) -> DataFrame:
    """Per instance, product versions, subscription report rows and unfiltered legacy rows."""
    return _q.report_fanout_by_instance(Sources(spark, root))


def heaviest_report_keys(spark: SparkSession, root: str) -> DataFrame:
    """The keys with the most rows in each report, to plan for skew."""
    return _q.heaviest_report_keys(Sources(spark, root))


def gx_instances_per_account(spark: SparkSession, root: str) -> DataFrame:
    """Per account, its instances and how many have a GX-flagged report row."""
    return _q.gx_instances_per_account(Sources(spark, root))


def missing_from_legacy_report(spark: SparkSession, root: str) -> DataFrame:
    """Per instance, the first requirement of the legacy report that keeps it out."""
    return _q.missing_from_legacy_report(Sources(spark, root))


def legacy_vs_subscriptions_diff(spark: SparkSession, root: str, instance_id: str = EXAMPLE_ID) -> DataFrame:
    """For one resolved id, version combinations one report returns more often than the other."""
    return _q.legacy_vs_subscriptions_diff(Sources(spark, root), instance_id)


# ---------------------------------------------------------------- timelines and terms
def order_fulfilment(spark: SparkSession, root: str) -> DataFrame:
    """For every order, the first change of its subscription that follows it, and the days it took."""
    return _lines.order_fulfilment(Sources(spark, root))


def configuration_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per instance, successive periods with one unchanging set of plans, identities, devices and terminals."""
    return _lines.configuration_timeline(Sources(spark, root))


def simultaneous_use(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which one identity or terminal is in force under several instances."""
    return _lines.simultaneous_use(Sources(spark, root))


def identity_churn_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Per account and month, network identities first seen and last seen."""
    return _lines.identity_churn_by_account(Sources(spark, root))


def disconnect_risk(spark: SparkSession, root: str, as_of: _dt.datetime = _dt.datetime(2024, 12, 31), days: int = 365) -> DataFrame:
    """How likely each instance active at ``as_of`` is to be disconnected within ``days``, learned from earlier years."""
    return _ret.disconnect_risk(Sources(spark, root), as_of, days)


def minimum_term_status(spark: SparkSession, root: str) -> DataFrame:
    """When each instance's minimum subscription period ends, and the days owed at disconnection."""
    return _lines.minimum_term_status(Sources(spark, root))


def customer_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Each customer folder of the orders with the subscription customer it shares most product instances with."""
    return _lines.customer_crosswalk(Sources(spark, root))


# ---------------------------------------------------------------- stored tables
def output_root(spark: SparkSession, root: str, job: str) -> str:
    """Where a job stores its tables for a given input folder: below the shared warehouse."""
    tag = _hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:10]
    base = root.rstrip("/").rsplit("/", 1)[-1] or "root"
    return f"{_warehouse(spark)}/tidemark/{job}/{base}-{tag}"


def _replaced(spark: SparkSession, root: str, name: str, report: DataFrame) -> DataFrame:
    """Store ``report`` in place of the one before, all-or-nothing, and read it back."""
    return _replace_table(report, f"{output_root(spark, root, 'reports')}/{name}")


def refresh_reports(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the stored orders and subscriptions reports, each replaced all-or-nothing."""
    return _maint.refresh_reports(Sources(spark, root), output_root(spark, root, "reports"))


def source_snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    """Check, stage and count the raw sources of a snapshot, all-or-nothing."""
    return _maint.source_snapshot_load(spark, root, output_root(spark, root, "staging"))


def repair_version_histories(spark: SparkSession, root: str) -> DataFrame:
    """Store the four version histories with one version per chain at any moment, and what was set aside."""
    return _repair.repair_version_histories(Sources(spark, root), output_root(spark, root, "repaired"))


def consistent_instance_sample(spark: SparkSession, root: str, fraction: float = 0.1) -> DataFrame:
    """Store a fraction of the instances with all their rows in every table."""
    return _maint.consistent_instance_sample(Sources(spark, root), fraction, output_root(spark, root, f"sample-{fraction}"))
