"""Identifier resolution and derived flags.

A subscriber instance carries a primary external id (``sdp_instance_id``) and a
fallback id (``peoplesoft_instance_id``). Its resolved id is the primary when not
NULL, else the fallback. An empty or blank-padded string counts as present, so it
hides the fallback; nothing is trimmed or case-folded.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

PRIMARY_ID = "sdp_instance_id"
FALLBACK_ID = "peoplesoft_instance_id"
# Network label that marks GX service; compared exactly.
GX = "GX"


def resolve_id(primary: Column | None = None, fallback: Column | None = None) -> Column:
    primary = F.col(PRIMARY_ID) if primary is None else primary
    fallback = F.col(FALLBACK_ID) if fallback is None else fallback
    return F.coalesce(primary, fallback)


def resolve_source(primary: Column | None = None, fallback: Column | None = None) -> Column:
    primary = F.col(PRIMARY_ID) if primary is None else primary
    fallback = F.col(FALLBACK_ID) if fallback is None else fallback
    return (
        F.when(primary.isNotNull(), F.lit("primary"))
        .when(fallback.isNotNull(), F.lit("fallback"))
        .otherwise(F.lit("none"))
    )


def resolved_id_equals(value: str, primary: Column | None = None, fallback: Column | None = None) -> Column:
    """``coalesce(primary, fallback) = value`` written so the Parquet scan can skip row groups.

    ``primary = value OR (primary IS NULL AND fallback = value)`` is the same
    predicate, but each disjunct is a simple column comparison that reaches the
    scan's pushed filters.
    """
    primary = F.col(PRIMARY_ID) if primary is None else primary
    fallback = F.col(FALLBACK_ID) if fallback is None else fallback
    return (primary == F.lit(value)) | (primary.isNull() & (fallback == F.lit(value)))


def all_true(*flags: Column) -> Column:
    """True only when every flag is true; never NULL."""
    return F.coalesce(reduce(and_, flags), F.lit(False))


def any_equals(value: str, *columns: Column) -> Column:
    """True when any column equals ``value`` exactly; never NULL."""
    return F.coalesce(reduce(or_, [c == F.lit(value) for c in columns]), F.lit(False))


def gx_flag(*columns: Column) -> Column:
    return any_equals(GX, *columns)
