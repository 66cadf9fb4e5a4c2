"""Period predicates on versioned rows.

Two overlap rules are in use. Both test one anchor period ``[a_from, a_to]``
against another period ``[b_from, b_to]`` as "neither wholly before nor wholly
after", comparing each anchor bound with *both* bounds of the other period:

* strict:    (a_to > b_from OR a_to > b_to) AND (a_from < b_to OR a_from < b_from)
* inclusive: (a_to >= b_from OR a_to >= b_to) AND (a_from <= b_to OR a_from <= b_from)

Consequences that differ from the textbook rule: a NULL anchor bound matches
nothing; the other period with one NULL bound acts as a point at its other
bound; a reversed other period acts as if swapped; touching periods match only
under the inclusive rule.

The forms below use ``least``/``greatest`` of the other bounds. They are TRUE on
exactly the same rows as the OR forms (both skip NULL), and being plain
comparisons against one value each, they stay inside whole-stage codegen and let
Spark keep the equi-join keys separate from a cheap residual predicate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def overlaps(a_from: Column, a_to: Column, b_from: Column, b_to: Column, inclusive: bool) -> Column:
    lo = F.least(b_from, b_to)
    hi = F.greatest(b_from, b_to)
    if inclusive:
        return (a_to >= lo) & (a_from <= hi)
    return (a_to > lo) & (a_from < hi)


def overlaps_strict(a_from: Column, a_to: Column, b_from: Column, b_to: Column) -> Column:
    return overlaps(a_from, a_to, b_from, b_to, inclusive=False)


def overlaps_inclusive(a_from: Column, a_to: Column, b_from: Column, b_to: Column) -> Column:
    return overlaps(a_from, a_to, b_from, b_to, inclusive=True)


def in_force_at(ts: Column, v_from: Column, v_to: Column) -> Column:
    """The inclusive rule applied to the point period ``[ts, ts]``."""
    return overlaps(ts, ts, v_from, v_to, inclusive=True)


def never_null(pred: Column) -> Column:
    """Turn a three-valued predicate into a two-valued flag (NULL becomes false)."""
    return F.coalesce(pred, F.lit(False))
