"""Plan migrations against a brute-force walk over each version chain (rows made up for the test)."""

from __future__ import annotations

import collections
import random

from tests.small import day, sources
from tidemark.plans.histories import subscription_plan_changes


def _versions(seed=13):
    rnd = random.Random(seed)
    rows = []
    # one long chain (above the split threshold the tests use), a few short ones
    for inst, comp, n in [(1, 10, 120), (2, 20, 5), (2, None, 4), (3, 30, 1), (None, 40, 3)]:
        for _ in range(n):
            rows.append({
                "unified_instance_id": inst,
                "component_id": comp,
                "subscription_plan_name": rnd.choice(["Flex 10GB", "Unlimited", None]),
                "related_from_dttm": day(rnd.choice([None, 1, 2, 3, 5, 8, 13, 21, 28])),
                "related_to_dttm": day(rnd.choice([None, 4, 9, 28])),
            })
    rows += [dict(rows[0])] * 3  # repeated rows
    return rows


def _brute(rows):
    def key(r):
        return tuple((v is not None, v) for v in (r["related_from_dttm"], r["subscription_plan_name"], r["related_to_dttm"]))

    chains = collections.defaultdict(list)
    for r in rows:
        if r["unified_instance_id"] is not None:
            chains[(r["unified_instance_id"], r["component_id"])].append(r)
    out = []
    for (inst, comp), chain in chains.items():
        chain.sort(key=key)
        for i in range(1, len(chain)):
            a, b = chain[i - 1], chain[i]
            if a["subscription_plan_name"] != b["subscription_plan_name"]:
                out.append((inst, comp, i + 1, a["subscription_plan_name"], b["subscription_plan_name"], b["related_from_dttm"]))
    return collections.Counter(out)


def test_plan_changes_match_brute_force(spark):
    rows = _versions()
    src = sources(spark, product_version=rows)
    got = collections.Counter(map(tuple, subscription_plan_changes(src).collect()))
    assert got == _brute(rows)
    assert sum(got.values()) > 20
