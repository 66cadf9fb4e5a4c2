"""Terminal gaps in service against a brute-force sweep (rows made up for the test)."""

from __future__ import annotations

import collections
import random

from tests.small import day, sources
from tidemark.plans.activity import terminal_gaps_in_service


def _periods(rnd, inst, n):
    out = []
    for _ in range(n):
        a, b = rnd.choice([None, 1, 2, 4, 6, 9, 12, 15, 20, 25]), rnd.choice([None, 3, 5, 9, 14, 18, 25, 28])
        out.append({"unified_instance_id": inst, "related_from_dttm": day(a), "related_to_dttm": day(b)})
    return out


def _brute(products, terminals):
    def spans(rows):
        per = collections.defaultdict(list)
        for r in rows:
            a, b, k = r["related_from_dttm"], r["related_to_dttm"], r["unified_instance_id"]
            if k is not None and a is not None and b is not None and min(a, b) < max(a, b):
                per[k].append((min(a, b), max(a, b)))
        return per

    ps, ts = spans(products), spans(terminals)
    out = collections.Counter()
    for k, pp in ps.items():
        tt = ts.get(k, [])
        points = sorted({x for s in pp + tt for x in s})
        run = None
        for lo, hi in zip(points, points[1:]):
            gap = any(a <= lo and hi <= b for a, b in pp) and not any(a <= lo and hi <= b for a, b in tt)
            if gap and run is None:
                run = lo
            if not gap and run is not None:
                out[(k, run, lo)] += 1
                run = None
        if run is not None:
            out[(k, run, points[-1])] += 1
    return out


def test_gaps_match_brute_force(spark):
    rnd = random.Random(21)
    products, terminals = [], []
    # one instance with a long history (above the split threshold the tests use), several short ones
    for inst, n in [(1, 60), (2, 4), (3, 2), (None, 3)]:
        products += _periods(rnd, inst, n)
        terminals += _periods(rnd, inst, max(1, n // 3))
    products += [dict(products[0])] * 2  # repeated rows
    products += _periods(rnd, 4, 3)  # an instance without terminals
    src = sources(spark, product_version=products, terminal_version=terminals)
    got = collections.Counter(map(tuple, terminal_gaps_in_service(src).collect()))
    assert got == _brute(products, terminals)
    assert sum(got.values()) >= 3
