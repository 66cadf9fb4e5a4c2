"""Components found by stars against a plain search."""

from __future__ import annotations

import random

from tidemark.llm.stars import components


def test_components_of_paths_stars_and_random_edges(spark):
    rng = random.Random(1)
    edges = [(k, k + 1) for k in range(0, 60)] + [(500, 500 + k) for k in range(40)] + [(rng.randint(1000, 1100), rng.randint(1000, 1100)) for _ in range(70)] + [(2000, 2000)]
    label = {n: n for e in edges for n in e}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    found = components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()
    assert len(found) == len(label) and {r.node: r.component for r in found} == label
    assert components(spark.createDataFrame([], "src bigint, dst bigint")).count() == 0
