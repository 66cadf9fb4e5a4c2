"""Connected components against a union-find over the same small graphs."""

from __future__ import annotations

import random

from tidemark.operators.components import connected_components, star_edges, with_component_size


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_on_chain_and_random_graph(spark):
    rnd = random.Random(4)
    nodes = list(range(1, 301))
    edges = [(i, i + 1) for i in range(100, 160)]  # one long chain
    edges += [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(80)]
    edges += [(7, 7)]  # a self link changes nothing
    n = spark.createDataFrame([(x,) for x in nodes], "node long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(n, e).collect()}
    assert got == union_find(nodes, edges)


def test_star_edges_link_holders_of_shared_values(spark):
    holders = spark.createDataFrame(
        [(1, "a"), (2, "a"), (3, "a"), (3, "b"), (4, "b"), (5, None), (6, "c")], "k long, v string"
    )
    edges = star_edges(holders, "v", "k")
    nodes = holders.select(holders["k"].alias("node")).distinct()
    got = {r.node: (r.component, r.component_size) for r in with_component_size(connected_components(nodes, edges)).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1), 6: (6, 1)}


def test_hot_value_and_giant_component(spark):
    # one value held by 150 rows (above the split threshold the tests use), chained to a second star
    rows = [(k, "hot") for k in range(1, 151)] + [(150, "b")] + [(k, "b") for k in range(151, 200)]
    rows += [(k, f"solo{k}") for k in range(200, 230)] + [(3, "hot")] * 5
    holders = spark.createDataFrame(rows, "k long, v string")
    edges = star_edges(holders, "v", "k")
    nodes = holders.select(holders["k"].alias("node")).distinct()
    got = {r.node: (r.component, r.component_size) for r in with_component_size(connected_components(nodes, edges)).collect()}
    exp = {k: (1, 199) for k in range(1, 200)}
    exp.update({k: (k, 1) for k in range(200, 230)})
    assert got == exp
