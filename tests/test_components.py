"""Connected components against a plain union-find."""

import random

from glossator.operators.components import connected_components


def _expected(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {x: find(x) for x in parent}


def _actual(spark, edges):
    df = spark.createDataFrame(edges, "a long, b long")
    rows = connected_components(df).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_random_links_with_nulls_repeats_and_self_links(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)]
    edges += edges[:9] + [(3, None), (None, None), (500, 500), (7, 7)]
    assert _actual(spark, edges) == _expected(edges)


def test_long_chain_and_large_star(spark):
    chain = [(i, i + 1) for i in range(1000, 1130)]
    star = [(5000, i) for i in range(1, 400)]
    assert _actual(spark, chain + star) == _expected(chain + star)


def test_no_links(spark):
    assert _actual(spark, []) == {}
