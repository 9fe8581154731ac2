"""Connected components against a union-find over the same links."""

from __future__ import annotations

import random

from amrlake.llm.components import connected_components


def brute_force(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in list(parent)}


def found(spark, links, kind="bigint"):
    rows = connected_components(spark.createDataFrame(links, f"a {kind}, b {kind}")).collect()
    assert len({r["node"] for r in rows}) == len(rows)
    return {r["node"]: r["component"] for r in rows}


def test_random_links_a_long_chain_and_a_hub(spark):
    rng = random.Random(1)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    links += [(1000 + i, 1001 + i) for i in range(60)]
    links += [(5000, 5000 + i) for i in range(1, 80)]
    links += [(None, 3), (4, None), (7, 7), (7, 7)]
    assert found(spark, links) == brute_force(links)


def test_text_nodes_and_no_links(spark):
    assert found(spark, [("b", "c"), ("a", "c"), ("x", "y")], "string") == {
        "a": "a", "b": "a", "c": "a", "x": "x", "y": "x",
    }
    assert found(spark, []) == {}
