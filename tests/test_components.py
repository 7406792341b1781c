"""Connected components against a union-find in memory, long chains included."""

from __future__ import annotations

import random

import pytest

from orderlake.operators.components import connected_components


def union_find(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {x: root(x) for x in parent}


def random_links():
    rng = random.Random(5)
    return [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]


@pytest.mark.parametrize(
    "links",
    [
        [(i, i + 1) for i in range(1000)],
        [(0, i) for i in range(1, 500)] + [(7, 7), (None, 3), (500, 501), (501, 500)],
        random_links(),
        [(4, 4)],
    ],
    ids=["chain of 1001", "star", "random", "loop only"],
)
def test_matches_union_find(spark, links):
    got = connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == union_find(links)
