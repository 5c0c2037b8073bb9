"""Connected components against a plain union of sets, on made-up links."""

from __future__ import annotations

import random

import pytest

from rolodex.llm.tables import components


def _expected(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def _random_links():
    draw = random.Random(5)
    return [(draw.randrange(300), draw.randrange(300)) for _ in range(170)]


@pytest.mark.parametrize("links", [
    [],
    [(3, 3)],
    [(1, 2), (2, 1), (1, 2)],
    [(i, i + 1) for i in range(60)],
    [(99, i) for i in range(40)],
    [(i, i + 50) for i in range(50)] + [(i + 50, i + 1) for i in range(20)],
    _random_links(),
], ids=["none", "self", "repeated", "chain", "star", "zigzag", "random"])
def test_components(spark, links):
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == _expected(links)
    assert len(got) == len(_expected(links))
