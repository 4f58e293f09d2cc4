"""Connected components against union-find, and product groups against their definition."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from basketry.operators import bundles
from basketry.operators.components import connected_components


def union_find(links):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def shuffled_chain(n):
    ids = list(range(n))
    random.Random(n).shuffle(ids)
    return list(zip(ids, ids[1:]))


GRAPHS = {
    "ordered chain": [(i, i + 1) for i in range(3000)],
    "shuffled chain": shuffled_chain(3000),
    "star": [(5000, i) for i in range(5000)],
    "random": [tuple(random.Random(i).sample(range(3000), 2)) for i in range(1800)],
    "repeated and to itself": [(1, 2), (2, 1), (1, 2), (7, 7), (3, 2)],
}


@pytest.mark.parametrize("graph", GRAPHS)
def test_components(spark, graph):
    links = GRAPHS[graph]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.member: r.component for r in found} == union_find([p for p in links if p[0] != p[1]])
    assert len(found) == len({r.member for r in found})


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).collect() == []


def test_product_groups(spark):
    chance = random.Random(8)
    names = [f"{c}{i}" for c in "zäB" for i in range(6)]
    baskets = [sorted({*chance.sample(names, chance.choice([0, 1, 3])), *(names[:3] if chance.random() < 0.2 else []), *(names[2:5] if chance.random() < 0.2 else []), *(names[9:11] if chance.random() < 0.1 else [])}) for _ in range(300)]
    n, freq, both = len(baskets), Counter(x for b in baskets for x in b), Counter(p for b in baskets for p in combinations(b, 2))
    component = union_find([p for p, k in both.items() if k >= math.ceil(0.05 * n) and k * n >= 2 * freq[p[0]] * freq[p[1]]])
    sizes = Counter(component.values())
    found = bundles.product_groups(spark.createDataFrame(list(enumerate(baskets)), "order_id long, items array<string>"), 0.05, 2).collect()
    assert {r.product_name: (r.group_name, r.n_names) for r in found} == {x: (c, sizes[c]) for x, c in component.items()}
    assert len(sizes) >= 2
