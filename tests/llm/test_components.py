"""Components against a plain search."""

import random

from stockflow.llm.components import connected_components


def test_chains_stars_and_odd_edges(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 540)] + [(7, 7), (None, 3), (3, 4), (4, 3), (3, 4)]
    edges += [(rng.randint(1000, 1100), rng.randint(1000, 1100)) for _ in range(60)]
    rng.shuffle(edges)
    name = {x: x for e in edges if None not in e and e[0] != e[1] for x in e}
    for _ in name:
        for a, b in edges:
            if a in name and b in name:
                name[a] = name[b] = min(name[a], name[b])
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == name and len(found) == len(name)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
