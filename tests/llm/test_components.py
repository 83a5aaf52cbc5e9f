import random

import pytest

from foldwise.llm.components import components


@pytest.mark.parametrize("one_task", [0, 1000])
def test_components_of_random_graphs_and_a_long_path(spark, one_task):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(130)]
    edges += [(1000 + i, 1001 + i) for i in range(40)] + [(7, 7), (None, 3)]
    roots = {n: n for e in edges if None not in e for n in e}
    for _ in roots:
        for a, b in edges:
            if a is not None:
                roots[a] = roots[b] = min(roots[a], roots[b])
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long"), one_task).collect()}
    assert got == {n: r for n, r in roots.items() if n != r}


def test_no_edges(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
