"""Connected components against union-find on small graphs."""

import os

import pytest

from traffic_screen.llm.components import connected_components

GRAPHS = {
    "star": [(500, i) for i in range(1000)],
    "path": [(i, i + 1) for i in range(60)],
    "odd edges": [(1, 1), (2, 3), (3, 2), (2, 3), (7, 8), (8, 9), (9, 7), (4, 9)],
    "no edges": [],
}


def union_find(edges):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            parent[root(a)] = root(b)
    return {x: root(x) for x in parent}


@pytest.mark.parametrize("name", GRAPHS)
def test_components_equal_union_find(spark, tmp_path, name):
    edges = GRAPHS[name]
    found = {r.node: r.component for r in connected_components(spark, spark.createDataFrame(edges, "a long, b long"), str(tmp_path)).collect()}
    wanted = union_find(edges)
    assert found.keys() == wanted.keys()
    assert len({(found[x], wanted[x]) for x in found}) == len(set(found.values())) == len(set(wanted.values()))
    if name == "star":
        assert sum(x.startswith("hooks") for x in os.listdir(tmp_path)) <= 2
