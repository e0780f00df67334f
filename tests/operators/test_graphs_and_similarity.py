"""Test the iterative operators against brute force, with work distributed across multiple tasks."""

import random
import re
import string
from collections import defaultdict

import pytest

from billfold.operators import graphs
from billfold.operators.columns import create_literal_table
from billfold.operators.graphs import connected_components, resolve_hierarchy
from tests.support.frames import assert_rows


def add_typos(name: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(name) + 1)
        name = (
            name[:pos] + rng.choice(["", "x", "😀"]) + name[pos + rng.randint(0, 1) :]
        )
    return name


def test_connected_components_handles_chain_and_star_across_tasks(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(graphs, "EDGES_PER_CHUNK", 20)
    chain = random.Random(1).sample(range(400), 400)
    star = range(1000, 1400)
    edges = [
        *zip(chain, chain[1:]),
        *[(star[200], leaf) for leaf in star],
        (2000, 2000),
        (1, 0),
    ]
    a, b = zip(*edges)
    members = defaultdict(list)
    for node, component in connected_components(
        create_literal_table(spark, a=a, b=b)
    ).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == [sorted(chain), list(star), [2000]]


@pytest.mark.parametrize("shape", ["random", "long tail into a loop", "ring"])
def test_resolve_hierarchy_handles_cycles(spark, shape):
    rng = random.Random(1)
    parent = {
        "random": {
            node: rng.choice([node, *rng.sample(range(200), 30)]) for node in range(200)
        },
        "long tail into a loop": {node: node + 1 for node in range(70)} | {70: 62},
        "ring": {node: (node + 1) % 81 for node in range(81)} | {-1: 40},
    }[shape]
    expected = []
    for node in parent:
        path = [node]
        while parent[path[-1]] not in path:
            path.append(parent[path[-1]])
        depth = path.index(parent[path[-1]])
        expected.append((node, min(path[depth:]), depth))
    parents_df = create_literal_table(
        spark, node=list(parent), parent=list(parent.values())
    )
    assert_rows(resolve_hierarchy(parents_df), expected)
