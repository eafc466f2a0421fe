import random

import pytest

from larder.operators.hierarchy import aggregate_descendants, find_roots
from larder.session import create_local_df
from tests.support import collect_sorted


def make_random_hierarchy(seed, size=150):
    """Return a random node-to-parent mapping with trees, missing parents and cycles with attached subtrees."""
    rng = random.Random(seed)
    return {
        n: rng.choices([None, -1, (n + rng.randint(-6, 6)) % size], [1, 1, 30])[0]
        for n in range(size)
    }


def make_cycle_with_subtrees():
    rng = random.Random(3)
    cycle = rng.sample(range(21), 21)
    return {
        **dict(zip(cycle, cycle[1:] + cycle[:1])),
        **{n: rng.randrange(n) for n in range(21, 70)},
    }


HIERARCHIES = {
    "empty": {},
    "own parent": {1: 1, 2: 1, 3: None},
    "chain of 70": {n: n - 1 if n else None for n in range(70)},
    "chain of 8 beside a pair": {**{n: n + 1 for n in range(8)}, 20: 21, 21: 20},
    "ring with tails": make_cycle_with_subtrees(),
    "tangle": make_random_hierarchy(1),
}


def get_ancestor_path(parents, node):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def make_nodes_df(spark, parents):
    rows = [(node, parent, node + 1) for node, parent in parents.items()]
    return create_local_df(spark, rows, "id bigint, parent bigint, weight bigint")


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_find_roots_matches_naive_traversal(spark, parents):
    expected = []
    for node in sorted(parents):
        path = get_ancestor_path(parents, node)
        next_parent = parents[path[-1]]
        expected.append(
            (node, None, None, None)
            if next_parent in parents
            else (node, path[-1], len(path) - 1, next_parent)
        )
    assert collect_sorted(find_roots(make_nodes_df(spark, parents))) == expected


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_aggregate_descendants_matches_transitive_closure_totals(spark, parents):
    max_depths = dict.fromkeys(parents, 0)
    descendant_weights = dict.fromkeys(parents, 0)
    for node in parents:
        for depth, ancestor in enumerate(get_ancestor_path(parents, node)[1:], start=1):
            max_depths[ancestor] = max(max_depths[ancestor], depth)
            descendant_weights[ancestor] += node + 1
    expected = [
        (node, max_depths[node], descendant_weights[node]) for node in sorted(parents)
    ]
    assert (
        collect_sorted(aggregate_descendants(make_nodes_df(spark, parents), ["weight"]))
        == expected
    )
