import random

import pytest

from feedwright.frames import create_local_df
from feedwright.operators import ownership


def find_root(parents, node):
    depths = {}
    while node in parents and node not in depths:
        depths[node] = len(depths)
        last_visited, node = node, parents[node]
    root = min(list(depths)[depths[node] :]) if node in depths else last_visited
    return root, depths[root]


def tangle():
    """Build a parent map with cycles of length 1 to 9 and random trees attached to cycles, roots or unknown owners."""
    rng = random.Random(5)
    ids = rng.sample(range(-500, 500), 400)
    parents = {}
    for length in range(1, 10):
        cycle = [ids.pop() for _ in range(length)]
        parents.update(zip(cycle, cycle[1:] + cycle[:1]))
    for node in ids:
        parents[node] = rng.choice([None, 9999, *parents])
    return parents


def chain():
    return {node: node + 1 for node in range(1000)}


@pytest.mark.parametrize("build", [tangle, chain, dict])
def test_finds_roots_and_depths_in_logarithmic_number_of_passes(
    spark, monkeypatch, build
):
    parents = build()
    passes = []
    original_saved = ownership.saved
    monkeypatch.setattr(
        ownership, "saved", lambda *args: passes.append(1) or original_saved(*args)
    )
    nodes_df = create_local_df(
        spark,
        ({"id": node, "owner": owner} for node, owner in parents.items()),
        "id int, owner int",
    )
    actual = sorted(ownership.find_ultimate_owners(nodes_df, "id", "owner").collect())
    assert actual == [(node, *find_root(parents, node)) for node in sorted(parents)]
    assert len(passes) <= 8
