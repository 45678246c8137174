"""Test root resolution by pointer doubling against a sequential traversal."""

import random

import pytest

from firmtrail.operators.chains import resolve_roots
from tests.support.compare import collect_sorted_values


def traverse_chain(links, marked, start):
    visited, node, first_marked = set(), start, None
    while node in links and node not in visited:
        visited.add(node)
        node = links[node]
        if first_marked is None and node in marked:
            first_marked = node
    if node in visited:
        return start, None, None, True, first_marked
    return start, node, len(visited), False, first_marked


def random_links():
    rng = random.Random(11)
    return {node: rng.randrange(330) for node in range(300)}, set(
        rng.sample(range(330), 15)
    )


@pytest.mark.parametrize(
    ("links", "marked"),
    [
        pytest.param({node: node + 1 for node in range(70)}, {3, 70}, id="long chain"),
        pytest.param(
            {node: (node + 1) % 37 for node in range(37)}, {0}, id="long loop"
        ),
        pytest.param({1: 1, 2: 1, 3: 4, 4: 3}, {1}, id="self link"),
        pytest.param(*random_links(), id="random"),
        pytest.param({}, set(), id="no links"),
    ],
)
def test_resolve_roots_matches_sequential_traversal(spark, links, marked):
    rows = [(node, target, target in marked) for node, target in links.items()]
    result = resolve_roots(
        spark.createDataFrame(rows, "node int, target int, is_target_marked boolean")
    )
    assert collect_sorted_values(result) == [
        traverse_chain(links, marked, node) for node in sorted(links)
    ]
