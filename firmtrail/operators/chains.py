"""Resolve chains of links to their root nodes by pointer jumping.

Each iteration joins every unresolved path to the path that starts at its current endpoint, doubling
its length. A chain of length n takes about log2(n) iterations, and there is no depth limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from firmtrail.functions.measures import value_if
from firmtrail.operators.frames import collect_aggregates, union_all
from firmtrail.operators.joins import lookup_join
from firmtrail.storage.scratch import materialize


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Find each node's root in `edges` (`node`, `target`, `is_target_marked`; one row per node).

    Returns `node`; `root`, the first node with no outgoing edge; `n_hops` to the root; `is_cyclic`
    if there is no root; and `first_marked`, the first marked node on the path, even in a cycle.
    """
    paths = edges.selectExpr(
        "node",
        "target AS reached",
        "1L AS n_hops",
        "false AS has_ended",
        f"{value_if('target', 'is_target_marked')} AS first_marked",
    )
    previous_counts = None
    while True:
        paths = materialize(paths)
        counts = collect_aggregates(
            paths, n_open="count_if(NOT has_ended)", n_marked="count(first_marked)"
        )
        # If a path has yet to reach a root or marked node, one of its suffixes does so in the next
        # iteration. Unchanged counts therefore mean that only cycles remain.
        if not counts.n_open or counts == previous_counts:
            break
        paths = _jump_pointers(paths)
        previous_counts = counts
    return paths.selectExpr(
        "node",
        f"{value_if('reached', 'has_ended')} AS root",
        f"{value_if('n_hops', 'has_ended')} AS n_hops",
        "NOT has_ended AS is_cyclic",
        "first_marked",
    )


def _jump_pointers(paths: DataFrame) -> DataFrame:
    next_paths = paths.selectExpr("node AS reached", "struct(*) AS onward")
    extended = lookup_join(
        paths.filter("NOT has_ended"), next_paths, ["reached"]
    ).selectExpr(
        "node",
        "coalesce(onward.reached, reached) AS reached",
        "n_hops + coalesce(onward.n_hops, 0) AS n_hops",
        "coalesce(onward.has_ended, true) AS has_ended",
        "coalesce(first_marked, onward.first_marked) AS first_marked",
    )
    return union_all([paths.filter("has_ended"), extended]).hint("rebalance")
