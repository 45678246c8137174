"""Distributed connected components for graphs of any size.

Each iteration redirects a node's edges from its parent to that parent's smallest parent, then
contracts the edges locally in each task. These are the large-star and small-star steps of Kiveris
et al. (2014), so long chains converge in few iterations. No step needs a whole component in one
partition: edges are partitioned by child, and skewed parent keys are aggregated or salted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtrail.llm.hot_groups import find_hot_keys, salted_left_join
from firmtrail.operators.frames import aggregate, collect_aggregates
from firmtrail.storage.scratch import materialize

EDGE_SCHEMA = "node bigint, parent bigint"
# A broadcast hash table with this many id pairs takes about 64 MB.
MAX_BROADCAST_MOVES = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` to its component's `root`, given undirected (`node`, `parent`) edges.

    The root is the smallest node in a component and has no output row of its own.
    """
    edges_df = edges_df.selectExpr(
        "greatest(node, parent) AS node", "least(node, parent) AS parent"
    )
    while True:
        partitioned_df = edges_df.repartition("node").sortWithinPartitions("node")
        edges_df = materialize(partitioned_df.mapInArrow(_contract_edges, EDGE_SCHEMA))
        unconverged_df = materialize(_find_unconverged_nodes(edges_df))
        n_updates, total_degree = collect_aggregates(
            unconverged_df, n_moves="count(*)", n_ends="sum(count)"
        )
        if not n_updates:
            return edges_df.toDF("node", "root")
        updates_df = unconverged_df.drop("count")
        if n_updates <= MAX_BROADCAST_MOVES:
            joined_df = edges_df.join(F.broadcast(updates_df), "parent", "left")
        else:
            joined_df = salted_left_join(
                edges_df,
                updates_df,
                ["parent"],
                find_hot_keys(unconverged_df, total_degree),
                "node",
            )
        edges_df = joined_df.selectExpr("node", "coalesce(lowest, parent) AS parent")


def to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a star per component, linking every other node to the smallest one."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right, parent = (
        endpoints[: len(left)],
        endpoints[len(left) :],
        np.arange(len(nodes)),
    )
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
        left, right = left[left != right], right[left != right]
    children = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes[children], nodes[parent[children]]], ["node", "parent"]
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield to_star_edges(batch["node"].to_numpy(), batch["parent"].to_numpy())


def _find_unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Return nodes with a parent and at least one other edge, which violate the star structure."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (node, parent)"
    )
    node_stats_df = aggregate(
        endpoints_df, ["node"], "min(parent) AS lowest", "count(*) AS count"
    )
    return node_stats_df.filter("lowest IS NOT NULL AND count > 1").withColumnRenamed(
        "node", "parent"
    )
