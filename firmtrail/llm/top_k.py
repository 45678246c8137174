"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

Each vector dimension is a term with an integer weight. The corpus is hash-partitioned into shards
and the queries into blocks, both of bounded size, and every block is run against every shard.
Nothing is broadcast, so both sides can scale. The per-shard results are then merged by query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 32_768
BLOCK_QUERIES = 8_192
# Number of queries and vectors that a task processes per batch.
STEP_QUERIES = 256
STEP_ROWS = 2_048
# Squared norms must be below this, so that scores and the sums of their bounds fit in 64 bits.
MAX_SQUARED_LENGTH = 2**53
NO_SCORE = -(2**62)


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own: bool = False,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's top `k` vectors as `query_id`, `rank` (one-based), `vec_id` and `score`.

    Both inputs have `vec_id` and `weights`, an array of signed integers; other columns are ignored.
    Ties go to the smaller id. With `skip_own`, a query's own id is excluded from its results.

    Rows with a null id, null weights or a null element are dropped. Missing dimensions are treated
    as zero. Rows are deduplicated by id, keeping the lexicographically largest vector. If either
    input is empty, so is the result. Weights too large for exact scores raise an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = _clean_vectors(queries)
    corpus = _clean_vectors(corpus)
    n_blocks = queries.count() // block_queries + 1
    n_shards = corpus.count() // shard_rows + 1
    blocks = queries.select(
        _hash_partition_id(n_blocks, "block"),
        _explode_partition_ids(n_shards, "shard"),
        "*",
    )
    shards = corpus.select(
        _explode_partition_ids(n_blocks, "block"),
        _hash_partition_id(n_shards, "shard"),
        "*",
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, skip_own)

    grouped_queries = blocks.toDF("block", "shard", "query_id", "weights").groupBy(
        "block", "shard"
    )
    candidates = grouped_queries.cogroup(shards.groupBy("block", "shard")).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


class MaxScore:
    """Track the top `k` for a batch of queries while scanning a shard's postings in id order."""

    def __init__(self, weights: np.ndarray, k: int):
        self.weights = weights
        self.scores = np.full((len(weights), k), NO_SCORE)
        self.ids = np.zeros((len(weights), k), np.int64)
        self.n_postings_read = 0

    def visit(
        self, ids: np.ndarray, postings: np.ndarray, excluded_ids: np.ndarray | None
    ) -> None:
        """Process the next batch of vectors. `postings` has a row per term and a column per id."""
        # All previous ids are smaller and win ties, so a vector must exceed the k-th score.
        threshold = self.scores[:, -1]
        terms, upper_bounds = self._terms_by_bound(postings)
        # Non-essential terms are the lowest-bound terms that together cannot exceed the threshold.
        n_remaining = (upper_bounds[:, 1:] <= threshold[:, None]).sum(axis=1)

        partial_scores = self._traverse(postings, terms, n_remaining)
        is_competitive = (
            partial_scores
            > (threshold - upper_bounds[np.arange(len(n_remaining)), n_remaining])[
                :, None
            ]
        )
        if excluded_ids is not None:
            is_competitive &= ids != excluded_ids[:, None]
        query_idx, vector_idx = np.nonzero(is_competitive)
        score = partial_scores[is_competitive]

        # Probe non-essential terms, highest bound first, pruning vectors that cannot make top k.
        all_queries = np.arange(len(n_remaining))
        while len(query_idx) and n_remaining.any():
            is_probing = n_remaining > 0
            n_remaining = np.maximum(n_remaining - 1, 0)
            term = terms[all_queries, n_remaining]
            weight = self.weights[all_queries, term] * is_probing
            score += weight[query_idx] * postings[term[query_idx], vector_idx]
            self.n_postings_read += len(query_idx)
            unpruned = np.flatnonzero(
                score > (threshold - upper_bounds[all_queries, n_remaining])[query_idx]
            )
            query_idx = query_idx[unpruned]
            vector_idx = vector_idx[unpruned]
            score = score[unpruned]
        self._admit(query_idx, ids[vector_idx], score)

    def _terms_by_bound(self, postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's terms by ascending score upper bound, and the bounds' prefix sums."""
        extremes = self.weights * postings.max(axis=1), self.weights * postings.min(
            axis=1
        )
        bounds = np.maximum(*extremes).clip(min=0)
        terms = np.argsort(bounds, axis=1, kind="stable")
        cumulative_bounds = np.take_along_axis(bounds, terms, axis=1).cumsum(axis=1)
        return terms, np.pad(cumulative_bounds, [(0, 0), (1, 0)])

    def _traverse(
        self, postings: np.ndarray, terms: np.ndarray, n_nonessential: np.ndarray
    ) -> np.ndarray:
        """Score each query's essential terms. Doubles are exact for integers of this size."""
        posting_lists = postings.astype(np.float64)
        weights = self.weights.astype(np.float64)
        partial_scores = np.empty((len(terms), postings.shape[1]), np.int64)
        for query_idx, start in enumerate(n_nonessential):
            essential = terms[query_idx, start:]
            partial_scores[query_idx] = (
                weights[query_idx, essential] @ posting_lists[essential]
            )
            self.n_postings_read += len(essential) * postings.shape[1]
        return partial_scores

    def _admit(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        n_queries, k = self.scores.shape
        query_idx = np.concatenate([np.repeat(np.arange(n_queries), k), query_idx])
        ids = np.append(self.ids, ids)
        scores = np.append(self.scores, scores)
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], np.arange(n_queries))[:, None]
            + np.arange(k)
        ]
        self.ids, self.scores = ids[top_idx], scores[top_idx]


def _search_shard(block: pa.Table, shard: pa.Table, k: int, skip_own: bool) -> pa.Table:
    shard = shard.sort_by("vec_id")
    query_ids = block["query_id"].to_numpy()
    ids = shard["vec_id"].to_numpy()
    weights = _to_matrix(block["weights"])
    vectors = _to_matrix(shard["weights"])
    n_terms = min(weights.shape[1], vectors.shape[1])
    batches = [
        (ids[rows], vectors[rows, :n_terms].T.copy())
        for rows in _growing_slices(len(ids), k)
    ]

    top_ids, scores = np.zeros((2, len(query_ids), k), np.int64)
    for start in range(0, len(query_ids), STEP_QUERIES):
        query_slice = slice(start, start + STEP_QUERIES)
        search = MaxScore(weights[query_slice, :n_terms], k)
        for batch_ids, postings in batches:
            search.visit(
                batch_ids, postings, query_ids[query_slice] if skip_own else None
            )
        top_ids[query_slice], scores[query_slice] = search.ids, search.scores
    columns = [np.repeat(query_ids, k), top_ids.ravel(), scores.ravel()]
    return pa.table(columns, ["query_id", "vec_id", "score"]).filter(
        scores.ravel() > NO_SCORE
    )


def _growing_slices(n_rows: int, k: int) -> list[slice]:
    """Split rows into slices that start small, since pruning needs an initial score threshold."""
    slices, start = [], 0
    while start < n_rows:
        slices.append(slice(start, start + min(max(3 * start, 8 * k), STEP_ROWS)))
        start = slices[-1].stop
    return slices


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    if (
        np.square(matrix, dtype=np.float64).sum(axis=1).max(initial=0)
        >= MAX_SQUARED_LENGTH
    ):
        raise OverflowError(
            "The weights are too large for exact scores; scale them down."
        )
    return matrix


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr("bigint(vec_id)", "cast(weights AS array<bigint>)")
    valid = typed.filter(
        "vec_id IS NOT NULL AND forall(weights, weight -> weight IS NOT NULL)"
    )
    return valid.groupBy("vec_id").agg(F.max("weights").alias("weights"))


def _hash_partition_id(n_partitions: int, name: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int").alias(name)


def _explode_partition_ids(n_partitions: int, name: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1))).alias(name)
