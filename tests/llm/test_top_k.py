"""Tests that pruned top-k search returns the same results as brute-force scoring."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from firmtrail.llm import queries
from firmtrail.llm.top_k import MaxScore, top_k
from tests.llm.corpora import read_sample_rows
from tests.support.compare import assert_same_rows, collect_sorted_values


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, weights array<bigint>")
    return df.selectExpr("*", "'given' AS score", "'given' AS shard")


def brute_force_top_k(query_rows, corpus, k):
    results = []
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in corpus
            if n != query_id
        ]
        results += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def test_sharded_search_handles_ties_and_duplicate_vectors(spark):
    rng = random.Random(1)
    corpus = [
        (n, rng.choices(range(-3, 4), k=rng.randint(0, 8))) for n in range(-50, 400)
    ]
    corpus += [(n, [3, -3, 3]) for n in range(400, 650)]
    query_rows = corpus[::9]
    result_df = top_k(
        make_vectors_df(spark, query_rows),
        make_vectors_df(spark, corpus),
        5,
        True,
        300,
        40,
    )
    assert collect_sorted_values(result_df) == brute_force_top_k(query_rows, corpus, 5)


def test_edge_case_rows_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (1, [0]),
        (2, [-1]),
        (3, None),
        (4, [1, None]),
        (None, [9]),
    ]
    vectors_df = make_vectors_df(spark, rows)
    actual = collect_sorted_values(top_k(vectors_df, vectors_df, 5))
    assert actual == [(1, 1, 1, 5), (1, 2, 2, -1), (2, 1, 2, 1), (2, 2, 1, -1)]
    assert top_k(vectors_df, make_vectors_df(spark, []), 5).collect() == []
    assert top_k(make_vectors_df(spark, []), vectors_df, 5).collect() == []


def test_raises_when_scores_would_overflow(spark):
    large_weights_df = make_vectors_df(spark, [(1, [2**40])])
    with pytest.raises(PythonException, match="too large"):
        top_k(large_weights_df, large_weights_df, 1).collect()


def test_max_score_prunes_most_low_weight_postings():
    rng = np.random.default_rng(2)
    postings = rng.integers(0, 20, (40, 4000)) * (rng.random((40, 4000)) < 0.2)
    weights = np.array([[100, 90, 80] + [1] * 37])
    search = MaxScore(weights, 3)
    for start in range(0, 4000, 100):
        search.visit(
            np.arange(start, start + 100), postings[:, start : start + 100], None
        )
    assert search.scores[0].tolist() == sorted(weights[0] @ postings, reverse=True)[:3]
    assert search.n_postings_read < postings.size / 5


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    rows = read_sample_rows(sample_dir, "embeddings")
    for row, invalid_value in zip(
        rows[::50], [None, float("nan"), float("inf"), float("-inf")]
    ):
        row["embedding"][3] = invalid_value
    rows[250]["embedding"] = None
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / "embeddings.parquet")

    table = duckdb.connect().read_parquet(str(tmp_path / "embeddings.parquet"))
    expected = table.query("embeddings", queries.NEAREST_VECTORS_SQL).to_arrow_table()
    result_df = queries.nearest_vectors(spark, str(tmp_path))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert expected.num_rows == 25
    assert_same_rows(result_df, expected.to_pylist())
