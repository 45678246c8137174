"""Tests for k-NN voting against a reference implementation and accuracy on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from firmtrail.llm import queries
from firmtrail.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality,
    score_quality,
    term_weights,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_low_quality_text,
    generate_prose,
    read_sample_rows,
)
from tests.support.compare import collect_sorted_values

TRAINING_ROWS = [
    (n, generate_prose(n) if n % 2 else generate_low_quality_text(n))
    for n in range(100, 220)
]
LABELS = [(n, n % 2) for n, _ in TRAINING_ROWS] + [
    (101, 1),
    (102, None),
    (None, 1),
    (999, 0),
]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality(
        make_documents_df(spark, TRAINING_ROWS + TRAINING_ROWS[:5]),
        labels(spark, LABELS),
        100,
    )


def test_vote_is_weighted_average_of_nearest_neighbours():
    rng = np.random.default_rng(1)
    examples = rng.normal(size=(500, 6))
    term_vectors = rng.normal(size=(300, 6))
    examples /= np.linalg.norm(examples, axis=1, keepdims=True)
    model = QualityModel(np.eye(6), examples, rng.integers(0, 2, 500).astype(float))
    for vector, score in zip(term_vectors, model.vote(term_vectors, 5)):
        neighbours = np.argsort(examples @ vector)[-5:]
        expected = np.average(
            model.labels[neighbours], weights=examples[neighbours] @ vector
        )
        assert score == pytest.approx(expected, abs=1e-8)


def test_vote_includes_ties_and_excludes_dissimilar_examples():
    examples = np.array([[1.0, 0]] * 4 + [[0, 1.0]])
    model = QualityModel(np.eye(2), examples, np.array([1, 0, 0, 0, 1.0]))
    assert model.vote(np.array([[2.0, 0], [-1, -1], [0, 0]]), 1).tolist() == [
        0.25,
        0.4,
        0.4,
    ]


def test_term_weights_are_independent_of_batching():
    texts = [generate_prose(1), "", " a a ", generate_low_quality_text(2), "a", "õ"]
    unbatched = np.vstack([term_weights(pa.array([text])) for text in texts])
    assert term_weights(pa.array(texts)) == pytest.approx(unbatched)


def test_drops_low_quality_documents_and_preserves_prose(spark, model):
    docs = make_documents_df(
        spark,
        [
            (n, generate_prose(n) if n % 2 else generate_low_quality_text(n))
            for n in range(20)
        ],
    )
    filtered_df = drop_low_quality(docs, model)
    assert len(model.labels) == 100
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_values(filtered_df, "doc_id", "score") == [
        (n, "given") for n in range(1, 20, 2)
    ]


def test_edge_case_rows(spark, model):
    actual = score_quality(make_documents_df(spark, EDGE_CASE_ROWS), model).collect()
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    assert len({row.score for row in actual if not row.text}) == 1


def test_empty_input_and_empty_labels(spark, model):
    assert score_quality(make_documents_df(spark, []), model).collect() == []
    docs = make_documents_df(spark, [(1, generate_low_quality_text(1))])
    untrained_model = fit_quality(docs, labels(spark, []))
    assert collect_sorted_values(
        score_quality(docs, untrained_model), "score", "predicted"
    ) == [(0.5, 1)]


def test_held_out_accuracy(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    results = queries.document_quality(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in results
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in results
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
