"""Tests for the network's numerics, scoring against a per-word reference, and model training."""

import dataclasses
import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from firmtrail.llm import queries
from firmtrail.llm.masked_lm import MaskedModelConfig, fit_masked_model, score_documents
from firmtrail.llm.window_network import (
    INITIAL_ACCUMULATOR,
    LEARNING_RATE,
    WindowNetwork,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, read_sample_rows
from tests.support.compare import collect_sorted_values

SMALL_SETTINGS = MaskedModelConfig(
    branching=6, head_words=30, averagings=2, batch_size=64
)


def generate_sequential_text(seed, n_words=200):
    """Generate synthetic text in which each word is predictable from its neighbours."""
    return " ".join(f"w{(seed + n) % 40}" for n in range(n_words))


TRAINING_ROWS = [(n, generate_sequential_text(n)) for n in range(200)] + [
    (200, "once twice twice")
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_masked_model(make_documents_df(spark, TRAINING_ROWS), SMALL_SETTINGS)


@pytest.fixture
def network():
    untrained = WindowNetwork.from_counts(np.ones((3, 3)), reach=2, n_hidden=4)
    weights = np.random.default_rng(1).normal(scale=0.5, size=untrained.weights.shape)
    return dataclasses.replace(untrained, weights=weights)


def test_context_window_is_bidirectional_and_excludes_target_and_other_documents(
    network,
):
    windows = network.windows(np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4])) % 10
    assert windows.T.tolist() == [
        [9, 9, 2, 3],
        [9, 1, 3, 9],
        [1, 2, 9, 9],
        [9, 9, 9, 9],
    ]


def test_probabilities_sum_to_one(network):
    window = network.windows(np.array([1, 2, 3]), np.array([0, 3]))[:, [1] * 9]
    assert np.exp(
        network.log_probabilities(window, np.arange(9))
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    tokens = np.array([0, 2, 1, 7, 8, 7])
    windows = network.windows(tokens, np.array([0, 6]))
    gradient = network.gradient(windows, tokens)
    baseline = network.log_probabilities(windows, tokens)
    for index in np.ndindex(gradient.shape):
        network.weights[index] += 1e-6
        numerical_gradient = (
            baseline - network.log_probabilities(windows, tokens)
        ).sum() / 1e-6
        network.weights[index] -= 1e-6
        assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def test_sparse_updates_match_dense_updates(network):
    dense = dataclasses.replace(network, weights=network.weights.copy())
    sparse_acc = np.zeros_like(dense.weights)
    dense_acc = np.zeros_like(dense.weights)
    for tokens in np.array([[0, 2, 1, 7], [2, 4, 4, 8]]):
        windows = network.windows(tokens, np.array([0, 4]))
        network.train(windows, tokens, sparse_acc, batch_size=4)
        gradient = dense.gradient(windows, tokens)
        dense_acc += gradient**2
        dense.weights[:] -= (
            LEARNING_RATE * gradient / np.sqrt(dense_acc + INITIAL_ACCUMULATOR)
        )
    assert network.weights == pytest.approx(dense.weights)


def test_large_vocabulary_assigns_unique_tokens_to_head_words(spark):
    text = " ".join(f"w{n}" for n in range(4_800))
    vocabulary = fit_masked_model(make_documents_df(spark, [(1, text)])).vocabulary
    tokens, _ = vocabulary.look_up(vocabulary.head.to_numpy())
    assert len(set(tokens)) == 4_800


def test_score_sums_over_head_tail_and_unseen_words(spark, model):
    words = f"{generate_sequential_text(3, 50)} twice once never".split()
    counts = Counter(word for _, text in TRAINING_ROWS for word in text.split())

    def encode_words(terms):
        hashes = np.array(
            [xxhash.xxh3_64_intdigest(word.encode()) for word in terms], np.uint64
        )
        return model.vocabulary.look_up(hashes.view(np.int64))[0]

    tokens = encode_words(words)
    totals = np.bincount(encode_words(counts), list(counts.values()), 36)
    windows = model.network.windows(tokens, np.array([0, len(words)]))
    word_probs = [
        max(counts[word], 1) / max(totals[token], 1)
        for word, token in zip(words, tokens)
    ]
    expected = (
        model.network.log_probabilities(windows, tokens).sum()
        + np.log(word_probs).sum()
    )

    [row] = score_documents(
        make_documents_df(spark, [(1, " ".join(words).upper())]), model
    ).collect()
    assert row.pseudo_log_likelihood == pytest.approx(expected, rel=1e-5)
    assert row.pseudo_perplexity == pytest.approx(
        math.exp(-expected / len(words)), rel=1e-4
    )


def test_model_learns_word_order(spark, model):
    words = generate_sequential_text(1234, 300).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(1).sample(words, len(words)))),
    ]
    scored_df = score_documents(make_documents_df(spark, rows), model)
    (_, in_order), (_, shuffled) = collect_sorted_values(
        scored_df, "doc_id", "pseudo_perplexity"
    )
    assert in_order < 3 and shuffled > 40


def test_edge_case_rows(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    actual = score_documents(docs, fit_masked_model(docs)).collect()
    expected = Counter(
        (n, len((text or "").encode().split())) for n, text in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, row.n_tokens) for row in actual) == expected
    for row in actual:
        assert row.pseudo_perplexity > 1 if row.n_tokens else row[2:] == (0, None)


def test_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert score_documents(docs, fit_masked_model(docs, SMALL_SETTINGS)).collect() == []


def test_query_scores_every_word(spark, sample_dir):
    expected = [
        (row["doc_id"], len(row["text"].split()), True)
        for row in read_sample_rows(sample_dir)
    ]
    result_df = queries.pseudo_likelihoods(spark, sample_dir)
    assert collect_sorted_values(
        result_df, "doc_id", "n_tokens", "pseudo_log_likelihood <= 0"
    ) == sorted(expected)
