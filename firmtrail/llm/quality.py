"""A k-nearest-neighbours (k-NN) classifier for document quality.

Latent semantic analysis (Deerwester et al., 1990) maps a document's terms to a low-dimensional
unit vector. A bounded sample of labelled vectors is broadcast. Documents are compared with all of
them in blocks, and the nearest neighbours' votes are weighted by cosine similarity.

Terms capture style as well as content: words, character-class trigrams, repeat distances of words
and bigrams, and document length.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtrail.llm.batches import (
    to_list_array,
    counts_by_row,
    to_byte_buffer,
    map_text_chunks,
    offsets_to_row_indices,
    tokenize_words,
)
from firmtrail.operators.frames import aggregate

MAX_EXAMPLES = 8_192
DIMENSIONS = 64
NEIGHBOURS = 9
ACCEPT_THRESHOLD = 0.5
DOCS_PER_BLOCK = 128
# Tolerance for treating similarities as tied; well above floating-point rounding error.
EPSILON = 1e-9

# Two more classes are implicit: one for all other ASCII characters, and one for non-ASCII bytes.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:?'\"()-",
)
N_CHARACTER_CLASSES = len(CHARACTER_CLASSES) + 2
WORD_TERMS = 416
# Number of log2 buckets for distances and lengths.
SCALE_TERMS = 32
N_TERMS = WORD_TERMS + N_CHARACTER_CLASSES**3 + 3 * SCALE_TERMS
# Word and length terms are down-weighted because they vary widely among high-quality texts.
WORD_WEIGHT = 0.5
LENGTH_WEIGHT = 0.25


@dataclass(frozen=True)
class QualityModel:
    """The projection from terms to latent space, and the labelled unit vectors in that space."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def vote(self, terms: np.ndarray, n_neighbours: int) -> np.ndarray:
        """Return the similarity-weighted mean label of each row's nearest neighbours."""
        scores = np.full(len(terms), self.labels.mean())
        k = min(n_neighbours, len(self.labels))
        vectors = _normalize_rows(terms @ self.projection)
        for start in range(0, len(vectors), DOCS_PER_BLOCK):
            similarities = vectors[start : start + DOCS_PER_BLOCK] @ self.examples.T
            cutoffs = np.partition(similarities, -k, axis=1)[:, [-k]] - EPSILON
            doc_indices, example_indices = np.nonzero(
                similarities >= cutoffs.clip(min=EPSILON)
            )
            weights = similarities[doc_indices, example_indices]
            total_weight = np.bincount(doc_indices, weights, len(similarities))
            positive_weight = np.bincount(
                doc_indices, weights * self.labels[example_indices], len(similarities)
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + DOCS_PER_BLOCK],
                where=total_weight > 0,
            )
        return scores.round(9)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Train a quality model on up to `max_examples` labelled documents, sampled by id hash.

    `labels` has columns `doc_id` and `quality` (0 or 1). Null ids, null labels and labels with no
    matching document are dropped. Duplicate ids use the mean label and `max(text)`.
    Term vectors take 4 KB per sampled document. One task factorises them and returns only the model.
    """
    mean_labels = aggregate(
        labels.filter("quality IN (0, 1)"), ["doc_id"], "avg(quality) AS label"
    )
    matched_labels = mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = aggregate(labelled_docs, ["doc_id", "label"], "max(text) AS text")
    terms = sample.select(
        "doc_id", "label", map_text_chunks(_term_lists, "array<float>").alias("t")
    )
    model_df = terms.groupBy().applyInArrow(
        lambda table: _fit_latent_space(table, dimensions),
        "projection array<double>, examples array<double>, labels array<double>",
    )
    projection, examples, example_labels = (
        column.combine_chunks().flatten().to_numpy()
        for column in model_df.toArrow().columns
    )
    n_components = len(projection) // N_TERMS
    return QualityModel(
        projection.reshape(N_TERMS, n_components),
        examples.reshape(len(example_labels), n_components),
        example_labels,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, n_neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least 0.5), without a shuffle.

    The score depends only on the full text, and null text is treated as empty. All examples tied
    with the k-th neighbour also vote. A text with no similar examples gets the mean label, and a
    model with no examples returns 0.5, so it rejects nothing. Existing `score` and `predicted`
    columns are overwritten; all rows and other columns are preserved.
    """
    scored = docs.withColumn(
        "score", _score_column(docs.sparkSession, model, n_neighbours)
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= ACCEPT_THRESHOLD).cast("int")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, n_neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Return only the rows for which `score_quality` predicts 1, with their columns unchanged."""
    return docs.filter(
        _score_column(docs.sparkSession, model, n_neighbours) >= ACCEPT_THRESHOLD
    )


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return one vector per text of square-root term counts, normalized and weighted per group."""
    words = tokenize_words(texts)
    word_ids = words.indices.astype(np.int64)
    prev_word_ids = np.roll(word_ids, 1)
    prev_word_ids[words.offsets[:-1][np.diff(words.offsets) > 0]] = len(words.hashes)
    bigram_ids = (
        pa.array(prev_word_ids << 32 | word_ids).dictionary_encode().indices.to_numpy()
    )
    weighted_counts = [
        (
            WORD_WEIGHT,
            counts_by_row(
                (words.hashes % WORD_TERMS)[word_ids], words.offsets, WORD_TERMS
            ),
        ),
        (1, _count_class_trigrams(texts)),
        (1, _repeat_distances(word_ids, words.offsets)),
        (1, _repeat_distances(bigram_ids.astype(np.int64), words.offsets)),
        (LENGTH_WEIGHT, np.eye(SCALE_TERMS)[_log2_bucket(np.diff(words.offsets))]),
    ]
    return np.hstack(
        [
            weight * _normalize_rows(np.sqrt(counts))
            for weight, counts in weighted_counts
        ]
    )


def _score_column(
    spark: SparkSession, model: QualityModel, n_neighbours: int
) -> Column:
    if not len(model.labels):
        return F.lit(ACCEPT_THRESHOLD)
    broadcast_model = spark.sparkContext.broadcast(vars(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            QualityModel(**broadcast_model.value).vote(
                term_weights(texts), n_neighbours
            )
        )

    return map_text_chunks(score_batch, "double")


def _fit_latent_space(sample: pa.Table, dimensions: int) -> pa.Table:
    """Fit a truncated SVD of the term matrix and return the `QualityModel` fields as one row."""
    sample = sample.sort_by("doc_id")
    terms = sample["t"].combine_chunks().flatten().to_numpy().reshape(-1, N_TERMS)
    blocks = np.array_split(terms, len(terms) // N_TERMS + 1)
    _, eigenvectors = np.linalg.eigh(
        sum(block.T.astype(float) @ block for block in blocks)
    )
    projection = np.ascontiguousarray(
        eigenvectors[:, ::-1][:, : min(dimensions, len(terms))]
    )
    examples = _normalize_rows(np.vstack([block @ projection for block in blocks]))
    model = QualityModel(projection, examples, sample["label"].to_numpy())
    return pa.table({name: [values.ravel()] for name, values in vars(model).items()})


def _term_lists(texts: pa.Array) -> pa.ListArray:
    weights = term_weights(texts).astype(np.float32)
    return to_list_array(weights.ravel(), np.arange(len(texts) + 1) * N_TERMS)


def _count_class_trigrams(texts: pa.Array) -> np.ndarray:
    """Count byte-level character-class trigrams per text, left-padding each text with newlines."""
    byte_to_class = np.where(
        np.arange(256) < 128, N_CHARACTER_CLASSES - 2, N_CHARACTER_CLASSES - 1
    ).astype(np.int16)
    for class_id, characters in enumerate(CHARACTER_CLASSES):
        byte_to_class[list(characters.encode())] = class_id
    data, offsets = to_byte_buffer(texts)
    ngram_ids = classes = byte_to_class.take(data)
    for _ in range(2):
        classes = np.roll(classes, 1)
        classes[offsets[:-1][np.diff(offsets) > 0]] = byte_to_class[ord("\n")]
        ngram_ids = ngram_ids * N_CHARACTER_CLASSES + classes
    return counts_by_row(ngram_ids, offsets, N_CHARACTER_CLASSES**3)


def _repeat_distances(items: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a log2 histogram of repeat distances per text. Bucket 0 counts first occurrences."""
    sorted_keys = np.sort(items << 32 | np.arange(len(items)))
    sorted_items = sorted_keys >> 32
    positions = sorted_keys & 0xFFFFFFFF
    row_indices = offsets_to_row_indices(offsets)[positions]
    distances = np.zeros(len(items), np.int64)
    distances[positions[1:]] = np.diff(positions) * (
        (sorted_items[1:] == sorted_items[:-1]) & (row_indices[1:] == row_indices[:-1])
    )
    return counts_by_row(_log2_bucket(distances), offsets, SCALE_TERMS)


def _log2_bucket(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > EPSILON, norms, np.inf)
