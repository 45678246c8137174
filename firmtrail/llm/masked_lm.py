"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020).

A window network predicts each word from its left and right context, and a document's score is the
sum of those log-probabilities. Both the word counts and the network are fitted on the full corpus.

The network has a fixed number of tokens. The most frequent words get dedicated tokens; all others
are hashed into shared tokens, whose probability is split in proportion to exact word counts. Each
task holds the counts for a bounded head of the vocabulary, which keeps frequent words out of the
shuffle. Counts for the long tail stay in a table and are looked up with a join.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtrail.llm.batches import (
    to_list_array,
    iter_chunks,
    map_text_chunks,
    sums_by_row,
    tokenize_words,
)
from firmtrail.llm.corpus import TEXT_EXPR, stored
from firmtrail.llm.window_network import WindowNetwork
from firmtrail.operators.frames import aggregate


@dataclasses.dataclass(frozen=True)
class MaskedModelConfig:
    """Network architecture and training hyperparameters.

    The network has `branching` squared tokens, a quarter of which are shared. An epoch reads every
    document once, in `averagings` disjoint shards. For each shard, every task trains its own replica
    of the network, and the replicas are then averaged, weighted by the number of words processed.
    """

    reach: int = 2
    n_hidden: int = 16
    branching: int = 80
    head_words: int = 65_536
    epochs: int = 1
    averagings: int = 3
    batch_size: int = 4_096


@dataclasses.dataclass(frozen=True)
class Vocabulary:
    """The most frequent words in rank order, their counts, and the total count for each token."""

    head: pd.Index
    head_counts: np.ndarray
    token_counts: np.ndarray
    n_own: int

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's token id and its index in `head`, or -1 if it is not there."""
        head_idx = self.head.get_indexer(hashes)
        shared_tokens = self.n_own + hashes % (len(self.token_counts) - self.n_own)
        return (
            np.where(
                (head_idx >= 0) & (head_idx < self.n_own), head_idx, shared_tokens
            ).astype(np.int32),
            head_idx,
        )


@dataclasses.dataclass(frozen=True)
class MaskedModel:
    """The network, its vocabulary, and the count `n` of every `word` hash in the corpus."""

    network: WindowNetwork
    vocabulary: Vocabulary
    word_counts: DataFrame


def fit_masked_model(
    docs: DataFrame, config: MaskedModelConfig = MaskedModelConfig()
) -> MaskedModel:
    """Count words and train the network on every `text`. Null text is treated as empty.

    Training is deterministic for the same rows and partitioning, up to floating-point rounding.
    """
    texts = docs.selectExpr(f"{TEXT_EXPR} AS text")
    partial_counts = texts.mapInArrow(_count_words, "word bigint, n bigint")
    # Tasks have already pre-aggregated their counts, so skip Spark's map-side aggregation.
    word_counts = stored(
        aggregate(partial_counts.repartition("word"), ["word"], "sum(n) AS n"),
        "word-counts",
    )
    vocabulary = _vocabulary(word_counts, config)
    network = WindowNetwork.from_counts(
        vocabulary.token_counts.reshape(config.branching, -1),
        config.reach,
        config.n_hidden,
    )
    for _, shard in product(range(config.epochs), range(config.averagings)):
        shard_docs = docs.where(
            f"pmod(xxhash64(doc_id), {config.averagings}) = {shard}"
        )
        network = _train_and_average(shard_docs, network, vocabulary, config.batch_size)
    return MaskedModel(network, vocabulary, word_counts)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `pseudo_log_likelihood` and `pseudo_perplexity` for each row.

    Text is split on ASCII whitespace, and A-Z is lowercased. Unseen words get a count of 1. A text
    that is null or has no words gets zero tokens, a log-likelihood of 0 and a null perplexity.
    Rows with duplicate or null ids are scored independently. Other columns are ignored, and empty
    input gives empty output.
    """
    scores = map_text_chunks(
        partial(_score, network=model.network, vocabulary=model.vocabulary),
        "n_tokens bigint, known_sum double, tail array<bigint>",
    )
    with_row_ids = docs.select("doc_id", scores.alias("scores")).selectExpr(
        "monotonically_increasing_id() AS row", "doc_id", "scores.*"
    )
    scored = stored(with_row_ids, "word-scores")

    # Words with a count of 1 contribute ln(1) = 0, so they can be left out of the join.
    tail_words = scored.selectExpr("row", "explode(tail) AS word")
    tail_counts = tail_words.join(
        model.word_counts.where("n > 1").hint("shuffle_hash"), "word"
    )
    tail_sums = aggregate(tail_counts, ["row"], "sum(ln(n)) AS tail_sum")
    return scored.join(tail_sums, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "known_sum + coalesce(tail_sum, 0) AS pseudo_log_likelihood",
        "exp(-try_divide(pseudo_log_likelihood, n_tokens)) AS pseudo_perplexity",
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_counts = []
        for chunk in iter_chunks(batch["text"]):
            words = tokenize_words(batch["text"][chunk])
            counts = np.bincount(words.indices, minlength=len(words.hashes))
            chunk_counts.append(
                pa.table({"word": words.hashes[counts > 0], "n": counts[counts > 0]})
            )
        batch_counts = (
            pa.concat_tables(chunk_counts)
            .group_by("word", False)
            .aggregate([("n", "sum")])
        )
        yield from batch_counts.rename_columns({"n_sum": "n"}).select(
            ["word", "n"]
        ).to_batches()


def _vocabulary(word_counts: DataFrame, config: MaskedModelConfig) -> Vocabulary:
    n_tokens = config.branching**2
    n_shared = max(n_tokens // 4, 1)
    n_dedicated = n_tokens - n_shared
    head = (
        word_counts.orderBy(F.desc("n"), "word")
        .limit(max(config.head_words, n_dedicated))
        .toArrow()
    )
    words = head["word"].to_numpy()
    counts = head["n"].to_numpy()

    token_counts = np.zeros(n_tokens, np.int64)
    for bucket, n in aggregate(
        word_counts, [f"pmod(word, {n_shared})"], "sum(n)"
    ).collect():
        token_counts[n_dedicated + bucket] = n
    np.subtract.at(
        token_counts, n_dedicated + words[:n_dedicated] % n_shared, counts[:n_dedicated]
    )
    token_counts[: len(counts[:n_dedicated])] = counts[:n_dedicated]
    return Vocabulary(pd.Index(words), counts, token_counts, n_dedicated)


def _train_and_average(
    docs: DataFrame, network: WindowNetwork, vocabulary: Vocabulary, batch_size: int
) -> WindowNetwork:
    weight_cols = [f"unit_{n}" for n in range(network.weights.shape[1])]

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = dataclasses.replace(network, weights=network.weights.copy())
        squared_grads = np.zeros_like(replica.weights)
        n_seen = 0
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                words = tokenize_words(batch["text"][chunk])
                tokens = vocabulary.look_up(words.hashes)[0][words.indices]
                replica.train(
                    replica.windows(tokens, words.offsets),
                    tokens,
                    squared_grads,
                    batch_size,
                )
                n_seen += len(tokens)
        if n_seen:
            columns = [
                np.arange(len(squared_grads)),
                np.full(len(squared_grads), n_seen),
                *replica.weights.T,
            ]
            yield pa.record_batch(columns, ["row", "n_seen", *weight_cols])

    schema = ", ".join(
        ["row bigint", "n_seen bigint", *(f"{name} float" for name in weight_cols)]
    )
    replica_weights = docs.selectExpr(f"{TEXT_EXPR} AS text").mapInArrow(
        train_replica, schema
    )
    mean_exprs = (
        f"float(sum(double({name}) * n_seen) / sum(n_seen)) AS {name}"
        for name in weight_cols
    )
    # Each task emits each weight row once, so map-side aggregation would have nothing to combine.
    averaged = (
        aggregate(replica_weights.repartition("row"), ["row"], *mean_exprs)
        .toArrow()
        .sort_by("row")
    )
    if not averaged.num_rows:
        return network
    weights = np.column_stack([averaged[name].to_numpy() for name in weight_cols])
    return dataclasses.replace(network, weights=weights)


def _score(
    texts: pa.Array, network: WindowNetwork, vocabulary: Vocabulary
) -> pa.StructArray:
    """Return each text's token count, log-probability sum and tail word hashes.

    The sum assumes a count of 1 for every tail word.
    """
    words = tokenize_words(texts)
    word_tokens, head_idx = vocabulary.look_up(words.hashes)
    word_counts = np.append(vocabulary.head_counts, 1)[head_idx]
    log_share = np.log(word_counts / vocabulary.token_counts.clip(min=1)[word_tokens])

    tokens = word_tokens[words.indices]
    log_probs = network.log_probabilities(
        network.windows(tokens, words.offsets), tokens
    )
    log_probs += log_share[words.indices]
    tail_idx = np.flatnonzero((head_idx < 0)[words.indices])
    columns = {
        "n_tokens": pa.array(np.diff(words.offsets), pa.int64()),
        "known_sum": pa.array(sums_by_row(log_probs, words.offsets)),
        "tail": to_list_array(
            words.hashes[words.indices[tail_idx]],
            np.searchsorted(tail_idx, words.offsets),
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
