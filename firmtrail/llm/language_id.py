"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts with static counts. A byte is encoded in the longest
context in which it was observed, with an escape cost for each longer context (method C, with
exclusion). A text is assigned the language that encodes it in the fewest bits.

A byte n-gram is packed into one integer: a leading 1, then its bytes. Dropping its last byte gives
its context, and dropping its first gives its parent in the tree.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmtrail.llm.batches import (
    iter_chunks,
    to_byte_buffer,
    map_text_chunks,
    sums_by_row,
)
from firmtrail.llm.corpus import TEXT_EXPR
from firmtrail.operators.frames import aggregate, collect_aggregates
from firmtrail.operators.joins import broadcast_if_small

ORDER = 3
MAX_ORDER = 6
DOCS_PER_LANGUAGE = 1_000
UNDETERMINED = "und"
EMPTY_NGRAM = 1


class ContextTree:
    """PPM code lengths for one language, built from counts of its n-grams and all their suffixes."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        contexts, context_idx = np.unique(ngrams >> 8, return_inverse=True)
        self._grams = pd.Index(ngrams)
        self._contexts = pd.Index(contexts)
        escapes = np.bincount(context_idx)
        totals = np.bincount(context_idx, counts) + escapes
        self._gram_bits = np.log2(totals[context_idx] / counts)

        # After an escape, bytes observed in this context are excluded from its parent.
        # The parent of the empty context is uniform, with a count of 1 for each of the 256 bytes.
        is_root = contexts == EMPTY_NGRAM
        parent_totals = totals[self._contexts.get_indexer(_drop_first_byte(contexts))]
        parent_counts = counts[self._grams.get_indexer(_drop_first_byte(ngrams))]
        excluded_mass = np.where(
            is_root,
            escapes / 256,
            np.bincount(context_idx, parent_counts) / parent_totals,
        )
        with np.errstate(divide="ignore"):
            self._escape_bits = np.append(
                np.log2(totals / escapes * (1 - excluded_mass)), 0
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        while len(ngrams):
            ngram_idx = self._grams.get_indexer(ngrams)
            is_seen = ngram_idx >= 0
            bits[pending[is_seen]] += self._gram_bits[ngram_idx[is_seen]]
            pending = pending[~is_seen]
            ngrams = ngrams[~is_seen]
            # An unknown context maps to index -1, where the escape cost is zero.
            bits[pending] += self._escape_bits[self._contexts.get_indexer(ngrams >> 8)]
            has_context = ngrams >> 8 != EMPTY_NGRAM
            bits[pending[~has_context]] += 8
            pending = pending[has_context]
            ngrams = _drop_first_byte(ngrams[has_context])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A context tree per language, for contexts of up to `order` bytes."""

    trees: Mapping[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (row) in each language (column)."""
        data, offsets = to_byte_buffer(texts)
        ngram_idx, unique_ngrams = pd.factorize(
            _longest_ngrams(data, offsets, self.order)
        )
        bits_per_byte = (
            tree.code_lengths(unique_ngrams)[ngram_idx] for tree in self.trees.values()
        )
        return np.column_stack([sums_by_row(bits, offsets) for bits in bits_per_byte])

    def best(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its probability under a uniform prior."""
        bits = self.code_lengths(texts)
        score = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        language = pa.array(list(self.trees)).take(bits.argmin(axis=1))
        return pa.StructArray.from_arrays(
            [language, pa.array(score)], ["lang_pred", "score"]
        )


def fit_languages(
    docs: DataFrame,
    order: int = ORDER,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    max_grams: int | None = None,
) -> LanguageModel:
    """Fit a model on the full `text` of up to `docs_per_language` ids per `lang`, sampled by hash.

    Rows without a language or text are ignored. The model stores every n-gram in the sample, so its
    code lengths are exact and only the sample size bounds per-task memory. Setting `max_grams`
    trades exactness for size: the limit is split evenly across languages, each keeps its most
    frequent n-grams, and the rest are treated as unseen.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}.")
    labelled = docs.where("lang IS NOT NULL AND text <> ''").selectExpr(
        "shiftrightunsigned(xxhash64(doc_id), 1) AS draw",
        "string(lang)",
        f"{TEXT_EXPR} AS text",
    )
    id_hashes = labelled.select("lang", "draw").distinct()
    sampled_hashes = broadcast_if_small(
        _sample_lowest_hashes(id_hashes, docs_per_language)
    )

    sample = labelled.join(sampled_hashes, ["lang", "draw"], "left_semi").hint(
        "rebalance"
    )
    partial_counts = sample.mapInArrow(
        partial(_count_ngrams, order=order), "lang string, gram bigint, n bigint"
    )
    counts = aggregate(partial_counts, ["lang", "gram"], "sum(n) AS n")
    if max_grams is not None:
        n_languages = collect_aggregates(sampled_hashes, n="count(DISTINCT lang)").n
        # A suffix is at least as frequent as its n-gram and sorts earlier, so it is never pruned first.
        counts = _top_n_per_language(
            counts, max_grams // max(n_languages, 1), F.desc("n"), "gram"
        )
    counts_pdf = counts.toArrow().to_pandas().sort_values("gram")
    trees = {
        language: ContextTree(rows["gram"].to_numpy(), rows["n"].to_numpy())
        for language, rows in counts_pdf.groupby("lang")
    }
    return LanguageModel(trees, order)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its probability `score`, predicted from the full text without a shuffle.

    They default to 'und' and 0 if the text is null or has no letters, or if the model has no
    languages. Ties resolve to the language that sorts first. Existing columns with these two names
    are replaced; all other columns, and all rows, pass through.
    """
    prediction = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if model.trees:
        best_match = map_text_chunks(model.best, "lang_pred string, score double")
        prediction = F.when(F.col("text").rlike(r"\p{L}"), best_match).otherwise(
            prediction
        )
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _sample_lowest_hashes(id_hashes: DataFrame, n_rows: int) -> DataFrame:
    """Return the `n_rows` lowest hashes per language.

    A histogram with power-of-two buckets prefilters each language to about 2 * `n_rows` candidates.
    """
    keys = ["lang", "scale"]
    bucketed = id_hashes.selectExpr("*", "int(log2(draw + 1D)) AS scale")
    n_lower = "sum(n) OVER (PARTITION BY lang ORDER BY scale) - n AS n_lower"
    buckets = aggregate(bucketed, keys, "count(*) AS n").selectExpr(*keys, n_lower)
    candidates = bucketed.join(
        broadcast_if_small(buckets.where(f"n_lower < {n_rows}")), keys, "left_semi"
    )
    return _top_n_per_language(candidates.drop("scale"), n_rows, "draw")


def _top_n_per_language(df: DataFrame, n_rows: int, *order) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return df.withColumn("place", row_number).where(f"place <= {n_rows}").drop("place")


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_chunks(texts):
                longest_ngrams = _longest_ngrams(*to_byte_buffer(texts[chunk]), order)
                counts = pd.Series(longest_ngrams).value_counts(sort=False)
                while len(counts):
                    ngrams = counts.index.to_numpy()
                    columns = [
                        pa.repeat(language, len(ngrams)),
                        ngrams,
                        counts.to_numpy(),
                    ]
                    yield pa.record_batch(columns, ["lang", "gram", "n"])
                    counts = counts.groupby(_drop_first_byte(ngrams)).sum()
                    counts = counts.drop(EMPTY_NGRAM, errors="ignore")


def _longest_ngrams(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram ending at each byte, with `order` context bytes (fewer at a text's start)."""
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    byte_windows = np.ndarray(len(data), ">i8", padded, strides=(1,))

    def pack_suffix(windows: np.ndarray, n_bytes: int) -> np.ndarray:
        return windows & (256**n_bytes - 1) | 256**n_bytes

    ngrams = pack_suffix(byte_windows, order + 1)
    for context_length in range(order):
        positions = offsets[:-1][np.diff(offsets) > context_length] + context_length
        ngrams[positions] = pack_suffix(ngrams[positions], context_length + 1)
    return ngrams


def _drop_first_byte(ngrams: np.ndarray) -> np.ndarray:
    leading_one = 256 ** (np.frexp(ngrams)[1].astype(np.int64) // 8) >> 8
    return ngrams & (leading_one - 1) | leading_one
