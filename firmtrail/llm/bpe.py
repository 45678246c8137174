"""Byte-level BPE encoding and decoding of documents, without a shuffle.

Each task pre-tokenizes a chunk of texts into pieces, runs BPE merges only on the distinct uncached
pieces, and looks up the remaining token ids in its cache.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtrail.llm.batches import (
    to_list_array,
    from_byte_buffer,
    iter_chunks,
    to_byte_buffer,
    lengths_to_offsets,
)
from firmtrail.llm.corpus import TEXT_EXPR
from firmtrail.llm.merges import WIDTHS, Vocabulary
from firmtrail.llm.pretokenize import PreTokenizer

CACHED_PIECES = 65_536


class Encoder:
    """Encodes chunks of texts, with a bounded LFU cache of merged pieces."""

    def __init__(self, vocabulary: Vocabulary, cached_pieces: int = CACHED_PIECES):
        self._vocabulary = vocabulary
        self._splitter = PreTokenizer()
        self._cached_pieces = cached_pieces
        # Tokens that merges cannot produce are pinned at the start of the cache and never evicted.
        pinned_ids = vocabulary.unreachable_ids
        self._pieces = vocabulary.tokens.take(pinned_ids)
        self._ids = to_list_array(pinned_ids, np.arange(len(pinned_ids) + 1))
        self._uses = np.zeros(len(pinned_ids), np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offset into them."""
        data, text_offsets = to_byte_buffer(texts)
        piece_offsets = self._splitter.piece_offsets(data, text_offsets)
        ids = self._ids_of(from_byte_buffer(data, piece_offsets))
        first_piece_indices = np.searchsorted(piece_offsets, text_offsets)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[first_piece_indices]

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        n_cached = len(self._pieces)
        encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        piece_indices = encoded.indices.to_numpy()[n_cached:]
        ids_by_piece = pa.concat_arrays(
            [self._ids, self._vocabulary.merge(encoded.dictionary[n_cached:])]
        )

        use_counts = np.bincount(piece_indices, minlength=len(ids_by_piece))
        use_counts[:n_cached] += self._uses
        retained_indices = self._worth_keeping(encoded.dictionary, use_counts)
        self._pieces = encoded.dictionary.take(retained_indices)
        self._ids, self._uses = (
            ids_by_piece.take(retained_indices),
            use_counts[retained_indices],
        )
        return ids_by_piece.take(piece_indices)

    def _worth_keeping(self, pieces: pa.Array, use_counts: np.ndarray) -> np.ndarray:
        keep_mask = pc.binary_length(pieces).to_numpy() <= WIDTHS[-1]
        if (n_to_evict := len(use_counts) - self._cached_pieces) > 0:
            keep_mask[np.argpartition(use_counts, n_to_evict - 1)[:n_to_evict]] = False
        keep_mask[: len(self._vocabulary.unreachable_ids)] = True
        return np.flatnonzero(keep_mask)


def encode_documents(
    docs_df: DataFrame, vocabulary: Vocabulary, decoded: bool = False
) -> DataFrame:
    """Tokenize each document in full, returning `doc_id`, token `ids` and UTF-8 byte `offsets`.

    If `decoded` is set, also add a `decoded` column with the ids decoded back to bytes. Null text
    is treated as empty and yields no tokens. Rows with a duplicate or null `doc_id` are encoded
    independently. Other columns are ignored, and empty input produces empty output.
    """
    encoder = Encoder(vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                ids, row_offsets = encoder.encode(batch["text"][chunk])
                data, byte_offsets = to_byte_buffer(vocabulary.tokens.take(ids))
                text_offsets = byte_offsets[row_offsets]
                relative_offsets = byte_offsets[:-1] - np.repeat(
                    text_offsets[:-1], np.diff(row_offsets)
                )
                columns = {
                    "doc_id": batch["doc_id"][chunk],
                    "ids": to_list_array(ids, row_offsets),
                    "offsets": to_list_array(
                        relative_offsets.astype(np.int32), row_offsets
                    ),
                }
                if decoded:
                    columns["decoded"] = from_byte_buffer(data, text_offsets).cast(
                        "binary"
                    )
                yield pa.record_batch(columns)

    schema = (
        "doc_id bigint, ids array<int>, offsets array<int>"
        + ", decoded binary" * decoded
    )
    return docs_df.selectExpr("bigint(doc_id)", f"{TEXT_EXPR} AS text").mapInArrow(
        encode_batches, schema
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` into a binary `decoded` column, replacing any existing column of that name.

    The output is binary because a slice of token ids may end in the middle of a character. The
    result is null if `ids` is null or contains a null or out-of-vocabulary id.
    """
    tokens = vocabulary.tokens

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        row_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
        data, byte_offsets = to_byte_buffer(token_bytes.fill_null(b""))
        n_unknown = np.diff(
            np.searchsorted(pc.indices_nonzero(token_bytes.is_null()), row_offsets)
        )
        is_valid = pc.and_(id_lists.is_valid(), n_unknown == 0)
        return pc.if_else(
            is_valid,
            from_byte_buffer(data, byte_offsets[row_offsets]).cast("binary"),
            None,
        )

    return encoded_df.withColumn("decoded", decode("ids"))
