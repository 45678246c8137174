"""Helpers for processing Arrow text columns as flat NumPy arrays within a task.

A list of lists is represented by a `values` array and an `offsets` array: list i is
`values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from firmtrail.llm.corpus import TEXT_EXPR

CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
ROW_BYTES = 256


class TokenizedWords(NamedTuple):
    """64-bit hashes of distinct words, each occurrence's index into them, and row offsets."""

    hashes: np.ndarray
    indices: np.ndarray
    offsets: np.ndarray


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most `chunk_bytes` plus one text, to bound memory usage."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES)
    starts = np.flatnonzero(np.diff(ends // chunk_bytes, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def map_text_chunks(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply `func` to chunks of the `text` column in an Arrow UDF, producing one value per row."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in iter_chunks(texts)])

    return apply_in_chunks(F.expr(TEXT_EXPR))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a null-free text array. Only the offsets are copied."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sums_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    sums = np.zeros(len(offsets) - 1)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.float64
    )
    return sums


def counts_by_row(values: np.ndarray, offsets: np.ndarray, n_values: int) -> np.ndarray:
    """Return a count matrix with one row per list and one column per value below `n_values`."""
    n_rows = len(offsets) - 1
    flat_indices = np.repeat(np.arange(n_rows) * n_values, np.diff(offsets))
    flat_indices += values
    return np.bincount(flat_indices, minlength=n_rows * n_values).reshape(
        n_rows, n_values
    )


def tokenize_words(texts: pa.Array) -> TokenizedWords:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.flatten().dictionary_encode()
    unique_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    indices = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_positions = np.flatnonzero(indices == encoded.dictionary.index("").as_py())
    return TokenizedWords(
        hashes.view(np.int64),
        np.delete(indices, empty_positions),
        offsets - np.searchsorted(empty_positions, offsets),
    )
