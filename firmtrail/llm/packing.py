"""Shortest-pack-first histogram packing of documents into training sequences (Krell et al., 2021).

The packing plan is built from the histogram of piece lengths, which has at most `capacity` rows
regardless of corpus size. It consists of patterns: lists of lengths, each with a sequence count.
The n-th piece of a given length is assigned to the n-th slot of that length across the patterns.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmtrail.llm.batches import (
    from_byte_buffer,
    iter_chunks,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from firmtrail.llm.bpe import Encoder
from firmtrail.llm.corpus import TEXT_EXPR, stored
from firmtrail.llm.merges import Vocabulary
from firmtrail.operators.frames import aggregate

SEQUENCE_CAPACITY = 2048
PIECES_PER_BUCKET = 256
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "n_places",
    "first_sequence",
    "first_offset",
    "repeats",
)


class PackingPattern(NamedTuple):
    """A layout for `n_sequences` sequences of `used` tokens, as `runs` of (length, piece count)."""

    used: int
    runs: tuple[tuple[int, int], ...]
    n_sequences: int

    def extended(self, length: int, repeats: int, n_sequences: int) -> PackingPattern:
        """Return a pattern for `n_sequences` sequences with `repeats` more pieces of `length`."""
        runs = Counter(dict(self.runs)) + Counter({length: repeats})
        return PackingPattern(
            self.used + length * repeats, tuple(runs.items()), n_sequences
        )


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Tokenize each full text, append `eos_id`, and split after every `capacity` tokens.

    Each piece has `doc_id`, its `start` token offset in the document, its `length`, `doc_tokens`,
    and its `ids` as little-endian 32-bit integers. A document that fits in one sequence is never
    split. Null or empty text yields only `eos_id`. Rows with duplicate or null ids are split
    independently, and other columns are ignored.
    """
    encoder = Encoder(vocabulary)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                ids, offsets = encoder.encode(batch["text"][chunk])
                ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype("<u4")
                doc_tokens = np.diff(offsets).astype(np.int64) + 1
                piece_offsets = lengths_to_offsets(-(-doc_tokens // capacity))
                doc_idx = offsets_to_row_indices(piece_offsets)
                start = (np.arange(len(doc_idx)) - piece_offsets[doc_idx]) * capacity
                length = np.minimum(doc_tokens[doc_idx] - start, capacity)
                piece_ids = from_byte_buffer(
                    ids_with_eos.view(np.uint8),
                    lengths_to_offsets(length) * ids_with_eos.itemsize,
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(doc_idx),
                        "start": start,
                        "length": length,
                        "doc_tokens": doc_tokens[doc_idx],
                        "ids": piece_ids.cast("binary"),
                    }
                )

    return docs.selectExpr("bigint(doc_id)", f"{TEXT_EXPR} AS text").mapInArrow(
        split_documents, PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    bucket_pieces: int = PIECES_PER_BUCKET,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it; both start at 0 and leave no gaps.

    Requires `doc_id`, `start` and a `length` from 1 to `capacity`; other lengths raise ValueError.
    Duplicate rows each get their own slot. Existing columns with the two output names are replaced,
    and all others pass through. The result is independent of input partitioning, and empty input
    gives empty output.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = f"if(length BETWEEN 1 AND {capacity}, bigint(length), NULL)"
    histogram = dict(aggregate(pieces, [valid_length], "count(*)").collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    placements = pieces.sparkSession.createDataFrame(
        _build_placements(plan_patterns(histogram, capacity))
    )
    assigned = (
        _rank_within_length(pieces, histogram, bucket_pieces)
        .join(F.broadcast(placements), "length")
        .withColumn("nth", F.expr("rank - first_rank"))
        .filter("nth >= 0 AND nth < n_places")
    )
    return assigned.selectExpr(
        "piece.*",
        "first_sequence + nth DIV repeats AS sequence_id",
        "first_offset + nth % repeats * length AS offset",
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `n_tokens`, piece `lengths` and binary `ids`.

    The ids are padded to `capacity`, unless the token count is a power of two.
    """
    sequences = aggregate(
        packed,
        ["sequence_id"],
        "sum(length) AS n_tokens",
        "sort_array(collect_list(struct(offset, length, ids))) AS pieces",
    )
    concatenated_ids = "aggregate(pieces.ids, X'', (head, more) -> concat(head, more))"
    n_bytes = f"int(4 * if(bit_count(n_tokens) = 1, n_tokens, {capacity}))"
    padded_ids = (
        f"rpad({concatenated_ids}, {n_bytes}, X'{pad_id.to_bytes(4, 'little').hex()}')"
    )
    return sequences.selectExpr(
        "sequence_id", "n_tokens", "pieces.length AS lengths", f"{padded_ids} AS ids"
    )


def plan_patterns(
    histogram: Mapping[int, int], capacity: int = SEQUENCE_CAPACITY
) -> list[PackingPattern]:
    """Assign lengths in descending order, each to the shortest sequences that can fit it.

    Each length splits at most one pattern and creates at most two new ones, so there are at most
    3 * `capacity` patterns.
    """
    patterns: list[PackingPattern] = []
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(n_remaining, shortest.n_sequences)
            heapq.heappush(patterns, shortest.extended(length, 1, n_assigned))
            if n_unchanged := shortest.n_sequences - n_assigned:
                heapq.heappush(patterns, shortest._replace(n_sequences=n_unchanged))
            n_remaining -= n_assigned
        # No existing sequence fits the remaining pieces, so fill each new one with as many as fit.
        n_full, remainder = divmod(n_remaining, capacity // length)
        for repeats, n_sequences in ((capacity // length, n_full), (remainder, 1)):
            if repeats and n_sequences:
                heapq.heappush(
                    patterns,
                    PackingPattern(0, (), 0).extended(length, repeats, n_sequences),
                )
    return sorted(patterns, reverse=True)


def _build_placements(patterns: list[PackingPattern]) -> pa.Table:
    """Build a lookup table with each pattern run's rank range, first sequence id and offset."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            n_slots = repeats * pattern.n_sequences
            rows.append(
                (length, next_rank[length], n_slots, first_sequence, offset, repeats)
            )
            next_rank[length] += n_slots
            offset += length * repeats
        first_sequence += pattern.n_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(PLACEMENT_COLUMNS)).T),
        PLACEMENT_COLUMNS,
    )


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], bucket_pieces: int
) -> DataFrame:
    """Rank the pieces of each length from 0, avoiding partition skew on common lengths.

    Pieces of a length are hashed into buckets, and each bucket's ranks follow the previous bucket's.
    A length with n pieces has at most about sqrt(n) buckets, so the running sum is also cheap.
    """
    counts = np.array(
        [histogram.get(n, 0) for n in range(max(histogram, default=0) + 1)]
    )
    n_buckets = (
        np.minimum(counts // bucket_pieces, np.sqrt(counts)).astype(np.int64) + 1
    )
    n_buckets_expr = f"cast(split('{','.join(map(str, n_buckets))}', ',') AS array<int>)[int(length)]"
    bucketed = pieces.selectExpr(
        "length",
        f"pmod(xxhash64(doc_id, start), {n_buckets_expr}) AS bucket",
        "struct(*) AS piece",
    )
    bucket_sizes = bucketed.groupBy("length", "bucket").count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - F.col("count")
    bucket_window = Window.partitionBy("length", "bucket").orderBy(
        "piece.doc_id", "piece.start", F.xxhash64("piece")
    )
    return (
        bucketed.withColumn("nth", F.row_number().over(bucket_window) - 1)
        .join(bucket_sizes.withColumn("n_before", bucket_offset), ["length", "bucket"])
        .selectExpr("length", "n_before + nth AS rank", "piece")
    )
