"""Near-duplicate detection with SimHash (Charikar, 2002) and deletion-variant signatures.

If two fingerprints differ in at most d bits and are split into d // 2 + 1 segments, some segment
differs in at most one bit, so it matches either exactly or with that bit as a wildcard. Fewer,
longer segments produce far fewer false-positive candidates than the usual d + 1 short ones.

Duplicates never cause a join explosion. Fingerprints are deduplicated first. Variants are generated
per distinct segment value, so at most two values share a signature. The fingerprints of a skewed
value are hashed into cells of bounded size, and each pair of cells emits only enough edges to
connect its matches. When joining back to the documents, hot fingerprints and components are salted
by document id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmtrail.functions.text import comma_separated
from firmtrail.llm.batches import (
    counts_by_row,
    map_text_chunks,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from firmtrail.llm.components import EDGE_SCHEMA, connected_components, to_star_edges
from firmtrail.llm.corpus import stored
from firmtrail.llm.hot_groups import find_hot_keys, salted_left_join, with_group_min_id
from firmtrail.operators.frames import aggregate
from firmtrail.operators.joins import broadcast_if_small
from firmtrail.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
CELL_SIZE = 512
PAIR_BATCH_SIZE = 1 << 20
BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of `text`: the bits set in over half its XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words is a single
    shingle, and a null text or one with no words gives zero.
    """
    return map_text_chunks(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    `component_id` is the smallest id reachable through fingerprints within Hamming distance
    `max_distance`. Null and empty texts have fingerprint zero and are clustered like any other.
    Duplicate rows are preserved. Null ids belong to components but are ignored when choosing the
    component id. Other columns are ignored, and empty input gives empty output.
    """
    hashed = stored(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint")),
        "simhash",
    )
    n_rows = hashed.count()
    members = _with_component_root(hashed, "doc_id", n_rows, max_distance)
    return with_group_min_id(members, "root", "doc_id", n_rows).selectExpr(
        "doc_id", "fingerprint", "smallest AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each `cluster_near_duplicates` component.

    Rows are keyed by id and text, so exactly one is kept even if ids are duplicated or null.
    """
    key = F.expr(
        "struct(doc_id IS NULL AS has_no_id, doc_id, xxhash64(text) AS text_hash) AS key"
    )
    keyed = stored(
        docs.select(key, fingerprint(shingle_words).alias("fingerprint")), "simhash"
    )
    n_rows = keyed.count()
    with_root = _with_component_root(keyed, "key", n_rows, max_distance)
    members = aggregate(with_root, ["root", "key"], "count(*) AS n_rows")
    with_min_key = with_group_min_id(members, "root", "key", n_rows)
    duplicates = broadcast_if_small(
        with_min_key.filter("key <> smallest OR n_rows > 1").selectExpr(
            "key", "key = smallest AS stays"
        )
    )
    rows = docs.select(key, F.struct("*").alias("row"))
    deduplicated = rows.join(
        duplicates.filter("stays"), "key", "left_semi"
    ).dropDuplicates(["key"])
    return rows.join(duplicates, "key", "left_anti").union(deduplicated).select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Build (`node`, `parent`) edges that connect `fingerprint` values within `max_distance` bits.

    The edges have the same connected components as the full set of matching pairs. Pass distinct
    fingerprints: duplicates do not affect connectivity, but create unnecessary cells.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63.")
    cells = materialize(
        _bucket_fingerprints(fingerprints, max_distance // 2 + 1, cell_size)
    )
    pairs = _candidate_cell_pairs(cells)
    for side in ("left", "right"):
        join_keys = ["segment", f"{side}_value", f"{side}_cell"]
        members = cells.select("segment", "value", "cell", "members").toDF(
            *join_keys, f"{side}_members"
        )
        pairs = pairs.join(members, join_keys)
    self_pairs = cells.filter("size(members) > 1").select("members", "members")
    candidates = pairs.select("left_members", "right_members").union(self_pairs)
    return candidates.mapInArrow(
        partial(_verify_candidate_pairs, max_distance=max_distance), EDGE_SCHEMA
    )


def _with_component_root(
    df: DataFrame, id_column: str, n_rows: int, max_distance: int
) -> DataFrame:
    """Add `root`, the smallest fingerprint in each row's connected component."""
    counts = stored(df.groupBy("fingerprint").count(), "fingerprints")
    edges = build_fingerprint_edges(counts, max_distance)
    roots = connected_components(edges).toDF("fingerprint", "root")
    joined = salted_left_join(
        df, roots, ["fingerprint"], find_hot_keys(counts, n_rows), id_column
    )
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _bucket_fingerprints(
    fingerprints: DataFrame, n_segments: int, cell_size: int
) -> DataFrame:
    """Group distinct fingerprints by segment value, splitting large groups into multiple cells."""
    segments = comma_separated(
        f"struct({low} AS segment, {high - low} AS width,"
        f" shiftrightunsigned(shiftleft(fingerprint, {64 - high}), {64 - high + low}) AS value)"
        for low, high in pairwise(64 * n // n_segments for n in range(n_segments + 1))
    )
    exploded = fingerprints.selectExpr("fingerprint", f"inline(array({segments}))")
    sizes = aggregate(
        exploded, ["segment", "value"], f"int(ceil(count(*) / {cell_size})) AS n_cells"
    )
    hot_values = broadcast_if_small(sizes.filter("n_cells > 1"))
    return aggregate(
        exploded.join(hot_values, ["segment", "value"], "left").fillna({"n_cells": 1}),
        [
            "segment",
            "width",
            "value",
            "n_cells",
            "pmod(hash(fingerprint), n_cells) AS cell",
        ],
        "collect_set(fingerprint) AS members",
    )


def _candidate_cell_pairs(cells: DataFrame) -> DataFrame:
    """Return pairs of distinct cells whose values are equal or share a one-wildcard variant."""
    values = cells.select("segment", "width", "value", "n_cells").distinct()
    variants = values.selectExpr("*", "explode(sequence(0, width - 1)) AS wildcard")

    def build_signatures(side: str, masked_bit: int) -> DataFrame:
        return variants.filter(f"getbit(value, wildcard) = {masked_bit}").selectExpr(
            "segment",
            "wildcard",
            "value & ~shiftleft(1L, wildcard) AS variant",
            f"n_cells AS n_{side}",
        )

    one_bit_apart = (
        build_signatures("left", 0)
        .join(
            build_signatures("right", 1).hint("merge"),
            ["variant", "wildcard", "segment"],
        )
        .selectExpr(
            "segment",
            "variant",
            "variant | shiftleft(1L, wildcard)",
            "n_left",
            "n_right",
        )
    )
    same_value = values.filter("n_cells > 1").select(
        "segment", "value", "value", "n_cells", "n_cells"
    )
    return (
        one_bit_apart.union(same_value)
        .toDF("segment", "left_value", "right_value", "n_left", "n_right")
        .selectExpr("*", "explode(sequence(0, n_left - 1)) AS left_cell")
        .repartition("segment", "left_value", "left_cell")
        .selectExpr("*", "explode(sequence(0, n_right - 1)) AS right_cell")
        .filter("left_value <> right_value OR left_cell < right_cell")
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each cell pair's fingerprints in bounded chunks and yield edges for the matches."""
    for batch in batches:
        n_left, n_right = (
            column.value_lengths().to_numpy() for column in batch.columns
        )
        chunk_ids = np.cumsum(n_left.astype(np.int64) * n_right) // PAIR_BATCH_SIZE
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
        ):
            left, right = _expand_pairs(batch[0][start:stop], batch[1][start:stop])
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield to_star_edges(left[is_match], right[is_match])


def _expand_pairs(
    left: pa.ListArray, right: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    n_left = left.value_lengths().to_numpy()
    n_right = right.value_lengths().to_numpy()
    pair_counts = np.repeat(n_right, n_left)
    right_starts = np.repeat(lengths_to_offsets(n_right)[:-1], n_left)
    offsets = lengths_to_offsets(pair_counts)
    left_idx = offsets_to_row_indices(offsets)
    right_idx = np.arange(offsets[-1]) + (right_starts - offsets[:-1])[left_idx]
    return left.flatten().to_numpy()[left_idx], right.flatten().to_numpy()[right_idx]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes = [
        _hash_shingles(text, shingle_words)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    offsets = lengths_to_offsets([len(text_hashes) for text_hashes in hashes])
    hash_bytes = (
        np.concatenate(hashes).astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
    )
    bits = BYTE_TO_BITS.astype(np.float64)
    bit_counts = np.hstack(
        [counts_by_row(column, offsets, 256) @ bits for column in hash_bytes.T]
    )
    majority = np.packbits(
        2 * bit_counts > np.diff(offsets)[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority.view("<i8").ravel())


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    return np.fromiter(hashes, np.uint64)
