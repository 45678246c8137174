"""Equi-joins that handle key skew on the left side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtrail.functions.text import comma_separated
from firmtrail.operators.frames import aggregate, collect_aggregates
from firmtrail.storage.scratch import materialize

BROADCAST_BYTES = 64 * 1024 * 1024
ROW_OVERHEAD_BYTES = 64
FILTER_WORDS = 2**19


def lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one row per key, allowing Spark to split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle. A table just aggregated by the join key does not, leaving the hot key in one task. The
    extra hash key forces a new shuffle on both sides. A table that is small at runtime is still
    broadcast, and null keys never match.
    """
    key_hash = f"xxhash64({comma_separated(on)}) AS _key_hash"
    left = df.selectExpr("*", key_hash)
    right = table.selectExpr("*", key_hash)
    return left.join(right, ["_key_hash", *on], how).drop("_key_hash")


def bloom_prefilter(df: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter `df` to the rows whose key may be in `table`, without shuffling `df`.

    Key types must match on both sides. The table's keys are broadcast as a Bloom filter of at most
    `FILTER_WORDS` words. There are no false negatives, but false positives increase with the number
    of keys, so an exact join must follow.
    """
    key_hash = f"xxhash64({comma_separated(on)})"
    word_index = f"pmod({key_hash}, {FILTER_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (40, 46, 52)
    )
    bloom = F.broadcast(
        aggregate(table, [f"{word_index} AS _word"], f"bit_or({mask}) AS _bits")
    )
    return df.join(
        bloom, F.expr(f"{word_index} = _word AND (({mask}) & ~_bits) = 0"), "left_semi"
    )


def broadcast_if_small(
    table: DataFrame, limit_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Materialize the table and add a broadcast hint if its estimated size is within the limit.

    Use it when joining a list of files or snapshots to their rows: the strategy is chosen before
    the rows are shuffled. Above the limit, a sort-merge join is used and AQE handles any skew.
    """
    materialized = materialize(table)
    row_bytes = f"octet_length(cast(struct(*) AS string)) + {ROW_OVERHEAD_BYTES}"
    n_bytes = collect_aggregates(
        materialized, n_bytes=f"coalesce(sum({row_bytes}), 0)"
    ).n_bytes
    return (
        F.broadcast(materialized)
        if n_bytes <= limit_bytes
        else materialized.hint("merge")
    )
