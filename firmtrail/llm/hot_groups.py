"""Joins and window functions for skewed data, where one key may hold any fraction of the rows.

Rows are first counted per key, which aggregates map-side before the shuffle. Hot keys are then
salted by row id, so no task receives all of a hot key's rows, with or without adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtrail.operators.frames import aggregate

# A key is hot if it has more than `HOT_KEY_ROW_THRESHOLD` rows and more than 1 / `MAX_HOT_KEYS` of
# all rows. This caps the number of hot keys at `MAX_HOT_KEYS`, so they are safe to broadcast.
HOT_KEY_ROW_THRESHOLD = 1_024
MAX_HOT_KEYS = 262_144


def find_hot_keys(key_counts: DataFrame, n_rows: int) -> DataFrame:
    """Return the hot keys with a broadcast hint.

    `key_counts` must have fixed-width columns, including a `count` that sums to at most `n_rows`.
    """
    return F.broadcast(
        key_counts.filter(
            F.col("count") > max(HOT_KEY_ROW_THRESHOLD, n_rows // MAX_HOT_KEYS)
        )
    )


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    hot_keys: DataFrame,
    id_col: str,
) -> DataFrame:
    """Left-join `right`, which must have one row per join key, salting hot keys to avoid skew.

    `hot_keys` is the result of `find_hot_keys` for the first join column. A hot key with n rows is
    split into ceil(sqrt(n)) salt buckets, and its rows in `right` are replicated to each bucket.
    """

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_counts = df.join(hot_keys.select(on[0], "count"), on[0], "left")
        return with_counts.selectExpr(*df.columns, f"{salt_expr} AS salt")

    n_buckets = "ceil(sqrt(coalesce(count, 1)))"
    salted_left = add_salt(left, f"pmod(xxhash64({id_col}), {n_buckets})")
    replicated_right = add_salt(right, f"explode(sequence(0L, {n_buckets} - 1))")
    return salted_left.join(replicated_right, [*on, "salt"], "left").drop("salt")


def with_group_min_id(
    df: DataFrame, group_col: str, id_col: str, n_rows: int
) -> DataFrame:
    """Add `smallest`, the minimum id in each row's group. `df` must have at most `n_rows` rows.

    Hot keys get their minimum from an aggregate, so the window sorts only partitions of bounded size.
    """
    group_stats = aggregate(
        df, [group_col], f"min({id_col}) AS smallest", "count(*) AS count"
    )
    salt_expr = f"if(count IS NULL, 0, xxhash64({id_col}))"
    window_min = f"min({id_col}) OVER (PARTITION BY {group_col}, {salt_expr})"
    return df.join(find_hot_keys(group_stats, n_rows), group_col, "left").selectExpr(
        *df.columns, f"coalesce(smallest, {window_min}) AS smallest"
    )
