"""Deduplicate overlapping and revised releases to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from firmtrail.functions.text import comma_separated
from firmtrail.operators.frames import aggregate


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest `order` for each key, preserving its nulls.

    Spark also applies the rank limit before the shuffle, so each input partition emits one row per
    key regardless of how many duplicates it contains.
    """
    order_desc = comma_separated(f"{column} DESC" for column in order)
    rank = f"row_number() OVER (PARTITION BY {comma_separated(key)} ORDER BY {order_desc}) AS _rank"
    return df.selectExpr("*", rank).filter("_rank = 1").drop("_rank")


def latest_with_aggregates(
    df: DataFrame, key: Sequence[str], order: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Return `latest_per_key` with aggregates over all of a key's rows, such as a release count.

    A key missing from later releases keeps its last row. Both sides are already partitioned by the
    key, so the join adds no shuffle, and Spark prunes the aggregates if they are unused.
    """
    return latest_per_key(df, key, order).join(
        aggregate(df, key, *agg_exprs), list(key), "left"
    )
