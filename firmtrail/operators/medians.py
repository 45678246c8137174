"""Exact medians of groups too large for one task.

Spark's `median` collects every distinct value of a group in one task. Here a quantile sketch first
finds narrow bounds around the median, and all values are clamped to those bounds. This preserves
the median while reducing n values to about sqrt(n) distinct ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import isqrt

from pyspark.sql import DataFrame

from firmtrail.functions.measures import value_if
from firmtrail.functions.text import comma_separated
from firmtrail.operators.frames import aggregate
from firmtrail.operators.joins import broadcast_if_small
from firmtrail.storage.scratch import materialize

SKETCH_MARGIN_FACTOR = 3


def aggregate_with_medians(
    df: DataFrame, group_by: Sequence[str], medians: Mapping[str, str], *agg_exprs: str
) -> DataFrame:
    """Compute `agg_exprs` and exact `medians`, given as `{name: expression}`, for each group.

    Nulls are ignored, and an even count averages the two middle values. The input is materialized,
    so pass only the required columns.
    """
    values = [
        f"cast({expression} AS double) AS _{name}"
        for name, expression in medians.items()
    ]
    df = materialize(df.selectExpr("*", *values))
    accuracy = max(isqrt(df.count()), 4 * SKETCH_MARGIN_FACTOR)
    keyed = df.selectExpr("*", f"struct({comma_separated(group_by)}) AS _group")
    bounds = aggregate(
        keyed, ["_group"], *(_median_bounds(name, accuracy) for name in medians)
    )
    with_bounds = keyed.join(broadcast_if_small(bounds), "_group")
    return aggregate(
        with_bounds, group_by, *agg_exprs, *map(_median_within_bounds, medians)
    )


def _median_bounds(name: str, accuracy: int) -> str:
    """Build an expression for the median's bounds; null for groups too small to need them.

    The margin exceeds the sketch's maximum relative rank error of `1 / accuracy`.
    """
    margin = SKETCH_MARGIN_FACTOR / accuracy
    bounds = f"percentile_approx(_{name}, array({0.5 - margin}D, {0.5 + margin}D), {accuracy})"
    return f"{value_if(bounds, f'count(_{name}) > {2 * accuracy}')} AS _{name}_bracket"


def _median_within_bounds(name: str) -> str:
    """Build a median expression over clamped values that raises if the median is out of bounds."""
    value = f"_{name}"
    low = f"_{name}_bracket[0]"
    high = f"_{name}_bracket[1]"
    clamped = f"if({value} < {low}, {low}, if({value} > {high}, {high}, {value}))"
    max_tail_count = f"greatest(count_if({value} < {low}), count_if({value} > {high}))"
    return (
        f"if({max_tail_count} > 0 AND 2 * {max_tail_count} >= count({value}),"
        f" raise_error('The bracket misses the middle of {name}.'), median({clamped})) AS {name}"
    )
