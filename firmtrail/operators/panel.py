"""Matched-panel comparison: growth measured on the units observed in both periods.

Raw totals also change when units enter or leave the data. Matched sums do not, and they stay
additive, so they can be rolled up to any level before dividing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from firmtrail.functions.measures import sum_if
from firmtrail.functions.text import all_not_null, comma_separated


def with_lagged_values(
    panel: DataFrame,
    unit_key: Sequence[str],
    period: str,
    lags: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """Add lagged columns from `{new column: (column, lag)}`; null if that exact period is missing.

    `period` must be an integer index and the panel must have one row per unit and period, so the
    number of periods bounds each window. All lags share one sort, which avoids self-joins.
    """
    window = f"PARTITION BY {comma_separated(unit_key)} ORDER BY _period"
    lag_exprs = [
        f"max({column}) OVER ({window} RANGE BETWEEN {lag} PRECEDING AND {lag} PRECEDING)"
        f" AS {name}"
        for name, (column, lag) in lags.items()
    ]
    return (
        panel.selectExpr("*", f"{period} AS _period")
        .selectExpr("*", *lag_exprs)
        .drop("_period")
    )


def matched_count(current: str, previous: str) -> str:
    """Build an expression that counts the units with non-null values in both periods."""
    return f"count_if({all_not_null([current, previous])})"


def matched_sums(
    current: str, previous: str, alias_template: str = "matched_{}"
) -> list[str]:
    """Build a sum expression for each period over the units with non-null values in both.

    `alias_template` is formatted with 'current' or 'previous'.
    """
    is_matched = all_not_null([current, previous])
    return [
        f"{sum_if(current, is_matched)} AS {alias_template.format('current')}",
        f"{sum_if(previous, is_matched)} AS {alias_template.format('previous')}",
    ]
