"""Pivot and unpivot operations that preserve nulls."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from firmtrail.functions.measures import value_if
from firmtrail.functions.text import comma_separated, literal


def unpivot_groups(
    df: DataFrame,
    id_columns: Sequence[str],
    label: str,
    groups: Mapping[str, Mapping[str, str]] | Mapping[int, Mapping[str, str]],
) -> DataFrame:
    """Unpivot to exactly one row per input row and group, even if all its values are null.

    `groups` maps each value of the `label` column to the group's `{output column: expression}`.
    There is no shuffle, input partitioning is preserved, and unused output columns are pruned.
    """
    literals = {
        name: literal(name) if isinstance(name, str) else str(name) for name in groups
    }

    def build_case_expr(column: str) -> str:
        cases = (
            f"WHEN {literals[name]} THEN {group[column]}"
            for name, group in groups.items()
        )
        return f"CASE {label} {' '.join(cases)} END AS {column}"

    output_columns = next(iter(groups.values()))
    exploded = df.selectExpr(
        "*", f"explode(array({comma_separated(literals.values())})) AS {label}"
    )
    return exploded.selectExpr(
        *id_columns, label, *map(build_case_expr, output_columns)
    )


def pivot_aggregates(
    attribute: str, value: str, columns: Mapping[str, str]
) -> list[str]:
    """Build aggregates that pivot one value per entity and attribute into `{column: attribute}`.

    Unlike `pivot`, they can share one aggregation with counts over all the other attributes.
    """
    return [
        f"max({value_if(value, f'{attribute} = {literal(code)}')}) AS {column}"
        for column, code in columns.items()
    ]


def histogram(
    df: DataFrame, bin_column: str, count_column: str, n_bins: int
) -> DataFrame:
    """Sum `count_column` per bin, zero-filling any empty bins from 1 to `n_bins`."""
    all_bins = df.sparkSession.range(1, n_bins + 1, numPartitions=1)
    zeros = all_bins.selectExpr(f"int(id) AS {bin_column}", f"0L AS {count_column}")
    filled = df.select(bin_column, count_column).unionByName(zeros)
    return filled.groupBy(bin_column).sum(count_column).toDF(bin_column, count_column)
