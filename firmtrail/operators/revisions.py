"""Column-level change detection between a key's consecutive releases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from firmtrail.functions.text import comma_separated, literal


def detect_value_changes(
    df: DataFrame, key: Sequence[str], release: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return one row per tracked column that differs from the key's previous release.

    The tracked columns must share a type and are replaced by `attribute`, `previous_value` and
    `value`; `previous_<release>` is added and other columns come from the later row. Releases
    without the key are skipped, a first appearance is not a change, and comparisons are null-safe.

    `df` must have one row per key and release, so the number of releases bounds each window.
    Rows are compared in wide format, so only changed rows are unpivoted.
    """
    window = f"OVER (PARTITION BY {comma_separated(key)} ORDER BY {release})"
    other_columns = [column for column in df.columns if column not in tracked_columns]
    names = f"array({comma_separated(map(literal, tracked_columns))})"
    return (
        df.selectExpr(
            *other_columns, f"array({comma_separated(tracked_columns)}) AS _now"
        )
        .selectExpr(
            "*",
            f"lag({release}) {window} AS previous_{release}",
            f"lag(_now) {window} AS _before",
        )
        .filter("_before <> _now")
        .selectExpr("*", "posexplode(_now) AS (_position, value)")
        .selectExpr(
            "*",
            f"{names}[_position] AS attribute",
            "_before[_position] AS previous_value",
        )
        .filter("value IS DISTINCT FROM previous_value")
        .drop("_now", "_before", "_position")
    )
