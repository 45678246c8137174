"""Schema drift: which columns appear in each family's files, and how often they are populated."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firmtrail.functions.parsing import COUNT
from firmtrail.operators.frames import aggregate, union_all
from firmtrail.operators.reshape import unpivot_groups
from firmtrail.sources.families import FAMILIES, Family, family_name_expr
from firmtrail.sources.lake import Lake


def schema_drift(lake: Lake) -> DataFrame:
    """Return one row per family and column name found in any of that family's snapshots."""
    snapshots = lake.conversion_log().selectExpr("*", f"{family_name_expr()} AS family")
    column_stats = aggregate(
        snapshots.selectExpr("family", "snapshot_id", "explode(header) AS column_name"),
        ["family", "column_name"],
        "count(*) AS n_snapshots",
        "min(snapshot_id) AS first_snapshot_id",
        "max(snapshot_id) AS last_snapshot_id",
    )
    family_totals = aggregate(
        snapshots,
        ["family"],
        "count(*) AS n_files",
        f"sum({COUNT.parse('rows_kept')}) AS n_rows",
    )
    non_null_counts = union_all(
        _count_non_empty_values(lake.rows(family), family) for family in FAMILIES
    )
    return (
        column_stats.join(non_null_counts, ["family", "column_name"], "left")
        .join(family_totals, "family")
        .selectExpr(
            "family",
            "column_name",
            "n_snapshots",
            "n_files - n_snapshots AS n_snapshots_without",
            "first_snapshot_id",
            "last_snapshot_id",
            "n_rows",
            "coalesce(n_filled, 0) AS n_filled",
        )
    )


def _count_non_empty_values(df: DataFrame, family: Family) -> DataFrame:
    wide_counts = df.selectExpr(
        *(f"count({field}) AS {field}" for field in family.fields)
    )
    known_counts = unpivot_groups(
        wide_counts,
        [],
        "column_name",
        {field: {"n_filled": field} for field in family.fields},
    )
    extra_counts = aggregate(
        df.selectExpr("explode(extra_fields) AS (column_name, value)"),
        ["column_name"],
        "count(value) AS n_filled",
    )
    return union_all([known_counts, extra_counts]).selectExpr(
        f"'{family.name}' AS family", "*"
    )
