"""Data freshness and register match coverage summaries for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firmtrail.operators.frames import aggregate


def newest_snapshot_times(catalogue: DataFrame) -> DataFrame:
    """Return one row: the latest retrieval and publisher update times, and the snapshot count."""
    return catalogue.selectExpr(
        "max(retrieved_at) AS newest_retrieved_at",
        "max(publisher_last_modified_at) AS newest_publisher_modified_at",
        "count(*) AS n_snapshots",
    )


def match_reason_summary(coverage: DataFrame) -> DataFrame:
    """Count companies in the tax data by match reason, overall and reporting in the latest quarter.

    The window functions run over pre-aggregated counts, at most one row per reason and quarter.
    """
    quarterly_counts = aggregate(
        coverage,
        ["match_reason", "last_reporting_year_quarter AS quarter"],
        "count(*) AS n",
    )
    reason_counts = aggregate(
        quarterly_counts.selectExpr("*", "max(quarter) OVER () AS newest"),
        ["match_reason"],
        "sum(n) AS n_companies",
        "sum(if(quarter = newest, n, 0)) AS n_reporting_in_newest_quarter",
    )
    position_expr = (
        "row_number() OVER (ORDER BY n_companies DESC, match_reason) AS sort_position"
    )
    return reason_counts.selectExpr("*", position_expr)
