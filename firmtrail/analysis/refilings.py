"""Refiled annual reports: restated values and the report ids their elements are stored under."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firmtrail.operators.chains import resolve_roots
from firmtrail.operators.eav import diff_releases
from firmtrail.operators.frames import aggregate
from firmtrail.operators.joins import lookup_join
from firmtrail.operators.latest import latest_per_key
from firmtrail.plans.staging import IS_LABELLED, RECENCY_ORDER


def element_restatements(elements: DataFrame) -> DataFrame:
    """Find values changed, added or removed between consecutive releases of a report."""
    differences = diff_releases(
        elements.filter(IS_LABELLED),
        "report_id",
        "element_code",
        "value",
        "retrieved_at",
    )
    return differences.selectExpr("*", "value - previous_value AS delta")


def filled_report_placement(
    latest_reports: DataFrame, elements: DataFrame
) -> DataFrame:
    """Count reports that reference another report, by year and by which id has the elements.

    The models only look up the filled report's id; `n_under_own_only` counts the reports they miss.
    """
    flagged = _flag_ids_with_elements(
        latest_reports, elements, "element_report_id", "under_filled"
    )
    flagged = _flag_ids_with_elements(flagged, elements, "report_id", "under_own")
    is_referring = "filled_report_id <> report_id"
    return aggregate(
        flagged,
        ["fiscal_year"],
        "count(*) AS n_reports",
        f"count_if({is_referring}) AS n_referring",
        f"count_if({is_referring} AND under_filled AND NOT under_own) AS n_under_filled_only",
        f"count_if({is_referring} AND under_own AND NOT under_filled) AS n_under_own_only",
        f"count_if({is_referring} AND under_own AND under_filled) AS n_under_both",
        f"count_if({is_referring} AND NOT (under_own OR under_filled)) AS n_under_neither",
    )


def filled_report_chains(reports: DataFrame, elements: DataFrame) -> DataFrame:
    """Resolve each report's reference chain to its root and the first id that has elements."""
    edges = latest_per_key(reports, ["report_id"], RECENCY_ORDER).selectExpr(
        "report_id AS node", "filled_report_id AS target"
    )
    flagged_edges = _flag_ids_with_elements(
        edges.filter("target IS NOT NULL"), elements, "target", "is_target_marked"
    )
    return resolve_roots(flagged_edges).selectExpr(
        "node AS report_id",
        "root AS root_report_id",
        "int(n_hops) AS n_hops",
        "is_cyclic",
        "first_marked AS holder_report_id",
    )


def _flag_ids_with_elements(
    df: DataFrame, elements: DataFrame, id_col: str, flag_col: str
) -> DataFrame:
    ids_with_elements = elements.selectExpr(
        f"report_id AS {id_col}", "true AS _has"
    ).distinct()
    return lookup_join(df, ids_with_elements, [id_col]).selectExpr(
        "* EXCEPT (_has)", f"_has IS TRUE AS {flag_col}"
    )
