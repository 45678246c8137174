"""Latest annual reports and element values, and the join coverage between the two sources."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firmtrail.functions.measures import value_if
from firmtrail.functions.text import case_when
from firmtrail.operators import eav
from firmtrail.operators.frames import aggregate, union_all
from firmtrail.operators.joins import lookup_join, bloom_prefilter
from firmtrail.operators.latest import latest_with_aggregates
from firmtrail.plans.staging import IS_LABELLED, RECENCY_ORDER, UNLABELLED_STATEMENT

REPORT_KEY = ("registry_code", "fiscal_year")
LINK_STATUSES = (
    "linked",
    "report_without_elements",
    "pdf_elements_only",
    "elements_without_report",
)


def reports_latest(reports_df: DataFrame) -> DataFrame:
    """Return each company-year's report from the latest release with one, regardless of its id."""
    release_count_expr = "count(DISTINCT source_name, snapshot_id) AS n_releases_seen"
    latest_df = latest_with_aggregates(
        reports_df, REPORT_KEY, RECENCY_ORDER, release_count_expr
    )
    return latest_df.selectExpr(*reports_df.columns, "n_releases_seen")


def element_reports(elements_df: DataFrame) -> DataFrame:
    """Return element row counts and the latest retrieval time of labelled rows per report id."""
    return aggregate(
        elements_df,
        ["report_id AS element_report_id"],
        "count(*) AS n_element_rows",
        f"count_if(statement_name = '{UNLABELLED_STATEMENT}') AS n_pdf_rows",
        "min(file_fiscal_year) AS file_fiscal_year",
        f"max({value_if('retrieved_at', IS_LABELLED)}) AS retrieved_at",
    )


def element_values(elements_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Return one value per report and element code, from the latest release in `element_reports`.

    An element may appear in several statements. Identical duplicates collapse to one value;
    conflicting duplicates are flagged and yield null, because any choice would be arbitrary.

    Duplicates are aggregated before the shuffle, on a key that avoids skew from large reports.
    A Bloom filter first drops nearly all rows of superseded releases, so they are never sorted.
    """
    releases_df = summary_df.selectExpr(
        "element_report_id AS report_id", "retrieved_at"
    )
    agg_df = aggregate(
        bloom_prefilter(
            elements_df.filter(IS_LABELLED), releases_df, releases_df.columns
        ),
        ["report_id AS element_report_id", "element_code", "retrieved_at"],
        *eav.duplicate_aggregates("value"),
        "min(element_label) AS element_label",
        "min(file_fiscal_year) AS file_fiscal_year",
        "min(statement_name) AS first_statement_name",
        "max(statement_name) AS last_statement_name",
        "min(snapshot_id) AS snapshot_id",
    )
    latest_df = lookup_join(
        agg_df, summary_df, ["element_report_id", "retrieved_at"], "left_semi"
    )
    return eav.resolve_duplicates(latest_df).selectExpr(
        "element_report_id",
        "element_code",
        "element_label",
        "file_fiscal_year",
        "value",
        "resolution",
        "n_rows",
        "min_value",
        "max_value",
        "first_statement_name",
        "last_statement_name",
        "snapshot_id",
    )


def report_link_coverage(latest_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Return each latest report with its `element_reports` counts, plus ids with only element rows.

    This is a full outer join, written as a left join and an anti join because Spark's skew join
    optimization supports those but not full outer joins.
    """
    join_key = ["element_report_id"]
    counts_df = summary_df.drop("retrieved_at")
    linked, without_elements, pdf_only, without_report = LINK_STATUSES
    status_expr = case_when(
        {
            without_elements: "n_element_rows IS NULL",
            pdf_only: "n_element_rows = n_pdf_rows",
        },
        otherwise=linked,
    )
    coverage_df = lookup_join(latest_df, counts_df, join_key).selectExpr(
        "element_report_id",
        "report_id",
        *REPORT_KEY,
        "coalesce(n_element_rows, 0) AS n_element_rows",
        "coalesce(n_pdf_rows, 0) AS n_pdf_rows",
        f"{status_expr} AS link_status",
    )
    unmatched_df = counts_df.join(
        latest_df.select(join_key).distinct(), join_key, "left_anti"
    ).selectExpr(
        "* EXCEPT (file_fiscal_year)",
        "file_fiscal_year AS fiscal_year",
        f"'{without_report}' AS link_status",
    )
    return union_all([coverage_df, unmatched_df])
