"""The checks that a build must pass before it is published."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firmtrail.functions.measures import safe_divide
from firmtrail.operators.expectations import (
    RowCheck,
    check_row_count,
    check_rows,
    check_unique,
)
from firmtrail.operators.frames import aggregate, union_all
from firmtrail.operators.scd2 import check_history_integrity
from firmtrail.plans.models import Models
from firmtrail.plans.tax import IS_COMPANY, YEAR_KEY

MIN_MATCH_RATE = 0.97


def register_match_rate(
    coverage: DataFrame, min_rate: float = MIN_MATCH_RATE
) -> DataFrame:
    """Return one row with the register match rate of companies reporting in the latest quarter.

    Earlier quarters are excluded because the tax history retains companies that were since deleted.
    """
    quarterly_counts = aggregate(
        coverage.filter("last_reporting_year_quarter IS NOT NULL"),
        ["last_reporting_year_quarter AS year_quarter"],
        "count(*) AS n_companies",
        "count_if(is_matched) AS n_matched",
    )
    rate_expr = safe_divide("newest.n_matched", "newest.n_companies")
    return quarterly_counts.selectExpr("max(struct(*)) AS newest").selectExpr(
        "newest.year_quarter",
        "coalesce(newest.n_companies, 0) AS n_companies",
        "coalesce(newest.n_matched, 0) AS n_matched",
        f"{rate_expr} AS match_rate",
        f"({rate_expr} < {min_rate}D) IS NOT TRUE AS passed",
    )


def model_checks(models: Models) -> DataFrame:
    """Check row counts, key uniqueness, SCD2 integrity, value ranges and join coverage."""
    release_keys = models.tax_years_typed.selectExpr(
        *YEAR_KEY, "release_date"
    ).distinct()
    company_quarters = models.tax_quarters_latest.filter(IS_COMPANY)
    matched_within_total = (
        "coalesce(employees, 0) >= coalesce(employees_matched_current_yoy, 0)"
    )
    row_checks = [
        (
            check_history_integrity(models.company_history, ["registry_code"]),
            "history_sound",
            "is_sound",
        ),
        (
            models.company_quarter_facts,
            "attributes_found",
            "attributes_release_date IS NOT NULL",
        ),
        (
            models.annual_fundamentals,
            "fte_not_negative",
            "(fte_employees < 0) IS NOT TRUE",
        ),
        (models.sector_region_quarter, "matched_within_total", matched_within_total),
        (register_match_rate(models.register_join_coverage), "match_rate", "passed"),
    ]
    return union_all(
        [
            check_row_count(
                release_keys, models.tax_quarters_all_releases, "unpivot_rows", 4
            ),
            check_row_count(
                company_quarters, models.company_quarter_facts, "fact_rows"
            ),
            check_unique(models.reports_latest, ["report_id"], "report_id_unique"),
            check_unique(
                models.reports_latest, ["element_report_id"], "element_report_id_unique"
            ),
            *(
                check_rows(df, [RowCheck(name, condition)])
                for df, name, condition in row_checks
            ),
        ]
    )
