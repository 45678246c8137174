"""Summary marts: sector growth, sector fundamentals, and tax figures versus annual reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firmtrail.functions.calendar import QUARTERS, quarter_index
from firmtrail.functions.measures import value_if, safe_divide, true_fraction, sum_if
from firmtrail.functions.places import UNKNOWN_PLACE
from firmtrail.operators.frames import aggregate, sum_exprs
from firmtrail.operators.medians import aggregate_with_medians
from firmtrail.operators.panel import matched_count, matched_sums, with_lagged_values
from firmtrail.plans.reports import REPORT_KEY
from firmtrail.plans.sections import with_section_name
from firmtrail.plans.tax import IS_COMPANY, PERIOD

GROWTH_METRICS = ("employees", "turnover", "labour_taxes")
SECTOR_YEAR = ("fiscal_year", "section_code")

# Inputs to the sector medians. Dormant companies and non-positive denominators are excluded.
SECTOR_MEDIANS = {
    "revenue_median": value_if("revenue", "revenue > 0"),
    "fte_median": value_if("fte_employees", "fte_employees > 0"),
    "net_margin_median": value_if(safe_divide("net_profit", "revenue"), "revenue > 0"),
    "equity_ratio_median": value_if(
        safe_divide("equity", "total_assets"), "total_assets > 0"
    ),
}


def with_lagged_quarters(quarters_df: DataFrame) -> DataFrame:
    """Add each company's `<metric>_year_ago` and `employees_quarter_ago`."""
    lags = {f"{metric}_year_ago": (metric, len(QUARTERS)) for metric in GROWTH_METRICS}
    lags["employees_quarter_ago"] = ("employees", 1)
    period = quarter_index("tax_year", "quarter")
    return with_lagged_values(quarters_df, ["registry_code"], period, lags)


def sector_region_quarter(quarters_df: DataFrame, sections_df: DataFrame) -> DataFrame:
    """Aggregate totals and matched-company sums by quarter, sector, region and county.

    Every measure is additive: roll up by summing before computing ratios. Each company is
    assigned to its group in the current quarter, regardless of its group in earlier quarters.
    """
    is_employer_with_turnover = "employees > 0 AND turnover IS NOT NULL"
    yoy_exprs = [
        expr
        for metric in GROWTH_METRICS
        for expr in matched_sums(
            metric, f"{metric}_year_ago", metric + "_matched_{}_yoy"
        )
    ]
    aggregated_df = aggregate(
        with_lagged_quarters(quarters_df),
        [
            *PERIOD,
            "section_code",
            "region_group",
            f"coalesce(county, '{UNKNOWN_PLACE}') AS county",
        ],
        "count_if(has_any_value) AS n_companies_reporting",
        "count(employees) AS n_companies_with_employee_count",
        "count_if(employees > 0) AS n_employers",
        *sum_exprs(*GROWTH_METRICS, "state_taxes"),
        f"{sum_if('turnover', is_employer_with_turnover)} AS turnover_of_employers",
        f"{sum_if('employees', is_employer_with_turnover)} AS employees_of_employers",
        f"{matched_count('employees', 'employees_year_ago')} AS n_matched_yoy_employees",
        *yoy_exprs,
        *matched_sums("employees", "employees_quarter_ago", "employees_matched_{}_qoq"),
        "count_if(NOT attributes_are_point_in_time) AS n_companies_sector_not_point_in_time",
    )
    return with_section_name(aggregated_df, sections_df)


def sector_fundamentals_year(
    fundamentals_df: DataFrame, sections_df: DataFrame
) -> DataFrame:
    """Compute totals, ratios and company-level medians by sector and fiscal year."""

    def decimal_sum(column: str) -> str:
        return f"sum(cast({column} AS decimal(28,2)))"

    def ratio_of_sums(numerator: str, denominator: str) -> str:
        is_valid = f"{denominator} > 0 AND {numerator} IS NOT NULL"
        return safe_divide(sum_if(numerator, is_valid), sum_if(denominator, is_valid))

    metrics = (
        "revenue",
        "net_profit",
        "labour_expense",
        "fte_employees",
        "equity",
        "total_assets",
    )
    aggregated_df = aggregate_with_medians(
        fundamentals_df.filter("has_elements").selectExpr(*SECTOR_YEAR, *metrics),
        SECTOR_YEAR,
        SECTOR_MEDIANS,
        "count(*) AS n_reports",
        "count(revenue) AS n_with_revenue",
        f"{decimal_sum('revenue')} AS revenue_total",
        f"{decimal_sum('fte_employees')} AS fte_total",
        f"{decimal_sum('labour_expense')} AS labour_expense_total",
        f"{ratio_of_sums('revenue', 'fte_employees')} AS revenue_per_fte",
        f"{ratio_of_sums('labour_expense', 'revenue')} AS labour_expense_share_of_revenue",
        f"{true_fraction('net_profit < 0')} AS share_loss_making",
    ).selectExpr(
        *SECTOR_YEAR,
        "n_reports",
        "n_with_revenue",
        "revenue_total",
        "revenue_median",
        "fte_total",
        "fte_median",
        "labour_expense_total",
        "revenue_per_fte",
        "labour_expense_share_of_revenue",
        "net_margin_median",
        "share_loss_making",
        "equity_ratio_median",
    )
    return with_section_name(aggregated_df, sections_df)


def full_year_aggregate(agg_func: str, column: str) -> str:
    """Build an annual aggregate expression that is null unless all four quarters are non-null."""
    return value_if(f"{agg_func}({column})", f"count({column}) = {len(QUARTERS)}")


def tax_vs_annual_report(
    fundamentals_df: DataFrame, latest_quarters_df: DataFrame
) -> DataFrame:
    """Join each calendar-year report to the company's four tax quarters and compute three ratios.

    The ratios need not be 1: turnover includes reverse-charge purchases, labour taxes are a part of
    labour cost, and headcount differs from full-time equivalents.
    """
    tax_years_df = aggregate(
        latest_quarters_df.filter(IS_COMPANY),
        ["registry_code", "tax_year AS fiscal_year"],
        "count(*) AS n_quarters",
        f"{full_year_aggregate('sum', 'turnover')} AS tax_turnover_4q",
        f"{full_year_aggregate('sum', 'labour_taxes')} AS tax_labour_taxes_4q",
        f"{full_year_aggregate('avg', 'employees')} AS tax_avg_employees",
    ).filter(f"n_quarters = {len(QUARTERS)}")
    reports_df = fundamentals_df.filter("is_calendar_year AND has_elements")
    return reports_df.join(tax_years_df, list(REPORT_KEY)).selectExpr(
        *REPORT_KEY,
        "section_code",
        "region_group",
        "size_category_selected",
        "tax_turnover_4q",
        "revenue AS ar_revenue",
        f"{safe_divide('tax_turnover_4q', 'revenue')} AS turnover_to_revenue_ratio",
        "tax_labour_taxes_4q",
        "labour_expense AS ar_labour_expense",
        f"{safe_divide('tax_labour_taxes_4q', 'labour_expense')} AS labour_taxes_to_expense_ratio",
        "tax_avg_employees",
        "fte_employees AS ar_fte_employees",
        f"{safe_divide('tax_avg_employees', 'fte_employees')} AS employees_to_fte_ratio",
    )
