"""Company-quarter and company-year fact tables with point-in-time attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firmtrail.functions.text import case_when, is_in
from firmtrail.operators.asof import MatchDirection, AsofTable, asof_join, asof_join_all
from firmtrail.operators.frames import aggregate
from firmtrail.operators.joins import lookup_join
from firmtrail.operators.reshape import pivot_aggregates
from firmtrail.plans.sections import REGION_OR_UNKNOWN, SECTION_OR_UNKNOWN
from firmtrail.plans.tax import IS_COMPANY, PERIOD
from firmtrail.sources.families import TAX_METRICS

# Attributes published within this many days after quarter end count as point-in-time.
POINT_IN_TIME_DAYS = 45

REGISTER_BASES = (
    "as_of_quarter_end",
    "earliest_known_version",
    "not_in_register_snapshots",
)

# Abbreviations of the legal forms that are businesses.
BUSINESS_FORMS = ("OÜ", "AS", "UÜ", "TÜH", "TÜ", "FIL", "SE", "SCE", "EMÜ")

# Maps each financial metric to its report element code. Signs are kept as filed: costs in the
# income statement are negative, while the labour expense in the notes is positive.
FIGURE_CODES = {
    "revenue": "Revenue",
    "operating_profit": "TotalProfitLoss",
    "profit_before_tax": "TotalProfitLossBeforeTax",
    "net_profit": "TotalAnnualPeriodProfitLoss",
    "labour_expense": "LaborExpense",
    "employee_expense_income_statement": "EmployeeExpense",
    "fte_employees": "AverageNumberOfEmployeesInFullTimeEquivalentUnits",
    "depreciation": "DepreciationAndImpairmentLossReversal",
    "total_assets": "Assets",
    "current_assets": "CurrentAssets",
    "non_current_assets": "NonCurrentAssets",
    "cash": "CashAndCashEquivalents",
    "equity": "Equity",
    "issued_capital": "IssuedCapital",
    "current_liabilities": "CurrentLiabilities",
    "non_current_liabilities": "NonCurrentLiabilities",
}

_LAG_DAYS = "datediff(release_date, quarter_end_date)"
QUARTER_COLUMNS = (
    "registry_code",
    *PERIOD,
    *TAX_METRICS,
    "has_any_value",
    "value_release_date",
    "is_in_latest_release",
    "n_releases_seen",
    "taxpayer_name AS company_name",
    SECTION_OR_UNKNOWN,
    "activity_name",
    "county",
    "municipality",
    REGION_OR_UNKNOWN,
    "release_date AS attributes_release_date",
    f"{_LAG_DAYS} AS attributes_lag_days",
    f"{_LAG_DAYS} <= {POINT_IN_TIME_DAYS} AS attributes_are_point_in_time",
)


def company_quarters(latest_quarters: DataFrame, attributes: DataFrame) -> DataFrame:
    """Enrich company-quarters with sector and location from the first release after quarter end."""
    return _asof_join_attributes(latest_quarters, attributes).selectExpr(
        *QUARTER_COLUMNS
    )


def company_quarter_facts(
    latest_quarters: DataFrame, attributes: DataFrame, history: DataFrame
) -> DataFrame:
    """Return `company_quarters` enriched with register attributes as of each quarter end.

    The tax data predates the register snapshots, so earlier quarters fall back to the company's
    first version. `register_attributes_basis` indicates when this fallback was used.
    """
    company_window = (
        "OVER (PARTITION BY registry_code ORDER BY valid_from"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    versions = history.selectExpr(
        "registry_code",
        "valid_from",
        "if(version_number = 1, DATE '0001-01-01', valid_from) AS answers_from",
        f"coalesce(legal_form, first(legal_form) {company_window}) AS legal_form",
        "status_code AS register_status_code",
        f"last(is_present) {company_window} AS is_in_register_now",
    )
    as_of, earliest, unknown = REGISTER_BASES
    basis = case_when(
        {as_of: "valid_from <= quarter_end_date", earliest: "valid_from IS NOT NULL"},
        unknown,
    )
    register_table = AsofTable(
        versions, "answers_from", MatchDirection.BACKWARD_INCLUSIVE
    )
    return _asof_join_attributes(
        latest_quarters, attributes, register_table
    ).selectExpr(
        *QUARTER_COLUMNS,
        f"{basis} AS register_attributes_basis",
        "legal_form",
        "register_status_code",
        "is_in_register_now IS TRUE AS is_in_register_now",
    )


def annual_fundamentals(
    latest_reports: DataFrame, element_values: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Return one row per business and fiscal year, with key financials pivoted into columns."""
    financials = aggregate(
        element_values,
        ["element_report_id"],
        *pivot_aggregates("element_code", "value", FIGURE_CODES),
        "count(*) AS n_elements",
        "count_if(resolution = 'conflict') AS n_conflicting_elements",
    )
    reports = asof_join(
        latest_reports.filter(is_in("legal_form_short", BUSINESS_FORMS)),
        attributes.selectExpr(
            "registry_code", "release_date", "section_code", "region_group"
        ),
        on=["registry_code"],
        left_time="period_end",
        right_time="release_date",
        match=MatchDirection.FORWARD_STRICT,
    )
    is_calendar_year = (
        "period_start = make_date(fiscal_year, 1, 1)"
        " AND period_end = make_date(fiscal_year, 12, 31)"
    )
    return lookup_join(reports, financials, ["element_report_id"]).selectExpr(
        "registry_code",
        "fiscal_year",
        "report_id",
        "element_report_id",
        "legal_form_short",
        "period_start",
        "period_end",
        f"{is_calendar_year} AS is_calendar_year",
        "submitted_date",
        "is_consolidated",
        "is_audited",
        "size_category_selected",
        "company_status_name",
        *FIGURE_CODES,
        "coalesce(n_elements, 0) AS n_elements",
        "coalesce(n_conflicting_elements, 0) AS n_conflicting_elements",
        "n_elements IS NOT NULL AS has_elements",
        SECTION_OR_UNKNOWN,
        REGION_OR_UNKNOWN,
        "release_date AS attributes_release_date",
    )


def _asof_join_attributes(
    latest_quarters: DataFrame, attributes: DataFrame, *extra_tables: AsofTable
) -> DataFrame:
    company_attributes = attributes.filter(IS_COMPANY).drop("taxpayer_type")
    return asof_join_all(
        latest_quarters.filter(IS_COMPANY),
        ["registry_code"],
        "quarter_end_date",
        AsofTable(company_attributes, "release_date", MatchDirection.FORWARD_STRICT),
        *extra_tables,
    )
