"""Company search and per-company timelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from firmtrail.functions.calendar import quarter_label
from firmtrail.functions.measures import value_if
from firmtrail.functions.text import comma_separated, literal

SEARCH_RESULTS = 50


def search(
    dimension: DataFrame, terms: Sequence[str], limit: int = SEARCH_RESULTS
) -> DataFrame:
    """Return the top `limit` matches per term, by exact code or case-insensitive name substring.

    Name matching supports the LIKE wildcards '%' and '_'. Currently registered companies rank first.
    Spark keeps only the top matches per input partition, so even a common term shuffles few rows.
    """

    def build_match_expr(term: str) -> str:
        pattern = literal("%" + term.replace("\\", "\\\\") + "%")
        condition = f"registry_code = {literal(term)} OR lower(company_name) LIKE lower({pattern})"
        return value_if(literal(term), condition)

    distinct_terms = dict.fromkeys(term.strip(" ") for term in terms)
    match_exprs = (
        comma_separated(map(build_match_expr, distinct_terms)) or "string(NULL)"
    )
    matched_terms = f"explode(array({match_exprs})) AS term"
    sort_order = "is_in_register_now DESC, company_name NULLS LAST, registry_code"
    return (
        dimension.selectExpr("*", matched_terms)
        .filter("term IS NOT NULL")
        .selectExpr(
            "term",
            f"row_number() OVER (PARTITION BY term ORDER BY {sort_order}) AS sort_position",
            "registry_code",
            "company_name",
            "legal_form",
            "status_name",
            "section_code",
            "region_group",
            "is_in_register_now",
        )
        .filter(f"sort_position <= {int(limit)}")
    )


def quarter_timeline(
    quarters: DataFrame, registry_code: str | None = None
) -> DataFrame:
    """Return quarterly figures, optionally filtered to one company."""
    return _build_timeline(
        quarters,
        registry_code,
        "year_quarter",
        f"{quarter_label('year_quarter')} AS quarter_label",
        "employees",
        "turnover",
        "labour_taxes",
        "state_taxes",
        "is_in_latest_release",
        "section_code",
        "region_group",
    )


def register_timeline(
    history: DataFrame, registry_code: str | None = None
) -> DataFrame:
    """Return register history, optionally filtered to one company."""
    return _build_timeline(
        history,
        registry_code,
        "valid_from",
        "valid_to",
        "is_present",
        "company_name",
        "legal_form",
        "status_name",
        "area_name",
    )


def report_timeline(
    fundamentals: DataFrame, registry_code: str | None = None
) -> DataFrame:
    """Return annual figures, optionally filtered to one company."""
    return _build_timeline(
        fundamentals,
        registry_code,
        "fiscal_year",
        "revenue",
        "net_profit",
        "labour_expense",
        "fte_employees",
        "total_assets",
        "equity",
        "n_conflicting_elements",
    )


def _build_timeline(
    df: DataFrame, registry_code: str | None, period_column: str, *columns: str
) -> DataFrame:
    """Number each company's periods, oldest first. The code filter is pushed down to the scan."""
    if registry_code is not None:
        df = df.filter(f"registry_code = {literal(registry_code)}")
    position_expr = f"row_number() OVER (PARTITION BY registry_code ORDER BY {period_column}) AS sort_position"
    return df.selectExpr("registry_code", position_expr, period_column, *columns)
