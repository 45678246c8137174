"""Boundary-value tests for thresholds, ties and limits."""

from decimal import Decimal

import pytest

from firmtrail.analysis import nowcast
from firmtrail.plans.sections import with_section_code
from firmtrail.quality.gate import register_match_rate
from firmtrail.serving import companies, fundamentals
from firmtrail.sources.discovery import discover_links
from tests.support.compare import collect_sorted_values
from tests.support.made_up import SECTIONS, make_df


@pytest.fixture(scope="module")
def dimension(spark):
    rows = [
        ("1", "Värvi OÜ", False),
        ("2", "SUUR VÄRAV", True),
        ("3", "Varju", True),
        ("4", None, True),
        ("5", "a\\b ${c} d'e", True),
    ]
    companies_df = spark.createDataFrame(
        rows, "registry_code string, company_name string, is_in_register_now boolean"
    )
    null_columns = ("legal_form", "status_name", "section_code", "region_group")
    return companies_df.selectExpr(
        "*", *(f"string(NULL) AS {column}" for column in null_columns)
    )


def test_search_ignores_case_but_not_accents_and_accepts_special_characters(dimension):
    result_df = companies.search(
        dimension, [" vÄr ", "vÄr", "v_r", "4", "\\b ${c} d'"], limit=2
    )
    assert collect_sorted_values(
        result_df, "term", "sort_position", "registry_code"
    ) == [
        ("4", 1, "4"),
        ("\\b ${c} d'", 1, "5"),
        ("v_r", 1, "2"),
        ("v_r", 2, "3"),
        ("vÄr", 1, "2"),
        ("vÄr", 2, "1"),
    ]


def test_ratio_on_bin_boundary_falls_in_upper_bin_except_at_maximum(spark):
    rows = [
        (2024, 1, 100),
        (2024, 5, 100),
        (2024, 145, 100),
        (2024, 300, 100),
        (2024, 301, 100),
    ]
    reconciled_df = spark.createDataFrame(
        [
            (year, a, Decimal(b), a / b)
            for year, a, b in [*rows, (2023, 1, 1), (2025, -1, 1)]
        ],
        "fiscal_year int, tax_turnover_4q bigint, ar_revenue decimal(18,2),"
        " turnover_to_revenue_ratio double",
    )
    bins_df = fundamentals.turnover_ratio_histogram(reconciled_df).filter(
        "n_companies > 0"
    )
    assert collect_sorted_values(bins_df, "bin_number", "n_companies") == [
        (1, 1),
        (2, 1),
        (30, 1),
        (60, 1),
    ]


def test_sector_ranking_requires_twenty_reports_and_sorts_nulls_last(spark):
    rows = [
        (2024, "A", 20, None),
        (2024, "B", 20, 1.0),
        (2024, "C", 19, 0.0),
        (2025, "?", 50, 1.0),
    ]
    constant_columns = (
        "section_name revenue_total revenue_median fte_total labour_expense_share_of_revenue"
        " net_margin_median share_loss_making equity_ratio_median"
    )
    sectors_df = spark.createDataFrame(
        rows,
        "fiscal_year int, section_code string, n_reports bigint, revenue_per_fte double",
    ).selectExpr("*", *(f"1D AS {column}" for column in constant_columns.split()))
    ranking_columns = [
        "section_code",
        "revenue_per_fte_position",
        "net_margin_position",
    ]
    expected = [("A", 2, 1), ("B", 1, 2), ("C", None, None)]
    assert (
        collect_sorted_values(fundamentals.sector_ranking(sectors_df), *ranking_columns)
        == expected
    )
    assert (
        collect_sorted_values(
            fundamentals.sector_ranking(sectors_df, fiscal_year=2024), *ranking_columns
        )
        == expected
    )


@pytest.mark.parametrize(("n_matched", "passed"), [(97, True), (96, False)])
def test_match_rate_threshold_is_inclusive(spark, n_matched, passed):
    coverage_df = spark.range(150).selectExpr(
        "if(id < 100, 20262, 20261) AS last_reporting_year_quarter",
        f"id < {n_matched} AS is_matched",
    )
    assert collect_sorted_values(register_match_rate(coverage_df)) == [
        (20262, 100, n_matched, n_matched / 100, passed)
    ]


def test_nowcast_is_null_without_two_distinct_turnover_values(spark):
    training_df = spark.range(30).selectExpr(
        "'F' AS section_code", "400 AS tax_turnover_4q", "id AS ar_revenue"
    )
    quarters_df = spark.range(1, 5).selectExpr(
        "'1' AS registry_code",
        "2025 AS tax_year",
        "id AS quarter",
        "'F' AS section_code",
        "100 AS turnover",
    )
    reports_df = spark.sql(
        "SELECT '1' AS registry_code, 2025 AS fiscal_year, double(NULL) AS revenue"
    )
    estimates_df = nowcast.revenue_nowcast(
        quarters_df, reports_df, nowcast.fit_revenue_models(training_df)
    )
    assert collect_sorted_values(estimates_df) == [
        ("1", 2025, "F", 400, None, None, None, None)
    ]


def test_duplicate_activity_does_not_cause_join_fan_out(spark):
    sections_df = make_df(
        spark, "sections", [SECTIONS[1], SECTIONS[1] | {"section_code": "Z"}]
    )
    activities_df = spark.sql("SELECT 'BUILDING' AS activity_name")
    assert collect_sorted_values(with_section_code(activities_df, sections_df)) == [
        ("BUILDING", "F")
    ]


def test_link_discovery_filters_by_fiscal_year(spark):
    html = "".join(
        f'<a href="/4.{year}_elements_until_31082026.zip">' for year in (2024, 2025)
    )
    page = {
        "page_id": 1,
        "page_kind": "reports",
        "page_url": "https://open.example",
        "html": html,
    }
    links_df = discover_links(make_df(spark, "publisher_pages", [page]), years=[2025])
    assert collect_sorted_values(links_df, "link_kind", "is_missing") == [
        ("elements_2025", False),
        ("reports", True),
    ]
