"""Test sketch error bounds and validate both models against brute-force or held-out results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from firmtrail.analysis import imputation, queries, sketches
from tests.support.compare import (
    assert_same_rows,
    get_sql_definition_rows,
    collect_rows,
    collect_sorted_values,
)

DIMENSION_SCHEMA = (
    "registry_code string, company_name string, legal_form string, register_county string,"
    " section_code string"
)


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row.get(column) for column in columns)].append(row)
    return groups


def assert_approx_quantile(estimate, values, quantile):
    """Assert that the estimate is within a 1% rank error of the exact quantile."""
    values = sorted(map(float, values))
    if not values:
        assert estimate is None
        return
    min_rank = max(1, math.floor((quantile - 0.01) * len(values)))
    max_rank = min(len(values), math.ceil((quantile + 0.01) * len(values)) + 1)
    assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def assert_approx_count(estimate, values):
    exact_count = len(set(values))
    assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_sector_medians(spark, data_dir):
    reports = [
        row
        for row in get_sql_definition_rows(data_dir, "annual_fundamentals")
        if row["has_elements"]
    ]
    groups = group_rows(reports, "fiscal_year", "section_code")
    result = collect_rows(queries.approx_sector_medians(spark, data_dir))
    assert len(result) == len(groups)
    for row in result:
        group = groups[row["fiscal_year"], row["section_code"]]
        assert row["n_reports"] == len(group)
        for name, column in (
            ("revenue_median", "revenue"),
            ("fte_median", "fte_employees"),
        ):
            assert_approx_quantile(
                row[name], [r[column] for r in group if (r[column] or 0) > 0], 0.5
            )
        for name, numerator, denominator in (
            ("net_margin_median", "net_profit", "revenue"),
            ("equity_ratio_median", "equity", "total_assets"),
        ):
            valid_rows = [
                r
                for r in group
                if r[numerator] is not None and (r[denominator] or 0) > 0
            ]
            assert_approx_quantile(
                row[name],
                [float(r[numerator]) / float(r[denominator]) for r in valid_rows],
                0.5,
            )


def test_reporting_companies(spark, data_dir):
    facts = [
        row
        for row in get_sql_definition_rows(data_dir, "company_quarter_facts")
        if row["has_any_value"]
    ]
    groups = {}
    for year_col in ("tax_year", None):
        for section_col in ("section_code", None):
            groups |= group_rows(facts, year_col, section_col)
    result = collect_rows(queries.approx_reporting_companies(spark, data_dir))
    assert len(result) == len(groups)
    for row in result:
        group = groups[row["tax_year"], row["section_code"]]
        assert row["n_company_quarters"] == len(group)
        assert_approx_count(
            row["approx_companies"], (r["registry_code"] for r in group)
        )
        employers = (r["registry_code"] for r in group if (r["employees"] or 0) > 0)
        assert_approx_count(row["approx_employers"], employers)


def test_approx_distinct_counts_are_accurate_at_high_cardinality(spark):
    quarters_df = spark.range(600_000).selectExpr(
        "string(id div 3) AS registry_code",
        "int(id % 3) AS tax_year",
        "'F' AS section_code",
        "true AS has_any_value",
        "1 AS employees",
    )
    for row in collect_rows(sketches.approx_reporting_company_counts(quarters_df)):
        assert_approx_count(row["approx_companies"], range(200_000))


def test_element_profile(spark, data_dir):
    elements = get_sql_definition_rows(data_dir, "elements_typed")
    groups = group_rows(
        (r for r in elements if r["statement_name"] not in (None, "PDF")),
        "element_code",
    )
    result = collect_rows(queries.approx_element_profile(spark, data_dir))
    assert len(result) == len(groups)
    for row in result:
        group = groups[(row["element_code"],)]
        values = [r["value"] for r in group]
        exact_stats = [
            len(values),
            sum(value < 0 for value in values),
            min(values),
            max(values),
        ]
        assert [
            row["n_rows"],
            row["n_negative"],
            row["min_value"],
            row["max_value"],
        ] == exact_stats
        assert_approx_count(row["approx_reports"], (r["report_id"] for r in group))
        for name, quantile in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert_approx_quantile(row[name], values, quantile)


def test_revenue_nowcast(spark, data_dir):
    training_rows = [
        row
        for row in get_sql_definition_rows(data_dir, "tax_vs_annual_report")
        if (row["ar_revenue"] or 0) > 0 and (row["tax_turnover_4q"] or 0) > 0
    ]
    rows_by_scope = {
        code: rows
        for (code,), rows in group_rows(training_rows, "section_code").items()
        if len(rows) >= 20
    }
    rows_by_scope["all"] = training_rows
    fundamentals = get_sql_definition_rows(data_dir, "annual_fundamentals")
    reported_keys = {
        (r["registry_code"], r["fiscal_year"])
        for r in fundamentals
        if r["revenue"] is not None
    }

    expected = []
    facts = get_sql_definition_rows(data_dir, "company_quarter_facts")
    for (code, year), quarters in group_rows(
        facts, "registry_code", "tax_year"
    ).items():
        turnovers = [row["turnover"] for row in quarters if row["turnover"] is not None]
        if len(turnovers) < 4 or sum(turnovers) <= 0 or (code, year) in reported_keys:
            continue
        [section] = [row["section_code"] for row in quarters if row["quarter"] == 4]
        scope = section if section in rows_by_scope else "all"
        points = [
            (row["tax_turnover_4q"], float(row["ar_revenue"]))
            for row in rows_by_scope[scope]
        ]
        slope, intercept = np.polyfit(*np.log(points).T, deg=1)
        predicted = math.exp(intercept + slope * math.log(sum(turnovers)))
        expected.append(
            (code, year, section, sum(turnovers), scope, len(points), slope, predicted)
        )

    assert expected
    result = queries.revenue_nowcast(spark, data_dir)
    assert_same_rows(
        result, [dict(zip(result.columns, row, strict=True)) for row in expected]
    )


def test_sector_imputation_beats_baseline_on_held_out_companies(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    companies = get_sql_definition_rows(data_dir, "company_dimension")
    training_rows = [
        r for r in companies if r["section_code"] and r["registry_code"][-1] not in "05"
    ]
    label_counts = Counter(row["section_code"] for row in training_rows)

    result = collect_rows(queries.sector_imputation(spark, data_dir))
    assert len(result) == len(companies) - len(training_rows)
    assert all(
        r["predicted_section_code"] in label_counts and 0 < r["confidence"] <= 1
        for r in result
    )
    held_out = [row for row in result if row["row_role"] == "test"]
    accuracy = np.mean(
        [r["actual_section_code"] == r["predicted_section_code"] for r in held_out]
    )
    baseline = np.mean(
        [
            r["actual_section_code"] == label_counts.most_common(1)[0][0]
            for r in held_out
        ]
    )
    assert accuracy >= baseline + 0.15
    assert_same_rows(
        queries.sector_imputation_accuracy(spark, data_dir),
        [
            {
                "n_held_out": len(held_out),
                "accuracy": accuracy,
                "baseline_accuracy": baseline,
            }
        ],
    )


def test_predictions_ignore_case_partitioning_and_held_out_labels(spark):
    training_rows = [
        (f"{n}1", f"Firm{n} Straße Builders", "OÜ", None, "F") for n in range(30)
    ]
    training_rows += [
        (f"{n}2", f"Firm{n} Cargo", None, "Harju", "H") for n in range(40)
    ]

    def predict(company_name, held_out_label, n_partitions):
        inference_rows = [
            ("10", company_name, None, None, held_out_label),
            ("7", None, None, None, None),
        ]
        dimension_df = spark.createDataFrame(
            training_rows + inference_rows, DIMENSION_SCHEMA
        ).repartition(n_partitions)
        predictions_df = imputation.impute_sectors(dimension_df)
        return collect_sorted_values(
            predictions_df,
            "registry_code",
            "row_role",
            "predicted_section_code",
            "confidence",
        )

    first_result = predict("straße builders", "F", 1)
    assert [row[:3] for row in first_result] == [
        ("10", "test", "F"),
        ("7", "impute", "H"),
    ]
    assert predict("STRASSE BUILDERS", "Z", 5) == first_result


def test_predictions_are_null_without_training_rows(spark):
    dimension_df = spark.createDataFrame(
        [("10", "A", None, None, "F")], DIMENSION_SCHEMA
    )
    predictions_df = imputation.impute_sectors(dimension_df)
    assert collect_sorted_values(
        predictions_df, "row_role", "predicted_section_code", "confidence"
    ) == [("test", None, None)]


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_sector_medians,
        queries.approx_reporting_companies,
        queries.approx_element_profile,
        queries.revenue_nowcast,
        queries.sector_imputation,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
