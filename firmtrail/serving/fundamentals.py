"""Views over the annual report marts: sector rankings and reconciliation against tax data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firmtrail.functions.measures import value_if, true_fraction
from firmtrail.operators.frames import aggregate
from firmtrail.operators.medians import aggregate_with_medians
from firmtrail.operators.reshape import histogram, unpivot_groups
from firmtrail.plans.sections import UNKNOWN_SECTION

MIN_REPORTS_TO_RANK = 20

# A ratio is only meaningful when both sources report a positive value.
BOTH_HAVE_TURNOVER = "ar_revenue > 0 AND tax_turnover_4q > 0"
TURNOVER_AGREES = "turnover_to_revenue_ratio BETWEEN 0.75 AND 1.25"
AGREEMENT_RATIOS = {
    "turnover_to_revenue": value_if("turnover_to_revenue_ratio", BOTH_HAVE_TURNOVER),
    "labour_taxes_to_expense": value_if(
        "labour_taxes_to_expense_ratio",
        "ar_labour_expense > 0 AND tax_labour_taxes_4q > 0",
    ),
    "headcount_to_fte": value_if(
        "employees_to_fte_ratio", "ar_fte_employees > 0 AND tax_avg_employees > 0"
    ),
}


def sector_ranking(
    sector_years: DataFrame,
    fiscal_year: int | None = None,
    min_reports: int = MIN_REPORTS_TO_RANK,
) -> DataFrame:
    """Return the known sectors for a fiscal year, ranking those with at least `min_reports`.

    Defaults to the second most recent year, since reports for the latest are still arriving. The
    window functions run over only one row per year and sector.
    """
    known_sectors = sector_years.filter(f"section_code <> '{UNKNOWN_SECTION}'")
    if fiscal_year:
        year_df = known_sectors.filter(f"fiscal_year = {int(fiscal_year)}")
    else:
        year_df = (
            known_sectors.selectExpr(
                "*", "dense_rank() OVER (ORDER BY fiscal_year DESC) AS age"
            )
            .filter("age <= 2")
            .selectExpr("*", "min(fiscal_year) OVER () AS last_complete_year")
            .filter("fiscal_year = last_complete_year")
        )

    def build_rank_expr(measure: str) -> str:
        window_spec = (
            f"PARTITION BY is_ranked ORDER BY {measure} NULLS LAST, section_code"
        )
        return value_if(f"row_number() OVER ({window_spec})", "is_ranked")

    return year_df.selectExpr(
        "fiscal_year",
        "section_code",
        "section_name",
        "n_reports",
        "revenue_total",
        "revenue_median",
        "fte_total",
        "revenue_per_fte",
        "labour_expense_share_of_revenue",
        "net_margin_median",
        "share_loss_making",
        "equity_ratio_median",
        f"n_reports >= {int(min_reports)} AS is_ranked",
    ).selectExpr(
        "*",
        f"{build_rank_expr('revenue_per_fte')} AS revenue_per_fte_position",
        f"{build_rank_expr('net_margin_median')} AS net_margin_position",
    )


def consistency_by_year(reconciled: DataFrame) -> DataFrame:
    """Compute the exact median of each tax-to-annual-report ratio per fiscal year."""
    ratio_exprs = [
        f"{expression} AS {name}_ratio" for name, expression in AGREEMENT_RATIOS.items()
    ]
    return aggregate_with_medians(
        reconciled.selectExpr("fiscal_year", *ratio_exprs),
        ["fiscal_year"],
        {name: f"{name}_ratio" for name in AGREEMENT_RATIOS},
        "count(*) AS n_companies",
        f"{true_fraction(TURNOVER_AGREES)} AS share_turnover_within_25pct",
    ).selectExpr(
        "fiscal_year",
        "n_companies",
        "turnover_to_revenue",
        "share_turnover_within_25pct",
        "labour_taxes_to_expense",
        "headcount_to_fte",
    )


def unpivot_medians(consistency: DataFrame) -> DataFrame:
    """Unpivot the medians from `consistency_by_year` into one series per ratio."""
    series = {name: {"median_ratio": name} for name in AGREEMENT_RATIOS}
    return unpivot_groups(consistency, ["fiscal_year"], "ratio_name", series)


def turnover_ratio_histogram(
    reconciled: DataFrame, max_ratio: int = 3, bins_per_unit: int = 20
) -> DataFrame:
    """Bin companies by turnover-to-revenue ratio (0 to `max_ratio`) for the year before the latest.

    Exact division keeps a ratio on a bin edge from being rounded into the lower bin. All years are
    aggregated in one pass, so the year is selected from a table with only a few rows per year.
    """
    n_bins = max_ratio * bins_per_unit
    bin_expr = (
        f"(cast(tax_turnover_4q AS decimal(20,0)) * {bins_per_unit}) div ar_revenue + 1"
    )
    in_range = f"{BOTH_HAVE_TURNOVER} AND turnover_to_revenue_ratio <= {max_ratio}"
    bin_counts = aggregate(
        reconciled,
        [
            "fiscal_year",
            f"{value_if(f'int(least({bin_expr}, {n_bins}))', in_range)} AS bin_number",
        ],
        "count(*) AS n_companies",
    )
    last_complete_df = bin_counts.selectExpr(
        "*", "max(fiscal_year) OVER () AS newest_year"
    ).filter("fiscal_year = newest_year - 1 AND bin_number IS NOT NULL")
    return histogram(last_complete_df, "bin_number", "n_companies", n_bins).selectExpr(
        "bin_number",
        f"(bin_number - 1) / {bins_per_unit} AS bin_from",
        f"bin_number / {bins_per_unit} AS bin_to",
        "n_companies",
    )
