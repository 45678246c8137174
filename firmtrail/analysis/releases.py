"""Analyses across tax releases: growth, vintages, sector changes and as-of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firmtrail.functions.calendar import QUARTERS, quarter_end, year_quarter
from firmtrail.functions.measures import growth_rate, value_if
from firmtrail.functions.text import comma_separated
from firmtrail.operators.asof import MatchDirection, asof_join_directions
from firmtrail.operators.frames import aggregate, sum_exprs
from firmtrail.operators.panel import matched_count, matched_sums, with_lagged_values
from firmtrail.operators.reshape import unpivot_groups
from firmtrail.operators.revisions import detect_value_changes
from firmtrail.plans.marts import GROWTH_METRICS, with_lagged_quarters
from firmtrail.plans.reports import REPORT_KEY
from firmtrail.plans.sections import UNKNOWN_SECTION
from firmtrail.plans.tax import IS_COMPANY, released_years

QUARTER_CODE_YEAR_OFFSET = (
    10  # Difference between codes one year apart, e.g. 20252 and 20262
)
PANEL_MEASURES = (
    "total",
    "n_known",
    "n_matched",
    "matched_current",
    "matched_previous",
)


def growth_decomposition(latest_quarters: DataFrame) -> DataFrame:
    """Decompose each total's year-on-year change into matched, entering and leaving companies.

    Entering and leaving amounts are each quarter's total minus the matched total, so companies
    that have left need no placeholder rows.
    """
    panel = with_lagged_quarters(latest_quarters.filter(IS_COMPANY))
    totals = _aggregate_panel_measures(panel, ["year_quarter"]).selectExpr(
        "metric",
        "year_quarter",
        *(f"coalesce({name}, 0) AS {name}" for name in PANEL_MEASURES),
    )
    year_ago_lags = {
        "total_previous": ("total", QUARTER_CODE_YEAR_OFFSET),
        "n_known_before": ("n_known", QUARTER_CODE_YEAR_OFFSET),
    }
    totals_with_lags = with_lagged_values(
        totals, ["metric"], "year_quarter", year_ago_lags
    )
    return totals_with_lags.filter("total_previous IS NOT NULL").selectExpr(
        "metric",
        "year_quarter",
        "n_matched",
        "n_known - n_matched AS n_entering",
        "n_known_before - n_matched AS n_leaving",
        "total AS total_current",
        "total_previous",
        "matched_current - matched_previous AS matched_change",
        "total - matched_current AS entering_total",
        "total_previous - matched_previous AS leaving_total",
    )


def growth_by_vintage(tax_years: DataFrame) -> DataFrame:
    """Compute point-in-time totals and same-company growth as of each release.

    To avoid duplicating rows for every vintage, aggregate them by validity interval (the release
    dates for which they were current), then explode only the aggregates across vintages.
    """
    interval_totals = _aggregate_panel_measures(
        _build_versioned_quarter_panel(tax_years),
        ["year_quarter", "known_from", "known_to"],
    )
    # A single row containing all release dates.
    release_dates = tax_years.selectExpr("collect_set(release_date)")
    vintages_in_interval = (
        "filter(vintages, day -> known_from <= day AND (day < known_to) IS NOT FALSE)"
    )
    vintages = interval_totals.withColumn(
        "vintages", release_dates.scalar()
    ).selectExpr("*", f"explode({vintages_in_interval}) AS vintage_date")
    return aggregate(
        vintages,
        ["vintage_date", "year_quarter", "metric"],
        *sum_exprs("total", "n_matched"),
        f"{growth_rate('sum(matched_current)', 'sum(matched_previous)')} AS yoy_growth",
    )


def sector_moves(attributes: DataFrame) -> DataFrame:
    """Count companies that change sector or region in each release, by old and new value."""
    classifications = attributes.filter(IS_COMPANY).selectExpr(
        "registry_code",
        "release_date",
        f"coalesce(section_code, '{UNKNOWN_SECTION}') AS section",
        "region_group AS region",
    )
    return aggregate(
        detect_value_changes(
            classifications, ["registry_code"], "release_date", ["section", "region"]
        ),
        [
            "release_date",
            "attribute AS dimension",
            "previous_value AS from_value",
            "value AS to_value",
        ],
        "count(*) AS n_companies",
    )


def reports_as_of_releases(
    latest_reports: DataFrame, attributes: DataFrame
) -> DataFrame:
    """As-of join each report's period end to the nearest tax release in every `MatchDirection`."""
    matched = asof_join_directions(
        latest_reports.selectExpr(*REPORT_KEY, "period_end"),
        attributes.selectExpr(
            "registry_code", "release_date", "section_code", "region_group"
        ),
        on=["registry_code"],
        left_time="period_end",
        right_time="release_date",
        matches=MatchDirection,
    )
    exprs_by_mode = {
        mode: {
            "period_end": "period_end",
            "release_date": f"{mode}_release_date",
            "lag_days": f"datediff({mode}_release_date, period_end)",
            "section_code": f"{mode}_section_code",
            "region_group": f"{mode}_region_group",
        }
        for mode in (direction.value for direction in MatchDirection)
    }
    return unpivot_groups(matched, REPORT_KEY, "match_mode", exprs_by_mode)


def _aggregate_panel_measures(panel: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute `PANEL_MEASURES` per group and metric. Requires `<metric>_year_ago` columns."""
    agg_exprs = []
    for metric in GROWTH_METRICS:
        year_ago_col = f"{metric}_year_ago"
        agg_exprs += [
            f"sum({metric}) AS {metric}_total",
            f"count({metric}) AS {metric}_n_known",
            f"{matched_count(metric, year_ago_col)} AS {metric}_n_matched",
            *matched_sums(metric, year_ago_col, metric + "_matched_{}"),
        ]
    cols_by_metric = {
        metric: {name: f"{metric}_{name}" for name in PANEL_MEASURES}
        for metric in GROWTH_METRICS
    }
    return unpivot_groups(
        aggregate(panel, group_cols, *agg_exprs), group_cols, "metric", cols_by_metric
    )


def _build_versioned_quarter_panel(tax_years: DataFrame) -> DataFrame:
    """Pair company-quarters with year-ago values, one row per interval where neither is updated.

    Each wide row updates two comparisons: as `now` for its own year and as `before` for the next.
    """
    metric_cols = comma_separated(
        f"{metric}_q{quarter}" for metric in GROWTH_METRICS for quarter in QUARTERS
    )
    updates = released_years(tax_years).selectExpr(
        "registry_code",
        "tax_year",
        "release_date AS known_from",
        f"struct(release_date, {IS_COMPANY} AS is_company, {metric_cols}) AS figures",
        "explode(array(tax_year, tax_year + 1)) AS year",
    )
    window_spec = "PARTITION BY registry_code, year ORDER BY known_from, tax_year"

    def forward_fill_expr(condition: str) -> str:
        running_window = f"{window_spec} ROWS UNBOUNDED PRECEDING"
        return f"last({value_if('figures', condition)}, true) OVER ({running_window})"

    versions = updates.selectExpr(
        "year",
        "known_from",
        f"lead(known_from) OVER ({window_spec}) AS known_to",
        f"{forward_fill_expr('tax_year = year')} AS now",
        f"{forward_fill_expr('tax_year < year')} AS before",
    ).filter("now.is_company AND known_from IS DISTINCT FROM known_to")

    def quarter_exprs(quarter: int) -> dict[str, str]:
        is_year_ago_valid = f"before.is_company AND {quarter_end('year - 1', quarter)} < before.release_date"
        return {metric: f"now.{metric}_q{quarter}" for metric in GROWTH_METRICS} | {
            f"{metric}_year_ago": value_if(
                f"before.{metric}_q{quarter}", is_year_ago_valid
            )
            for metric in GROWTH_METRICS
        }

    id_exprs = [
        "known_from",
        "known_to",
        f"{year_quarter('year', 'quarter')} AS year_quarter",
        f"{quarter_end('year', 'quarter')} < now.release_date AS is_published",
    ]
    quarters = unpivot_groups(
        versions, id_exprs, "quarter", {q: quarter_exprs(q) for q in QUARTERS}
    )
    return quarters.filter("is_published")
