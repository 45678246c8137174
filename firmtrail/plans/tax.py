"""Quarterly tax figures across releases: full history, latest values and revisions.

Each source row holds one taxpayer-year in wide format, with separate columns per quarter. This
module shuffles the wide rows first, before the unpivot multiplies the row count by four.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtrail.functions.calendar import QUARTERS, quarter_end, year_quarter
from firmtrail.functions.places import region_group
from firmtrail.functions.text import case_when, comma_separated
from firmtrail.operators.frames import aggregate
from firmtrail.operators.latest import latest_with_aggregates, latest_per_key
from firmtrail.operators.reshape import unpivot_groups
from firmtrail.operators.revisions import detect_value_changes
from firmtrail.plans.sections import with_section_code
from firmtrail.plans.staging import RECENCY_ORDER, TYPED_LINEAGE
from firmtrail.sources.families import TAX_FIGURES, TAX_METRICS
from firmtrail.sources.tables import ROW_KEY

IS_COMPANY = "taxpayer_type = 'Company'"
YEAR_KEY = ("registry_code", "tax_year")
QUARTER_KEY = (*YEAR_KEY, "quarter")
REVISIONS_SUMMARY_KEY = (
    "previous_release_date",
    "release_date",
    "tax_year",
    "quarter",
    "metric",
    "revision_kind",
)
PERIOD = ("tax_year", "quarter", "year_quarter", "quarter_end_date")
YEAR_COLUMNS = (
    *YEAR_KEY,
    "taxpayer_type",
    "release_date",
    *TAX_FIGURES,
    *TYPED_LINEAGE,
)
# The set size is bounded by the number of releases, regardless of the row count per key.
RELEASE_SET = "collect_set(seen_on) AS releases"


def released_years(tax_years: DataFrame) -> DataFrame:
    """Deduplicate repeated and re-issued rows to one wide row per taxpayer, year and release."""
    return latest_per_key(
        tax_years.selectExpr(*YEAR_COLUMNS), [*YEAR_KEY, "release_date"], RECENCY_ORDER
    )


def get_latest_years(tax_years: DataFrame) -> DataFrame:
    """Return the latest wide row per taxpayer-year, with all its release dates in `releases`.

    Published quarters are never withdrawn, so this row is also the latest for each of them.
    """
    return _get_latest_observation(_to_observations(tax_years, "release_date"))


def merge_latest_years(results: DataFrame) -> DataFrame:
    """Merge a union of `get_latest_years` results into one, regardless of their order."""
    return _get_latest_observation(_to_observations(results, "explode(releases)"))


def get_last_two_releases(
    tax_years: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Return each taxpayer-year's rows from its last two releases, flagging the newer `is_latest`.

    `known` is a previous result to merge the rows into. Releases may arrive out of order.
    """
    observations = _to_observations(tax_years, "release_date")
    if known is not None:
        observations = observations.union(_to_observations(known, "explode(releases)"))
    n_later_releases = "size(filter(releases, day -> day > release_date))"
    return (
        released_years(observations)
        .join(aggregate(observations, YEAR_KEY, RELEASE_SET), list(YEAR_KEY))
        .filter(f"{n_later_releases} < 2")
        .selectExpr("*", f"{n_later_releases} = 0 AS is_latest")
    )


def unpivot_quarters(wide_df: DataFrame) -> DataFrame:
    """Unpivot each row into four quarters. A quarter `is_published` if it ended before release."""
    groups = {q: {metric: f"{metric}_q{q}" for metric in TAX_METRICS} for q in QUARTERS}
    id_columns = [column for column in wide_df.columns if column not in TAX_FIGURES]
    end_date_expr = quarter_end("tax_year", "quarter")
    return unpivot_groups(wide_df, id_columns, "quarter", groups).selectExpr(
        "*",
        f"{year_quarter('tax_year', 'quarter')} AS year_quarter",
        f"{end_date_expr} AS quarter_end_date",
        f"{end_date_expr} < release_date AS is_published",
        f"coalesce({comma_separated(TAX_METRICS)}) IS NOT NULL AS has_any_value",
    )


def quarters_all_releases(released_df: DataFrame) -> DataFrame:
    """Unpivot the output of `released_years`, including unpublished and empty quarters."""
    return unpivot_quarters(released_df).selectExpr(
        "registry_code",
        "taxpayer_type",
        *PERIOD,
        "release_date",
        "is_published",
        *TAX_METRICS,
        "has_any_value",
        *TYPED_LINEAGE,
    )


def quarters_latest(tax_years: DataFrame) -> DataFrame:
    """Return one row per taxpayer and published quarter, from the latest release containing it.

    Taxpayers missing from later releases are retained, with `is_in_latest_release` set to false.
    """
    # Matches the aggregation in `get_latest_years`, so Spark reuses its scan and shuffle.
    release_sets = aggregate(
        tax_years, YEAR_KEY, "collect_set(release_date) AS releases"
    )
    return get_published_quarters(get_latest_years(tax_years), release_sets)


def get_published_quarters(
    latest_years: DataFrame, release_sets: DataFrame
) -> DataFrame:
    """Unpivot the output of `get_latest_years` and keep the published quarters.

    `release_sets` must contain every taxpayer's `releases` by `tax_year`.
    """
    quarters = unpivot_quarters(latest_years).filter("is_published")
    release_count_expr = "bigint(size(filter(releases, day -> day > quarter_end_date))) AS n_releases_seen"
    return flag_latest_release(
        quarters.selectExpr(
            "*", "release_date AS value_release_date", release_count_expr
        ),
        release_sets.selectExpr("tax_year", "array_max(releases) AS release_date"),
    )


def flag_latest_release(
    quarters: DataFrame, releases: DataFrame, *extra_columns: str
) -> DataFrame:
    """Select the output columns, flagging values that come from their tax year's latest release."""
    # Safe to broadcast: at most one row per four-digit year.
    latest_releases = F.broadcast(
        aggregate(releases, ["tax_year"], "max(release_date) AS newest_release")
    )
    return quarters.join(latest_releases, "tax_year", "left").selectExpr(
        "registry_code",
        "taxpayer_type",
        *PERIOD,
        *TAX_METRICS,
        "has_any_value",
        "value_release_date",
        "value_release_date = newest_release AS is_in_latest_release",
        "n_releases_seen",
        *ROW_KEY,
        *extra_columns,
    )


def detect_revisions(released_df: DataFrame) -> DataFrame:
    """Return each published figure in `released_years` that changed since its previous release."""
    changes = detect_value_changes(
        released_df, YEAR_KEY, "release_date", list(TAX_FIGURES)
    )
    revision_kind = case_when(
        {"null_to_value": "previous_value IS NULL", "value_to_null": "value IS NULL"},
        "changed",
    )
    return changes.selectExpr(
        "registry_code",
        "taxpayer_type",
        "tax_year",
        "int(right(attribute, 1)) AS quarter",
        "substring_index(attribute, '_q', 1) AS metric",
        "previous_release_date",
        "release_date",
        "previous_value",
        "value",
        f"{revision_kind} AS revision_kind",
        "value - previous_value AS delta",
    ).filter(f"{quarter_end('tax_year', 'quarter')} < previous_release_date")


def revisions_summary(revisions: DataFrame) -> DataFrame:
    """Aggregate company revisions per release. Opposite changes cancel out only in `net_delta`."""
    return aggregate(
        revisions.filter(IS_COMPANY),
        REVISIONS_SUMMARY_KEY,
        "count(*) AS n_revisions",
        "sum(delta) AS net_delta",
        "sum(abs(delta)) AS gross_delta",
    )


def release_attributes(tax_years: DataFrame, sections: DataFrame) -> DataFrame:
    """Return each taxpayer's name, sector and location per release.

    These attributes are valid as of the release date rather than the tax year, so they are kept
    separate from the figures and attached with a point-in-time join.
    """
    latest_df = latest_per_key(
        tax_years, ["registry_code", "release_date"], RECENCY_ORDER
    )
    return with_section_code(latest_df, sections).selectExpr(
        "registry_code",
        "taxpayer_type",
        "release_date",
        "taxpayer_name",
        "activity_name",
        "section_code",
        "county",
        "municipality",
        f"{region_group('county', 'municipality')} AS region_group",
    )


def _to_observations(wide_df: DataFrame, seen_on_expr: str) -> DataFrame:
    return wide_df.selectExpr(*YEAR_COLUMNS, f"{seen_on_expr} AS seen_on")


def _get_latest_observation(observations: DataFrame) -> DataFrame:
    latest_df = latest_with_aggregates(
        observations, YEAR_KEY, ["release_date", *RECENCY_ORDER], RELEASE_SET
    )
    return latest_df.drop("seen_on")
