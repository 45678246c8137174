"""Entry points for the analysis queries. Each takes a session and the input table directory."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmtrail.analysis import (
    imputation,
    nowcast,
    refilings,
    register_changes,
    releases,
    reversions,
    sketches,
)
from firmtrail.operators.frames import collect_aggregates, alias_exprs, union_all
from firmtrail.operators.scd2 import versions_as_of
from firmtrail.plans.models import Models
from firmtrail.sources.snapshots import (
    to_check_log_rows,
    classify_downloads,
    fingerprint_downloads,
    to_manifest_rows,
)
from firmtrail.sources.tables import read_table
from firmtrail.storage.scratch import materialize

logger = logging.getLogger(__name__)


def growth_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose total growth into same-company change and companies entering or leaving."""
    return releases.growth_decomposition(
        Models.in_folder(spark, data_dir).tax_quarters_latest
    )


def growth_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and same-company growth as of each tax release."""
    return releases.growth_by_vintage(Models.in_folder(spark, data_dir).tax_years_typed)


def sector_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count companies that change sector or region between releases, by old and new value."""
    return releases.sector_moves(Models.in_folder(spark, data_dir).release_attributes)


def reports_as_of_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each report's period end to the nearest tax release in all four as-of join modes."""
    models = Models.in_folder(spark, data_dir)
    return releases.reports_as_of_releases(
        models.reports_latest, models.release_attributes
    )


def register_as_of_dates(
    spark: SparkSession, data_dir: str, dates: Sequence[date]
) -> DataFrame:
    """Return the register as known on each of `dates`, which need not be snapshot dates."""
    return versions_as_of(
        Models.in_folder(spark, data_dir).company_history, dates
    ).selectExpr(
        "as_of_date",
        "registry_code",
        "version_number",
        "valid_from",
        "valid_to",
        "is_present",
        "company_name",
        "legal_form",
        "status_code",
        "vat_number",
        "area_code",
        "county",
        "address",
    )


def register_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every observed change to a company's name, legal form, status, VAT number or address."""
    return register_changes.build_change_feed(
        Models.in_folder(spark, data_dir).company_history
    )


def register_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, removed, returning and changed companies per register snapshot date."""
    models = Models.in_folder(spark, data_dir)
    return register_changes.compute_churn(models.company_history, models.register_typed)


def element_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find annual-report values changed, added or removed by a later release of the report."""
    return refilings.element_restatements(
        Models.in_folder(spark, data_dir).elements_typed
    )


def filled_report_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether reports that reference a filled report have their elements under its id."""
    models = Models.in_folder(spark, data_dir)
    return refilings.filled_report_placement(
        models.reports_latest, models.elements_typed
    )


def filled_report_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each report's reference chain to its root and the first id that has elements."""
    models = Models.in_folder(spark, data_dir)
    return refilings.filled_report_chains(models.reports_typed, models.elements_typed)


def content_reversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when a source reverted to an older file. Downloads are included but not persisted."""
    manifest = read_table(spark, data_dir, "manifest")
    hashed_downloads = materialize(
        fingerprint_downloads(read_table(spark, data_dir, "downloads"))
    )
    attempts = materialize(classify_downloads(hashed_downloads, manifest))
    return reversions.find_content_reversions(
        union_all(
            [read_table(spark, data_dir, "check_log"), to_check_log_rows(attempts)]
        ),
        union_all([manifest, to_manifest_rows(attempts.filter("outcome = 'new'"))]),
    )


def approx_sector_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sector medians of revenue, headcount, net margin and equity ratio."""
    return sketches.sector_medians(
        Models.in_folder(spark, data_dir).annual_fundamentals
    )


def approx_reporting_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct company counts by year and sector, which cannot be summed from the mart."""
    return sketches.approx_reporting_company_counts(
        Models.in_folder(spark, data_dir).company_quarters
    )


def approx_element_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the report count and value distribution of each element code."""
    return sketches.profile_elements(Models.in_folder(spark, data_dir).elements_typed)


def revenue_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue from tax turnover where the annual report is missing or late."""
    shared_models = ["tax_quarters_latest", "release_attributes", "annual_fundamentals"]
    models = Models.in_folder(spark, data_dir, shared_models)
    revenue_models = nowcast.fit_revenue_models(models.tax_vs_annual_report)
    return nowcast.revenue_nowcast(
        models.company_quarters, models.annual_fundamentals, revenue_models
    )


def sector_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a sector for each company without one and log the held-out accuracy."""
    dimension = Models.in_folder(spark, data_dir).company_dimension
    predictions = materialize(imputation.impute_sectors(dimension))
    metrics = collect_aggregates(predictions, **imputation.ACCURACY_METRICS)
    logger.info(
        "On %d held-out companies the accuracy is %s; the baseline's is %s", *metrics
    )
    return predictions.drop("baseline_section_code")


def sector_imputation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the held-out accuracy of the sector model and majority-class baseline."""
    predictions = imputation.impute_sectors(
        Models.in_folder(spark, data_dir).company_dimension
    )
    return predictions.selectExpr(*alias_exprs(imputation.ACCURACY_METRICS))
