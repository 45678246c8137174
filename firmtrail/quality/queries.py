"""Entry points for data quality checks. Each takes a SparkSession and the input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmtrail.plans.models import Models
from firmtrail.quality import findings, gate
from firmtrail.quality.table_checks import TABLE_CONTRACTS, check_tables
from firmtrail.reporting import build_report


def tax_source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count typed tax rows that violate the source's format, value or publication rules.

    `failing_source_rows` lists those rows.
    """
    return findings.tax_source_checks(Models.in_folder(spark, data_dir))


def register_and_report_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count register, report and element rows with a missing required field or an invalid value.

    `failing_source_rows` lists those rows.
    """
    return findings.register_and_report_checks(Models.in_folder(spark, data_dir))


def failing_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file and row for each source check failure."""
    return findings.failing_source_rows(Models.in_folder(spark, data_dir))


def grain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in sources that should have one row per key."""
    return findings.grain_violations(Models.in_folder(spark, data_dir))


def unknown_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activity names in the tax files that are missing from the sector lookup."""
    return findings.unknown_activities(Models.in_folder(spark, data_dir))


def catalogue_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots that are duplicated, unconverted or have row counts that do not reconcile."""
    return findings.catalogue_checks(Models.in_folder(spark, data_dir))


def register_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of currently reporting companies found in the register.

    A low rate indicates a broken join.
    """
    return gate.register_match_rate(
        Models.in_folder(spark, data_dir).register_join_coverage
    )


def model_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine model checks that gate publishing and log any failures."""
    shared_models = (
        "tax_years_typed",
        "tax_quarters_latest",
        "release_attributes",
        "company_history",
        "reports_latest",
        "company_quarter_facts",
    )
    results = gate.model_checks(Models.in_folder(spark, data_dir, shared_models))
    return build_report(results, "Model checks that failed", "NOT passed").rows


def table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each model's grain, required columns and accepted values.

    Only models with downstream dependents are materialized, and the largest omits text columns that
    no check reads. The rest are checked as they are computed, mostly while still partitioned by key.
    """
    shared_models = (
        "tax_years_typed",
        "tax_quarters_latest",
        "tax_revisions",
        "release_attributes",
        "company_history",
        "reports_latest",
        "element_reports",
        "element_values",
        "report_link_coverage",
        "company_quarter_facts",
        "annual_fundamentals",
        "register_join_coverage",
    )
    element_columns = (*TABLE_CONTRACTS["element_values"].key, "value", "resolution")
    models = Models.in_folder(
        spark, data_dir, shared_models, {"element_values": element_columns}
    )
    return check_tables({name: getattr(models, name) for name in TABLE_CONTRACTS})
