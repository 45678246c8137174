"""Entry points for individual models. Each takes a SparkSession and the input table directory.

Staging queries write rejected rows to a quarantine under `root`, which defaults to a scratch
directory. With `strict`, any rejected row raises an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmtrail.operators.frames import union_all
from firmtrail.plans import staging
from firmtrail.plans.models import Models
from firmtrail.reporting import store_report
from firmtrail.session import run_concurrently
from firmtrail.sources.tables import read_table
from firmtrail.storage.scratch import create_scratch_folder
from firmtrail.storage.tables import TableGroup


def tax_years_typed(
    spark: SparkSession, data_dir: str, strict: bool = False, root: str | None = None
) -> DataFrame:
    """Return typed current and historical tax rows, with county and municipality parsed out."""
    return _read_typed_rows(spark, data_dir, staging.TAX_YEARS, strict, root)


def register_typed(
    spark: SparkSession, data_dir: str, strict: bool = False, root: str | None = None
) -> DataFrame:
    """Return typed register snapshots with county and snapshot date; codes remain strings."""
    return _read_typed_rows(spark, data_dir, staging.REGISTER_ENTRIES, strict, root)


def reports_typed(
    spark: SparkSession, data_dir: str, strict: bool = False, root: str | None = None
) -> DataFrame:
    """Return typed annual reports with `element_report_id`, the join key to their elements."""
    return _read_typed_rows(spark, data_dir, staging.ANNUAL_REPORTS, strict, root)


def elements_typed(
    spark: SparkSession, data_dir: str, strict: bool = False, root: str | None = None
) -> DataFrame:
    """Return report elements for all fiscal years, with values cast to exact decimals."""
    return _read_typed_rows(spark, data_dir, staging.REPORT_ELEMENTS, strict, root)


def rejected_values(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine rejected rows from all four sources and return each invalid value with lineage."""

    def quarantine_source(spec: staging.StagingSpec) -> DataFrame:
        raw_df = read_table(spark, data_dir, spec.family.table)
        return spec.rejected_values(_write_quarantine(spec, raw_df, root))

    return union_all(run_concurrently(spark, quarantine_source, staging.STAGING_SPECS))


def tax_quarters_all_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every taxpayer-quarter in each release, including empty and unpublished quarters."""
    return Models.in_folder(spark, data_dir).tax_quarters_all_releases


def tax_quarters_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published taxpayer-quarter from the latest release that contains it."""
    return Models.in_folder(spark, data_dir).tax_quarters_latest


def tax_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published value that a later release changed."""
    return Models.in_folder(spark, data_dir).tax_revisions


def release_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each taxpayer's name, sector and region per release."""
    return Models.in_folder(spark, data_dir).release_attributes


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's SCD Type 2 register history, with absences as separate versions."""
    return Models.in_folder(spark, data_dir).company_history


def reports_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's report per fiscal year, from the latest release that contains one."""
    return Models.in_folder(spark, data_dir).reports_latest


def element_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one value per report element; conflicting duplicates are flagged and yield null."""
    return Models.in_folder(spark, data_dir).element_values


def report_link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify reports with and without elements, and elements with no matching report."""
    return Models.in_folder(spark, data_dir, ["element_reports"]).report_link_coverage


def company_quarter_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-quarter metrics with point-in-time sector, region and register status."""
    return Models.in_folder(spark, data_dir).company_quarter_facts


def annual_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key financials, quality counts and sector per business company and fiscal year."""
    return Models.in_folder(spark, data_dir).annual_fundamentals


def company_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one current record per legal entity found in the register or the tax files."""
    return Models.in_folder(spark, data_dir).company_dimension


def sector_region_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return additive totals and matched-company sums for growth by sector, area and quarter."""
    return Models.in_folder(spark, data_dir).sector_region_quarter


def sector_fundamentals_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual report totals and exact medians by sector and fiscal year."""
    return Models.in_folder(spark, data_dir).sector_fundamentals_year


def tax_vs_annual_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's four tax quarters to its annual report for the same calendar year."""
    return Models.in_folder(spark, data_dir).tax_vs_annual_report


def register_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each taxed company's register match status and the most likely reason if unmatched."""
    return Models.in_folder(spark, data_dir).register_join_coverage


def _read_typed_rows(
    spark: SparkSession,
    data_dir: str,
    source: staging.StagingSpec,
    strict: bool,
    root: str | None,
) -> DataFrame:
    raw_df = read_table(spark, data_dir, source.family.table)
    _write_quarantine(source, raw_df, root)
    if strict:
        source.require_none_rejected(raw_df)
    return source.typed(raw_df)


def _write_quarantine(
    source: staging.StagingSpec, df: DataFrame, root: str | None
) -> DataFrame:
    """Write the rejected rows, log their count and location, and return the stored rows."""
    spark = df.sparkSession
    output_dir = (
        f"{root or create_scratch_folder(spark, 'quarantine')}/{source.family.table}"
    )
    rejected_df = source.rejected(df)
    return store_report(
        TableGroup(spark, output_dir), "rejected", rejected_df, "Rejected rows"
    ).rows
