"""Entry points for dashboard queries. Each takes a SparkSession and a directory.

Given a workspace's `serving` directory, they read the published marts. Given a directory of input
tables, they compute the required marts on demand.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from firmtrail.functions.places import KNOWN_REGIONS
from firmtrail.plans.models import Models
from firmtrail.reporting import count_failures
from firmtrail.serving import companies, fundamentals, status
from firmtrail.sources.manifest import find_malformed_values
from firmtrail.sources.tables import read_tables
from firmtrail.storage.tables import TableGroup


def sector_ranking(
    spark: SparkSession, data_dir: str, fiscal_year: int | None = None
) -> DataFrame:
    """Rank sectors by revenue per FTE and median margin, by default for the last complete year."""
    sector_years = _load_marts(spark, data_dir).sector_fundamentals_year
    return fundamentals.sector_ranking(sector_years, fiscal_year)


def source_consistency_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely companies' tax figures match their annual reports in each year."""
    return fundamentals.consistency_by_year(
        _load_marts(spark, data_dir).tax_vs_annual_report
    )


def consistency_medians_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three yearly median agreement ratios in long format for charting."""
    return fundamentals.unpivot_medians(source_consistency_by_year(spark, data_dir))


def turnover_ratio_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 60-bin histogram of tax turnover to reported revenue for the last complete year."""
    reconciled = _load_marts(spark, data_dir).tax_vs_annual_report
    return fundamentals.turnover_ratio_histogram(reconciled)


def company_search(
    spark: SparkSession, data_dir: str, terms: Sequence[str]
) -> DataFrame:
    """Return the top 50 companies per term, matched by exact registry code or name substring."""
    return companies.search(_load_marts(spark, data_dir).company_dimension, terms)


def company_quarter_timelines(
    spark: SparkSession, data_dir: str, registry_code: str | None = None
) -> DataFrame:
    """Return timelines of quarterly figures, optionally filtered to one company."""
    return companies.quarter_timeline(
        _load_marts(spark, data_dir).company_quarters, registry_code
    )


def company_register_timelines(
    spark: SparkSession, data_dir: str, registry_code: str | None = None
) -> DataFrame:
    """Return timelines of register versions, optionally filtered to one company."""
    return companies.register_timeline(
        _load_marts(spark, data_dir).company_history, registry_code
    )


def company_report_timelines(
    spark: SparkSession, data_dir: str, registry_code: str | None = None
) -> DataFrame:
    """Return timelines of annual figures, optionally filtered to one company."""
    return companies.report_timeline(
        _load_marts(spark, data_dir).annual_fundamentals, registry_code
    )


def match_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count companies in the tax data by register match reason, overall and still reporting."""
    return status.match_reason_summary(
        _load_marts(spark, data_dir).register_join_coverage
    )


def newest_snapshot_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data freshness timestamps for the dashboard."""
    return status.newest_snapshot_times(_load_marts(spark, data_dir).snapshot_catalogue)


def revisions_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release's net and gross changes to companies' published quarters."""
    return _load_marts(spark, data_dir).revisions_summary


def data_quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows affected by each of the 14 rules that drop, null or flag data."""
    shared_models = [
        "tax_years_released",
        "tax_quarters_latest",
        "reports_latest",
        "element_reports",
    ]
    return _load_marts(spark, data_dir, shared_models).data_quality_ledger


def snapshot_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored snapshots with their conversion counts. Malformed values are nulled and logged."""
    if not TableGroup(spark, data_dir).current().tables:
        metadata_tables = read_tables(spark, data_dir, "manifest", "conversion_log")
        count_failures(
            find_malformed_values(**metadata_tables), "Malformed bookkeeping values"
        )
    return _load_marts(spark, data_dir).snapshot_catalogue


def _load_marts(
    spark: SparkSession, folder: str, shared: Collection[str] = ()
) -> Models:
    version = TableGroup(spark, folder).current()
    if not version.tables:
        return Models.in_folder(spark, folder, shared)
    marts = {table.rpartition("/")[2]: version.read(table) for table in version.tables}
    return Models(version.read, given=marts)
