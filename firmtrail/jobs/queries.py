"""Job entry points. Each takes a SparkSession and the input table directory.

Jobs run in a new scratch directory and do not modify their input. Pass `root` to persist the
results and to resume from a previous run.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession

from firmtrail.functions.calendar import date_literal
from firmtrail.jobs import warehouse
from firmtrail.jobs.incremental import (
    CompanyHistoryTable,
    IncrementalTable,
    LatestQuartersTable,
)
from firmtrail.jobs.runs import Workspace
from firmtrail.operators.frames import collect_aggregates
from firmtrail.plans.models import Models
from firmtrail.plans.tax import YEAR_COLUMNS
from firmtrail.serving import dashboard
from firmtrail.session import run_concurrently
from firmtrail.sources.families import (
    ELEMENTS,
    FAMILIES,
    REGISTER,
    REPORTS,
    TAX,
    Family,
)
from firmtrail.sources.tables import read_table, read_tables
from firmtrail.storage.scratch import materialize, create_scratch_folder
from firmtrail.storage.tables import TableGroup, Version


def scheduled_run(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    families: Collection[Family] | None = None,
) -> DataFrame:
    """Ingest downloads, rebuild and publish if checks pass; return the growth mart.

    The run continues after a failed download. Use `Workspace.run` for additional options and the
    run status.
    """
    return _run_pipeline(spark, data_dir, root, families).model("sector_region_quarter")


def daily_register_run(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the pipeline, ingesting only register downloads; return the company history."""
    return _run_pipeline(spark, data_dir, root, [REGISTER]).model("company_history")


def monthly_reports_run(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the pipeline, ingesting only report and element downloads; return annual fundamentals."""
    return _run_pipeline(spark, data_dir, root, [REPORTS, ELEMENTS]).model(
        "annual_fundamentals"
    )


def quarterly_tax_run(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the pipeline, ingesting only tax downloads; return the company-quarter facts."""
    return _run_pipeline(spark, data_dir, root, [TAX]).model("company_quarter_facts")


def rebuild_from_raw(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Reprocess all stored raw files and rebuild all models; return the data-quality ledger."""
    workspace = _create_workspace(spark, data_dir, root, "manifest", "stored_files")
    status = workspace.rebuild(read_table(spark, data_dir, "sections"))
    return status.build.model("data_quality_ledger")


def build_warehouse(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build all models from the parsed records and publish if checks pass; return table sizes."""
    workspace = _create_workspace(spark, data_dir, root)
    with workspace.writing():
        build = warehouse.build(Models.in_folder(spark, data_dir), workspace.warehouse)
        if build.is_sound:
            workspace.publish()
    sizes_df = warehouse.table_sizes(
        build.version, ["intermediate", *warehouse.SERVED_LAYERS]
    )
    return sizes_df.selectExpr(
        "* EXCEPT (n_columns)", f"{build.is_sound} AS is_published"
    )


def publish_serving_tables(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build and publish the marts even if checks fail; return the size of each serving table."""
    serving_version = _build_and_publish(
        _create_workspace(spark, data_dir, root), data_dir
    )
    return warehouse.table_sizes(serving_version, warehouse.SERVED_LAYERS)


def export_dashboard(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    regions: Collection[str] = (),
    year_quarter: int | None = None,
    fiscal_year: int | None = None,
    terms: Sequence[str] = (),
) -> DataFrame:
    """Export the twelve filtered dashboard panels to `<root>/exports`; return all their cells.

    If `data_dir` is a `serving` directory, only that directory is read. If it contains input
    tables, the warehouse is built and published first.
    """
    workspace = _create_workspace(spark, data_dir, root)
    serving_version = TableGroup(spark, data_dir).current()
    if not serving_version.tables:
        serving_version = _build_and_publish(workspace, data_dir)
    filters = dashboard.Choices(regions, year_quarter, fiscal_year, terms)
    return dashboard.unpivot_panels(
        dashboard.export_panels(serving_version, filters, workspace.exports)
    )


def history_incremental_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge the latest register snapshot into the history table, with a change type per row."""
    table = CompanyHistoryTable(spark, root or create_scratch_folder(spark, "history"))
    return _backfill_and_apply_latest(
        table, Models.in_folder(spark, data_dir).register_typed
    )


def latest_quarters_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the latest tax release into the latest-quarters table, with a change type per row."""
    table = LatestQuartersTable(spark, root or create_scratch_folder(spark, "quarters"))
    tax_years_df = Models.in_folder(spark, data_dir).tax_years_typed.selectExpr(
        *YEAR_COLUMNS
    )
    return _backfill_and_apply_latest(table, materialize(tax_years_df))


def _create_workspace(
    spark: SparkSession, data_dir: str, root: str | None, *earlier: str
) -> Workspace:
    tables = read_tables(spark, data_dir, *earlier)
    return Workspace(spark, root or create_scratch_folder(spark, "workspace"), tables)


def _build_and_publish(workspace: Workspace, data_dir: str) -> Version:
    with workspace.writing():
        warehouse.build(
            Models.in_folder(workspace.spark, data_dir), workspace.warehouse
        )
        return workspace.publish(despite_checks=True)


def _run_pipeline(
    spark: SparkSession,
    data_dir: str,
    root: str | None,
    families: Collection[Family] | None,
) -> warehouse.Build:
    workspace = _create_workspace(spark, data_dir, root, "manifest", "stored_files")
    tables = read_tables(spark, data_dir, "downloads", "sections")
    return workspace.run(**tables, families=families, keep_going=True).build


def _backfill_and_apply_latest(
    table: IncrementalTable, source_df: DataFrame
) -> DataFrame:
    """Backfill the table with rows before the latest date, then apply that date separately."""
    latest_date = date_literal(
        collect_aggregates(source_df, day=f"max({table.date_column})").day
    )
    table.update(source_df.filter(f"{table.date_column} < {latest_date}"))
    table.update(source_df.filter(f"{table.date_column} = {latest_date}"))
    return table.read()
