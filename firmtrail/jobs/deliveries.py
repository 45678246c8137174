"""Ingest delivered files into the lake and report the outcome of each."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from firmtrail.functions.measures import value_if
from firmtrail.jobs.runs import Workspace
from firmtrail.reporting import Report, count_failures
from firmtrail.sources.families import Family
from firmtrail.sources.manifest import ROW_COUNTS, snapshot_catalogue
from firmtrail.sources.tables import SNAPSHOT_KEY

NEW_FILE_COLUMNS = (*ROW_COUNTS, "last_kept_row")
IS_FAILURE = "outcome = 'incomplete' OR (outcome = 'new' AND rows_total IS NULL)"


def ingest_deliveries(
    workspace: Workspace,
    downloads: DataFrame,
    families: Collection[Family] | None = None,
    years: Collection[int] | None = None,
) -> Report:
    """Store, verify, convert and catalogue downloads for the given `families` and element `years`.

    The report has one row per download with its `outcome`, `sha256`, `local_path` and
    `held_download_id` (the first download with the same content). New, readable files also have
    total, kept and dropped row counts and the position of the last kept row. Incomplete files,
    unreadable files and store integrity problems count as failures.

    The report, integrity problems and catalogue are saved to the workspace's status tables.
    Reruns do not store or convert the same files again.
    """
    with workspace.writing():
        attempts = workspace.register(downloads, families, years).rows
        integrity_report = workspace.verify()
        workspace.convert(families=families)

        txn = workspace.status.change()
        txn.replace("store_problems", integrity_report.rows)
        catalogue = snapshot_catalogue(
            workspace.manifest(), workspace.lake.conversion_log()
        )
        catalogue = txn.replace("snapshot_catalogue", catalogue)
        report_df = txn.replace(
            "deliveries", _build_ingest_report(workspace, attempts, catalogue)
        )
        txn.commit()
    n_failed = count_failures(
        report_df, "Deliveries that did not reach the lake", IS_FAILURE
    )
    return Report(report_df, n_failed + integrity_report.n_failures)


def _build_ingest_report(
    workspace: Workspace, attempts: DataFrame, catalogue: DataFrame
) -> DataFrame:
    is_new = "outcome = 'new'"
    snapshots = catalogue.join(attempts.filter(is_new), "local_path", "left_semi")
    row_counts = snapshots.join(
        workspace.lake.last_kept_rows(snapshots), list(SNAPSHOT_KEY), "left"
    )
    first_downloads = workspace.snapshots.attempts().filter(is_new)
    file_metadata = first_downloads.selectExpr(
        "local_path", "download_id AS held_download_id"
    ).join(row_counts.select("local_path", *NEW_FILE_COLUMNS), "local_path", "left")
    return attempts.join(file_metadata, "local_path", "left").selectExpr(
        *attempts.columns,
        "held_download_id",
        *(f"{value_if(column, is_new)} AS {column}" for column in NEW_FILE_COLUMNS),
    )
