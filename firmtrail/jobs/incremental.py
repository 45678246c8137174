"""Incremental tables that merge a new snapshot or release without rereading older ones.

The list of applied files is committed atomically with the data, so a retried or resumed update
applies each file exactly once. New files are never skipped because of their date: they are either
merged or rejected with an error.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmtrail.functions.calendar import date_literal
from firmtrail.functions.text import case_when, comma_separated
from firmtrail.operators.frames import collect_aggregates, union_all
from firmtrail.operators.joins import broadcast_if_small
from firmtrail.plans import tax
from firmtrail.plans.register import extend_company_history
from firmtrail.sources.families import TAX_METRICS
from firmtrail.sources.tables import SNAPSHOT_KEY
from firmtrail.storage.tables import (
    Transaction,
    TableGroup,
    Version,
    get_partition_values,
)

# The `settled` table is partitioned by `is_current`, so closed versions are written only once.
OPEN, CLOSED = ["true"], ["false"]


class LateSnapshotError(RuntimeError):
    """Raised when a snapshot arrives after one with a later date has been merged."""


class IncrementalTable(ABC):
    """A table under `root` that is updated incrementally from the typed rows of complete files."""

    date_column: str

    def __init__(self, spark: SparkSession, root: str):
        self.tables = TableGroup(spark, root)

    def read(self) -> DataFrame:
        """Read the table, including each row's `merge_action` for the latest date."""
        version = self.tables.current()
        return self._read(version, f"DATE '{version.notes['newest_date']}'")

    def update(self, df: DataFrame) -> None:
        """Atomically merge rows from files that have not been applied yet."""
        txn = self.tables.change()
        join_keys = [*SNAPSHOT_KEY, self.date_column]
        files = df.select(join_keys).distinct()
        applied_files = txn.base.get("applied")
        if applied_files is not None:
            files = files.join(applied_files, join_keys, "left_anti")
        new_files = broadcast_if_small(files)
        latest_date = collect_aggregates(new_files, day=f"max({self.date_column})").day
        if latest_date or applied_files is None:
            self._merge(
                df.join(new_files, join_keys, "left_semi").select(df.columns), txn
            )
            txn.accumulate("applied", new_files)
            dates = [
                str(latest_date or date.min),
                txn.base.notes.get("newest_date", ""),
            ]
            txn.commit(newest_date=max(dates))

    @abstractmethod
    def _merge(self, df: DataFrame, txn: Transaction) -> None:
        """Merge the rows into the stored table within the transaction."""

    @abstractmethod
    def _read(self, version: Version, latest_date: str) -> DataFrame:
        """Read a table version, including each row's `merge_action` for `latest_date`."""


class CompanyHistoryTable(IncrementalTable):
    """Company history, updated from typed register rows. See `merge_register_rows`."""

    date_column = "snapshot_date"

    def _merge(self, df: DataFrame, txn: Transaction) -> None:
        merge_register_rows(df, txn)

    def _read(self, version: Version, latest_date: str) -> DataFrame:
        actions = {
            "inserted": f"valid_from = {latest_date}",
            "closed": f"valid_to = {latest_date}",
            "extended": "is_current AND is_present",
        }
        action_expr = f"{case_when(actions, 'untouched')} AS merge_action"
        return merged_history(version).selectExpr("*", action_expr)


class LatestQuartersTable(IncrementalTable):
    """The latest value per taxpayer-quarter, upserted from typed tax rows arriving in any order.

    The last two releases of each taxpayer-year are retained; the older one distinguishes revisions
    from confirmations. An update reads and overwrites only the affected tax year partitions.
    """

    date_column = "release_date"

    def _merge(self, df: DataFrame, txn: Transaction) -> None:
        years = get_partition_values(df, "tax_year")
        merged_df = tax.get_last_two_releases(df, known=txn.base.get("years", years))
        txn.replace_parts("years", merged_df, "tax_year", years)

    def _read(self, version: Version, latest_date: str) -> DataFrame:
        years_df = version.read("years")
        metrics_struct = f"struct({comma_separated(TAX_METRICS)})"
        latest_df = years_df.filter("is_latest")
        quarters = tax.get_published_quarters(latest_df, release_sets=latest_df)
        previous_metrics = tax.unpivot_quarters(
            years_df.filter("NOT is_latest")
        ).selectExpr(*tax.QUARTER_KEY, f"{metrics_struct} AS figures_before")
        actions = {
            "carried": f"value_release_date < {latest_date}",
            "inserted": "n_releases_seen = 1",
            "confirmed": f"figures_before = {metrics_struct}",
        }
        return quarters.join(
            previous_metrics, list(tax.QUARTER_KEY), "left"
        ).selectExpr(
            *quarters.columns, f"{case_when(actions, 'revised')} AS merge_action"
        )


def merge_register_rows(df: DataFrame, txn: Transaction) -> None:
    """Merge typed register rows dated on or after the stored history's latest date.

    More files may still arrive for the latest date, from other sources or as replacements. That
    date's rows are therefore stored separately and reapplied on top of the preceding history.
    """
    earliest_date, latest_date = collect_aggregates(
        df, first="min(snapshot_date)", newest="max(snapshot_date)"
    )
    open_date = txn.base.notes.get("open_date")
    history = txn.base.get("recent")
    if open_date and not earliest_date:
        return
    if open_date and str(earliest_date) < open_date:
        raise LateSnapshotError(
            f"{earliest_date} came after {open_date}; only a full build can take it in."
        )
    if str(earliest_date) == open_date:
        df = union_all([df, txn.base.read("open_day")])
        history = txn.base.get("settled", OPEN)

    if earliest_date != latest_date:
        earlier_df = df.filter(f"snapshot_date < {date_literal(latest_date)}")
        history = extend_company_history(history, earlier_df, earliest_date)
    if history is not None and str(latest_date) != open_date:
        history = txn.replace_parts("settled", history, "is_current", OPEN).filter(
            "is_current"
        )
    open_day_df = txn.replace(
        "open_day", df.filter(f"snapshot_date = {date_literal(latest_date)}")
    )
    txn.replace("recent", extend_company_history(history, open_day_df, latest_date))
    txn.note(open_date=latest_date and str(latest_date))


def merged_history(version: Version) -> DataFrame:
    """Read the full history written by `merge_register_rows`."""
    recent_df = version.read("recent")
    closed_df = version.get("settled", CLOSED)
    return recent_df if closed_df is None else union_all([recent_df, closed_df])
