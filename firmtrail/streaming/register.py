"""Company history, built from register snapshots that arrive in date order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firmtrail.jobs.incremental import merge_register_rows, merged_history
from firmtrail.plans.staging import REGISTER_ENTRIES
from firmtrail.storage.tables import Transaction
from firmtrail.streaming.base import SourceRowsStream


class CompanyHistoryStream(SourceRowsStream):
    """Merges register snapshots into the company history.

    Files for the latest date are accepted until a later date arrives; older dates raise an error.
    """

    name = "company-history"
    source = REGISTER_ENTRIES

    def result(self) -> DataFrame:
        """Return one row per company version. Every company has exactly one open version."""
        return merged_history(self.tables.current())

    def _update(self, typed_df: DataFrame, txn: Transaction) -> None:
        merge_register_rows(typed_df, txn)
