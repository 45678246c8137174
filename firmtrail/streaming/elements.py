"""Resolved report values, from element rows that may arrive out of order or arbitrarily late."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firmtrail.operators import eav
from firmtrail.operators.frames import aggregate
from firmtrail.plans.staging import IS_LABELLED, REPORT_ELEMENTS
from firmtrail.storage.tables import Transaction
from firmtrail.streaming.base import SourceRowsStream

ELEMENT_RELEASE_KEY = ("report_id", "element_code", "retrieved_at")


class ElementValuesStream(SourceRowsStream):
    """Maintains the row count, min and max of each element in its report's latest release.

    These aggregates merge in any order, so duplicates are counted and conflicts detected across
    batches. A newer release of a report supersedes all its older values. A batch appends its own
    aggregates without reading existing ones; they are merged on read and during compaction.
    """

    name = "element-values"
    source = REPORT_ELEMENTS

    def result(self) -> DataFrame:
        """Return one resolved value, or a conflict, per report and element code."""
        resolved_df = eav.resolve_duplicates(
            _get_latest_values(self.tables.current().read("figures"))
        )
        return resolved_df.selectExpr(
            "report_id AS element_report_id",
            "element_code",
            "value",
            "resolution",
            "n_rows",
            "min_value",
            "max_value",
        )

    def _update(self, typed_df: DataFrame, txn: Transaction) -> None:
        partial_aggregates = typed_df.filter(IS_LABELLED).selectExpr(
            *ELEMENT_RELEASE_KEY,
            "1L AS n_rows",
            "value AS min_value",
            "value AS max_value",
        )
        txn.accumulate(
            "figures", _merge_duplicates(partial_aggregates), _get_latest_values
        )


def _merge_duplicates(copies: DataFrame) -> DataFrame:
    return aggregate(copies, ELEMENT_RELEASE_KEY, *eav.merge_duplicate_aggregates())


def _get_latest_values(copies: DataFrame) -> DataFrame:
    return _merge_duplicates(
        eav.filter_latest_release(copies, "report_id", "retrieved_at")
    )
