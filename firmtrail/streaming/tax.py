"""Latest tax values and revisions, from rows that may arrive out of order or arbitrarily late.

A batch writes rows only for its own keys. They are merged with existing rows on read, and the merge
is persisted when `Transaction.accumulate` compacts the folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from firmtrail.functions.text import comma_separated
from firmtrail.operators.frames import aggregate, union_all
from firmtrail.operators.joins import broadcast_if_small
from firmtrail.operators.latest import latest_per_key
from firmtrail.plans import tax
from firmtrail.plans.staging import TAX_YEARS
from firmtrail.storage.scratch import materialize
from firmtrail.storage.tables import Transaction, get_partition_values
from firmtrail.streaming.base import SourceRowsStream


class LatestQuartersStream(SourceRowsStream):
    """Maintains the latest row and the set of release dates for each taxpayer-year.

    The merge is order-independent: a late-arriving older release only adds its date, and a
    re-issued file replaces the row without adding a date.
    """

    name = "latest-quarters"
    source = TAX_YEARS

    def result(self) -> DataFrame:
        """Return the latest value of every published taxpayer-quarter."""
        years = self.tables.current().read("latest_years")
        return tax.get_published_quarters(
            tax.merge_latest_years(years), release_sets=years
        )

    def _update(self, typed_df: DataFrame, txn: Transaction) -> None:
        txn.accumulate(
            "latest_years", tax.get_latest_years(typed_df), tax.merge_latest_years
        )


class RevisionsStream(SourceRowsStream):
    """Stores every release's rows and recomputes revisions for the keys in each batch.

    A late release dated between two known releases therefore corrects or retracts previously
    detected revisions.
    """

    name = "tax-revisions"
    source = TAX_YEARS

    def result(self) -> DataFrame:
        """Return every published value that changed between consecutive releases."""
        findings = self.tables.current().read("findings")
        return _get_latest_revisions(findings).selectExpr("inline(revisions)")

    def _update(self, typed_df: DataFrame, txn: Transaction) -> None:
        new_df = materialize(tax.released_years(typed_df))
        join_key = list(tax.YEAR_KEY)
        batch_keys = broadcast_if_small(new_df.select(join_key).distinct())
        releases = new_df
        if (stored_df := txn.base.get("releases")) is not None:
            affected_years_df = stored_df.filter(
                f"tax_year IN ({comma_separated(get_partition_values(new_df, 'tax_year')) or 'NULL'})"
            )
            matched_df = affected_years_df.join(batch_keys, join_key, "left_semi")
            releases = tax.released_years(union_all([new_df, matched_df]))
        # The release schedule limits revisions per taxpayer-year, so collect_list is bounded.
        revisions = aggregate(
            tax.detect_revisions(releases),
            join_key,
            "collect_list(struct(*)) AS revisions",
        )
        batch_expr = f"{txn.base.number}L AS batch"
        findings = batch_keys.join(revisions, join_key, "left").selectExpr(
            "*", batch_expr
        )
        txn.accumulate("releases", new_df, tax.released_years)
        txn.accumulate("findings", findings, _get_latest_revisions)


def _get_latest_revisions(findings: DataFrame) -> DataFrame:
    return latest_per_key(findings, tax.YEAR_KEY, ["batch"])
