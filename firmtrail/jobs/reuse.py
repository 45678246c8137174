"""Incremental build planning: reuse the previous build so that a run only processes new data."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtrail import __version__
from firmtrail.functions.text import is_in
from firmtrail.operators.frames import (
    aggregate,
    collect_aggregates,
    sum_exprs,
    union_all,
)
from firmtrail.plans.models import Models
from firmtrail.plans.register import extend_company_history
from firmtrail.plans.staging import REGISTER_ENTRIES, TAX_YEARS, StagingSpec
from firmtrail.quality import findings
from firmtrail.sources.families import ELEMENTS, REGISTER, REPORTS, TAX
from firmtrail.storage.tables import Version

_TAX = {TAX.table}
_REGISTER = {REGISTER.table}
_REPORTS = {REPORTS.table}
_ATTRIBUTE_INPUTS = _TAX | {"sections"}
_FUNDAMENTALS_INPUTS = _ATTRIBUTE_INPUTS | _REPORTS | {ELEMENTS.table}

# The complete set of input tables that each model or finding depends on.
MODEL_INPUTS = {
    "sections": {"sections"},
    "tax_years_typed": _TAX,
    "tax_quarters_all_releases": _TAX,
    "tax_quarters_latest": _TAX,
    "tax_revisions": _TAX,
    "revisions_summary": _TAX,
    "release_attributes": _ATTRIBUTE_INPUTS,
    "company_history": _REGISTER,
    "reports_latest": _REPORTS,
    "element_reports": {ELEMENTS.table},
    "element_values": {ELEMENTS.table},
    "report_link_coverage": _REPORTS | {ELEMENTS.table},
    "company_quarter_facts": _ATTRIBUTE_INPUTS | _REGISTER,
    "company_dimension": _ATTRIBUTE_INPUTS | _REGISTER,
    "register_join_coverage": _TAX | _REGISTER | _REPORTS,
    "sector_region_quarter": _ATTRIBUTE_INPUTS,
    "annual_fundamentals": _FUNDAMENTALS_INPUTS,
    "sector_fundamentals_year": _FUNDAMENTALS_INPUTS,
    "tax_vs_annual_report": _FUNDAMENTALS_INPUTS,
    "tax_source_checks": _ATTRIBUTE_INPUTS,
    "unknown_activities": _ATTRIBUTE_INPUTS,
}
TYPED_MODEL_SOURCES = {
    "tax_years_typed": TAX.table,
    "register_typed": REGISTER.table,
    "reports_typed": REPORTS.table,
}
ROWS_DIGEST = "sum(cast(xxhash64(to_json(struct(*))) AS decimal(38)))"


def content_digest(df: DataFrame) -> str:
    """Return an order-independent digest of the rows."""
    return str(collect_aggregates(df, digest=ROWS_DIGEST).digest)


@dataclass(frozen=True)
class ReusePlan:
    """The previous build, the inputs `unchanged` since then, and the rows `added` to other inputs.

    Added rows are complete snapshots from later dates. The default plan reuses nothing.
    """

    previous: Version | None = None
    unchanged: frozenset[str] = frozenset()
    added: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        previous: Version,
        state: Mapping[str, str],
        incremental_readers: Mapping[str, Callable[[str], DataFrame | None]],
    ) -> ReusePlan:
        """Compare the input `state` with the previous build's, provided the code version matches.

        Each of the `incremental_readers` returns the rows appended to an input since a given
        state, or None if the change was not append-only.
        """
        previous_state = previous.notes.get("input_state")
        if not previous_state or previous.notes["code"] != __version__:
            return cls()
        unchanged = frozenset(
            table for table in state if previous_state.get(table) == state[table]
        )
        added = {
            table: added_df
            for table, read_since in incremental_readers.items()
            if table not in unchanged
            and (added_df := read_since(previous_state[table])) is not None
        }
        return cls(previous, unchanged, added)

    def added_tax_years(self) -> DataFrame | None:
        """Return the added tax rows with typed columns, or None unless files were only appended."""
        return (
            TAX_YEARS.typed(self.added[TAX.table]) if TAX.table in self.added else None
        )

    def touched_keys(self, models: Models) -> dict[str, str]:
        """Return a predicate per supported model for the keys that the added rows can affect."""
        if TAX.table not in self.added:
            return {}
        first_id = collect_aggregates(
            self.added[TAX.table], snapshot_id="min(snapshot_id)"
        ).snapshot_id
        added_df = models.tax_years_typed.filter(F.col("snapshot_id") >= first_id)
        # Years and release dates have low cardinality, so both sets are safe to collect.
        period_cols = ("tax_year", "release_date")
        periods = collect_aggregates(
            added_df, **{name: f"collect_set(string({name}))" for name in period_cols}
        )
        year_filter, release_filter = (
            is_in(f"string({name})", periods[name]) for name in period_cols
        )
        predicates = {
            "tax_quarters_all_releases": f"{year_filter} AND {release_filter}",
            "tax_quarters_latest": year_filter,
            "tax_revisions": year_filter,
        }
        if "sections" in self.unchanged:
            predicates["release_attributes"] = release_filter
        return predicates

    def extended_history(self, table: str) -> DataFrame | None:
        """Return the history in `table` extended with added snapshots, or None if there are none."""
        if REGISTER.table not in self.added:
            return None
        history_df = self.previous.read(table)
        added_df = REGISTER_ENTRIES.typed(self.added[REGISTER.table])
        first_date = collect_aggregates(added_df, day="min(snapshot_date)").day
        return (
            extend_company_history(history_df, added_df, first_date)
            if first_date
            else history_df
        )

    def rejected(self, source: StagingSpec, models: Models) -> DataFrame:
        """Return the quarantined rows of a source."""
        name = source.family.table
        rejected_df = source.rejected(self._news(models).read(name))
        return self._with_earlier(
            rejected_df, f"quarantine/{name}", str(name in self._covered)
        )

    def grain_violations(self, models: Models) -> DataFrame:
        """Return duplicate keys. Most keys include the snapshot, so new results are appended.

        Tax keys do not, and a reissued file repeats them, so any tax change forces a full recount.
        """
        incremental_models, reusable_inputs = self._news(models), self._covered
        if TAX.table not in self.unchanged:
            incremental_models = incremental_models.knowing(
                {"tax_years_typed": models.tax_years_typed}
            )
            reusable_inputs -= _TAX
        sources = {
            grain: TYPED_MODEL_SOURCES[model]
            for grain, (model, *_) in findings.GRAINS.items()
        }
        grains = [
            grain for grain, source in sources.items() if source in reusable_inputs
        ]
        violations_df = findings.grain_violations(incremental_models)
        return self._with_earlier(
            violations_df, "checks/grain_violations", is_in("grain", grains)
        )

    def register_and_report_checks(self, models: Models) -> DataFrame:
        """Check the untyped rows incrementally, summing the new and reusable previous counts."""
        counts_df = self._with_earlier(
            findings.register_and_report_checks(self._news(models)),
            "checks/register_and_report_checks",
            is_in("table_name", sorted(self._covered)),
        )
        agg_exprs = [*sum_exprs("n_checked", "n_failed"), "every(passed) AS passed"]
        return aggregate(counts_df, ["check_name", "table_name"], *agg_exprs)

    @property
    def _covered(self) -> frozenset[str]:
        """The unchanged or append-only inputs, whose existing rows have already been checked."""
        return self.unchanged.union(self.added)

    def _news(self, models: Models) -> Models:
        def read_incremental(table: str) -> DataFrame:
            df = self.added[table] if table in self.added else models.read(table)
            return df.filter(str(table not in self.unchanged))

        return Models(read_incremental) if self._covered else models

    def _with_earlier(
        self, new_df: DataFrame, table: str, reuse_filter: str
    ) -> DataFrame:
        if self.previous is None:
            return new_df
        return union_all([new_df, self.previous.read(table).filter(reuse_filter)])
