"""All models of the warehouse, each defined by the tables that it needs."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import Future
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from firmtrail.plans import (
    companies,
    facts,
    ledger,
    marts,
    register,
    reports,
    staging,
    tax,
)
from firmtrail.session import run_concurrently
from firmtrail.sources import manifest
from firmtrail.sources.families import REGISTER, TAX
from firmtrail.sources.tables import read_table
from firmtrail.storage.scratch import materialize

Store = Callable[[str, DataFrame], DataFrame]


def model(plan: Callable[[Models], DataFrame]) -> property:
    """Make a method a table that is planned once, and stored if its name was asked to be.

    The first thread to ask does the work, and the others wait for its result or its error.
    """
    name = plan.__name__

    @wraps(plan)
    def table(self: Models) -> DataFrame:
        if name in self._given:
            return self._given[name]
        mine: Future[DataFrame] = Future()
        planned = self._tables.setdefault(name, mine)
        if planned is mine:
            try:
                rows = plan(self)
                mine.set_result(
                    self._store(name, rows) if name in self._stored else rows
                )
            except BaseException as error:
                mine.set_exception(error)
        return planned.result()

    return property(table)


class Models:
    """The models as DataFrames over the input tables that `read` gives by name.

    By default nothing is stored, so Spark reads only what the model asked for needs. `given`
    supplies models that are already known. Each model's docstring says what one of its rows is.
    """

    def __init__(
        self,
        read: Callable[[str], DataFrame],
        given: Mapping[str, DataFrame] | None = None,
        stored: Collection[str] = (),
        store: Store | None = None,
    ):
        self.read = read
        self._given = given or {}
        self._stored = stored
        self._store = store
        self._tables: dict[str, Future[DataFrame]] = {}

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        data_dir: str,
        shared: Collection[str] = (),
        columns: Mapping[str, Sequence[str]] | None = None,
    ) -> Models:
        """The models over the Parquet tables in a folder.

        Name as `shared` the models that a query reads several times. They are computed at once,
        side by side, into checkpoints. Spark cannot leave unread columns out of a checkpoint, so
        `columns` may say which ones the query reads of a shared model.
        """

        def store(name: str, rows: DataFrame) -> DataFrame:
            return materialize(
                rows.select(*columns[name]) if name in (columns or {}) else rows
            )

        models = cls(partial(read_table, spark, data_dir)).storing(shared, store)
        run_concurrently(spark, partial(getattr, models), shared)
        return models

    def knowing(self, tables: Mapping[str, DataFrame]) -> Models:
        """The same models, with some more of them given."""
        return Models(self.read, {**self._given, **tables}, self._stored, self._store)

    def storing(self, names: Collection[str], store: Store) -> Models:
        """The same models, with the named ones passed through `store` before others read them.

        Asking for a model thus stores the tables that it needs first.
        """
        return Models(self.read, self._given, names, store)

    def _is_at_hand(self, name: str) -> bool:
        return name in self._stored or name in self._given

    @model
    def tax_years_typed(self) -> DataFrame:
        """Taxpayer x year x release."""
        return staging.TAX_YEARS.typed(self.read("tax_rows"))

    @model
    def register_typed(self) -> DataFrame:
        """Legal entity x register snapshot."""
        return staging.REGISTER_ENTRIES.typed(self.read("register_rows"))

    @model
    def reports_typed(self) -> DataFrame:
        """Annual report x release."""
        return staging.ANNUAL_REPORTS.typed(self.read("report_rows"))

    @model
    def elements_typed(self) -> DataFrame:
        """Copy of a report figure x release."""
        return staging.REPORT_ELEMENTS.typed(self.read("element_rows"))

    @model
    def sections(self) -> DataFrame:
        """Business sector."""
        return self.read("sections")

    @model
    def privacy_counts(self) -> DataFrame:
        """Records read and records dropped by the privacy filter, in rows that add up."""
        return ledger.privacy_counts(
            {family: self.read(family.table) for family in (REGISTER, TAX)}
        )

    @model
    def tax_years_released(self) -> DataFrame:
        """Taxpayer x year x release, without repeats."""
        return tax.released_years(self.tax_years_typed)

    @model
    def tax_quarters_all_releases(self) -> DataFrame:
        """Taxpayer x quarter x release."""
        return tax.quarters_all_releases(self.tax_years_released)

    @model
    def tax_quarters_latest(self) -> DataFrame:
        """Taxpayer x published quarter."""
        is_reduced = self._is_at_hand("tax_years_released")
        return tax.quarters_latest(
            self.tax_years_released if is_reduced else self.tax_years_typed
        )

    @model
    def tax_revisions(self) -> DataFrame:
        """Revised figure x release."""
        return tax.detect_revisions(self.tax_years_released)

    @model
    def release_attributes(self) -> DataFrame:
        """Taxpayer x release."""
        return tax.release_attributes(self.tax_years_typed, self.sections)

    @model
    def company_history(self) -> DataFrame:
        """Company x version."""
        return register.company_history(self.register_typed)

    @model
    def reports_latest(self) -> DataFrame:
        """Company x fiscal year."""
        return reports.reports_latest(self.reports_typed)

    @model
    def element_reports(self) -> DataFrame:
        """Report id in the element files."""
        return reports.element_reports(self.elements_typed)

    @model
    def element_values(self) -> DataFrame:
        """Report x element code."""
        return reports.element_values(self.elements_typed, self.element_reports)

    @model
    def report_link_coverage(self) -> DataFrame:
        """Report, or report id that only the element files know."""
        return reports.report_link_coverage(self.reports_latest, self.element_reports)

    @model
    def company_quarters(self) -> DataFrame:
        """The quarterly facts; without the register's columns, unless those come at no cost."""
        if self._is_at_hand("company_quarter_facts"):
            return self.company_quarter_facts
        return facts.company_quarters(self.tax_quarters_latest, self.release_attributes)

    @model
    def company_quarter_facts(self) -> DataFrame:
        """Company x published quarter."""
        return facts.company_quarter_facts(
            self.tax_quarters_latest, self.release_attributes, self.company_history
        )

    @model
    def annual_fundamentals(self) -> DataFrame:
        """Business company x fiscal year."""
        return facts.annual_fundamentals(
            self.reports_latest, self.element_values, self.release_attributes
        )

    @model
    def company_dimension(self) -> DataFrame:
        """Legal entity."""
        return companies.company_dimension(
            self.company_history, self.release_attributes
        )

    @model
    def register_join_coverage(self) -> DataFrame:
        """Taxed company."""
        return companies.register_join_coverage(
            self.tax_quarters_latest, self.company_history, self.reports_latest
        )

    @model
    def sector_region_quarter(self) -> DataFrame:
        """Quarter x sector x region x county."""
        return marts.sector_region_quarter(self.company_quarters, self.sections)

    @model
    def sector_fundamentals_year(self) -> DataFrame:
        """Fiscal year x sector."""
        return marts.sector_fundamentals_year(self.annual_fundamentals, self.sections)

    @model
    def tax_vs_annual_report(self) -> DataFrame:
        """Company x calendar year that both sources cover."""
        return marts.tax_vs_annual_report(
            self.annual_fundamentals, self.tax_quarters_latest
        )

    @model
    def revisions_summary(self) -> DataFrame:
        """Pair of releases x quarter x metric x kind of revision."""
        return tax.revisions_summary(self.tax_revisions)

    @model
    def data_quality_ledger(self) -> DataFrame:
        """Data-quality rule."""
        return ledger.data_quality_ledger(
            {name: getattr(self, name) for name in ledger.COUNTS}
        )

    @model
    def snapshot_catalogue(self) -> DataFrame:
        """Stored snapshot."""
        return manifest.snapshot_catalogue(
            self.read("manifest"), self.read("conversion_log")
        )
