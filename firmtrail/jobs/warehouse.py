"""Build the warehouse and publish its marts to the serving layer."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from operator import attrgetter

from pyspark.sql import DataFrame

from firmtrail import __version__
from firmtrail.functions.text import is_in
from firmtrail.jobs.reuse import MODEL_INPUTS, ReusePlan
from firmtrail.operators.frames import union_all
from firmtrail.plans.models import Models
from firmtrail.plans.staging import STAGING_SPECS
from firmtrail.quality.findings import FINDINGS
from firmtrail.quality.gate import model_checks
from firmtrail.quality.table_checks import TABLE_CONTRACTS, check_tables
from firmtrail.reporting import count_failures
from firmtrail.session import run_concurrently
from firmtrail.storage.tables import Transaction, TableGroup, Version

LAYERS = {
    # The other typed sources remain views: few models read them, and the casts are cheap.
    "staging": ("tax_years_typed", "element_reports"),
    "intermediate": (
        "tax_quarters_all_releases",
        "tax_quarters_latest",
        "tax_revisions",
        "release_attributes",
        "company_history",
        "reports_latest",
        "element_values",
        "report_link_coverage",
    ),
    "marts": (
        "company_quarter_facts",
        "annual_fundamentals",
        "company_dimension",
        "company_history",
        "sector_region_quarter",
        "sector_fundamentals_year",
        "tax_vs_annual_report",
        "register_join_coverage",
        "revisions_summary",
        "data_quality_ledger",
        "snapshot_catalogue",
    ),
    "reference": ("sections",),
}
SERVED_LAYERS = ("marts", "reference")

# A model listed in two layers is built in the first and copied to the second.
MODEL_TABLE_PATHS = {
    name: f"{layer}/{name}" for layer in reversed(LAYERS) for name in LAYERS[layer]
}
MODEL_CHECKS = "checks/model_checks"
TABLE_CHECKS = "checks/table_checks"
TABLE_CHANGES = "checks/table_changes"

# Input dependencies per table. A build reuses a table if all of its inputs are unchanged.
TABLE_INPUTS = {
    **{
        MODEL_TABLE_PATHS.get(name, f"checks/{name}"): inputs
        for name, inputs in MODEL_INPUTS.items()
    },
    **{
        f"quarantine/{source.family.table}": {source.family.table}
        for source in STAGING_SPECS
    },
}


class BuildValidationError(RuntimeError):
    """Raised on an attempt to publish a build that failed its checks."""


@dataclass(frozen=True)
class Build:
    """One committed version of the warehouse."""

    version: Version

    @property
    def is_sound(self) -> bool:
        """Whether the build passed every model check."""
        return self.version.notes.get("n_failed_checks") == 0

    def model(self, name: str) -> DataFrame:
        """Read a materialized model from this build."""
        return self.version.read(MODEL_TABLE_PATHS[name])

    def checks(self) -> DataFrame:
        """Read the model check results."""
        return self.version.read(MODEL_CHECKS)

    def table_checks(self) -> DataFrame:
        """Read the table check results, which do not block publishing."""
        return self.version.read(TABLE_CHECKS)


def build(
    models: Models,
    warehouse: TableGroup,
    strict: bool = False,
    input_state: Mapping[str, str] | None = None,
    reuse: ReusePlan = ReusePlan(),
    before_commit: Callable[[Transaction, Models], None] | None = None,
) -> Build:
    """Write all models, quarantined rows and check results as one new version.

    Tables are built concurrently. Each waits for its dependencies and reads their materialized
    output. Readers see the previous build until the final commit. With `strict`, a rejected source
    row raises an error and nothing is built.

    `input_state` is saved for the next build's `reuse` plan, which reuses tables with unchanged
    inputs and extends the company history, so a daily register file costs one pass over its rows.
    The `before_commit` hook receives the materialized models and writes in the same transaction.
    """
    for source in STAGING_SPECS if strict else ():
        source.require_none_rejected(models.read(source.family.table))
    previous = warehouse.current()
    txn = warehouse.change(start_over=True)
    if TABLE_CHANGES in previous.tables:
        txn.keep(TABLE_CHANGES, previous)
    reused_tables = {
        table: txn.keep(table, reuse.previous)
        for table, inputs in TABLE_INPUTS.items()
        if inputs <= reuse.unchanged
    }
    precomputed = {
        name: reused_tables[table]
        for name, table in MODEL_TABLE_PATHS.items()
        if table in reused_tables
    }
    table_checks = partial(
        _run_table_checks, reuse.previous, sorted(precomputed.keys() - {"sections"})
    )
    if (
        history_df := reuse.extended_history(MODEL_TABLE_PATHS["company_history"])
    ) is not None:
        precomputed["company_history"] = txn.replace(
            MODEL_TABLE_PATHS["company_history"], history_df
        )
    if (added_tax_df := reuse.added_tax_years()) is not None:
        tax_table = MODEL_TABLE_PATHS["tax_years_typed"]
        precomputed["tax_years_typed"] = txn.extend(
            tax_table, reuse.previous, added_tax_df
        )
    materialized_models = models.knowing(precomputed).storing(
        MODEL_TABLE_PATHS, lambda name, df: txn.replace(MODEL_TABLE_PATHS[name], df)
    )
    plans: dict[str, Callable[[Models], DataFrame]] = {
        MODEL_CHECKS: model_checks,
        TABLE_CHECKS: table_checks,
        **{
            f"{layer}/{name}": attrgetter(name)
            for layer, name in _list_layer_tables(LAYERS)
        },
        **{
            f"quarantine/{spec.family.table}": partial(reuse.rejected, spec)
            for spec in STAGING_SPECS
        },
        **{f"checks/{name}": finding for name, finding in FINDINGS.items()},
        "checks/grain_violations": reuse.grain_violations,
        "checks/register_and_report_checks": reuse.register_and_report_checks,
    }

    def write_table(table: str) -> DataFrame:
        df = plans[table](materialized_models)
        return df if table in MODEL_TABLE_PATHS.values() else txn.replace(table, df)

    model_checks_df, table_checks_df, *_ = run_concurrently(
        warehouse.spark,
        write_table,
        (table for table in plans if table not in reused_tables),
    )
    n_failed = count_failures(model_checks_df, "Model checks that failed", "NOT passed")
    count_failures(table_checks_df, "Table checks that failed", "NOT passed")
    if before_commit:
        before_commit(txn, materialized_models)
    return Build(
        txn.commit(n_failed_checks=n_failed, input_state=input_state, code=__version__)
    )


def publish(
    build_result: Build, serving: TableGroup, despite_checks: bool = False
) -> Version:
    """Copy the served layers from the warehouse to `serving` and commit them atomically.

    Each file is sorted by company, so point lookups can skip most row groups. A table that was
    already published from the same source files is not copied again.
    """
    if not (build_result.is_sound or despite_checks):
        raise BuildValidationError(
            f"Build {build_result.version.number} did not pass its checks."
        )
    published_version = serving.current()
    txn = serving.change(start_over=True)
    source_folders = {
        f"{layer}/{name}": build_result.version.folders(MODEL_TABLE_PATHS[name])
        for layer, name in _list_layer_tables(SERVED_LAYERS)
    }

    def copy_table(table: str) -> None:
        if (
            published_version.notes.get("origins", {}).get(table)
            == source_folders[table]
        ):
            txn.keep(table, published_version)
            return
        df = build_result.version.read(table)
        has_registry_code = "registry_code" in df.columns
        txn.replace(
            table, df.sortWithinPartitions("registry_code") if has_registry_code else df
        )

    run_concurrently(serving.spark, copy_table, source_folders)
    return txn.commit(build=build_result.version.number, origins=source_folders)


def table_sizes(version: Version, layers: Iterable[str]) -> DataFrame:
    """Return `n_rows` and `n_columns` for each table in the given layers of `version`."""

    def get_table_size(layer: str, name: str) -> DataFrame:
        df = version.read(f"{layer}/{name}")
        return df.selectExpr(
            f"'{layer}' AS layer",
            f"'{name}' AS table_name",
            "count(*) AS n_rows",
            f"{len(df.columns)} AS n_columns",
        )

    return union_all(
        get_table_size(layer, name) for layer, name in _list_layer_tables(layers)
    )


def _run_table_checks(
    previous: Version | None, kept: list[str], models: Models
) -> DataFrame:
    """Check the rebuilt tables and reuse the previous results for the tables in `kept`."""
    results_df = check_tables(
        {name: getattr(models, name) for name in TABLE_CONTRACTS if name not in kept}
    )
    if not kept:
        return results_df
    return union_all(
        [results_df, previous.read(TABLE_CHECKS).filter(is_in("table_name", kept))]
    )


def _list_layer_tables(layers: Iterable[str]) -> list[tuple[str, str]]:
    return [(layer, name) for layer in layers for name in LAYERS[layer]]
