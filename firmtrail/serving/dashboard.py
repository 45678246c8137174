"""Build all dashboard panels for a user's filters from a single published version."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructField, TimestampNTZType

from firmtrail.functions.parsing import format_utc_timestamp
from firmtrail.functions.places import KNOWN_REGIONS
from firmtrail.functions.text import comma_separated
from firmtrail.operators.frames import union_all
from firmtrail.operators.reshape import unpivot_groups
from firmtrail.plans.tax import REVISIONS_SUMMARY_KEY
from firmtrail.serving import companies, fundamentals, growth, status
from firmtrail.session import run_concurrently
from firmtrail.storage.tables import TableGroup, Version

# The columns that identify a row in each panel.
PANEL_KEY_COLUMNS = {
    "quarter_kpis": ("metric", "year_quarter"),
    "growth_by_region": ("metric", "year_quarter", "region_group"),
    "growth_by_sector": ("metric", "section_code"),
    "turnover_per_employee_by_region": ("year_quarter", "region_group"),
    "sector_ranking": ("section_code",),
    "source_consistency_by_year": ("fiscal_year",),
    "turnover_ratio_histogram": ("bin_number",),
    "company_search": ("term", "sort_position"),
    "data_quality_ledger": ("rule_number",),
    "match_reason_summary": ("match_reason",),
    "revisions_summary": REVISIONS_SUMMARY_KEY,
    "snapshot_catalogue": ("local_path",),
}
# Static descriptions in the data quality ledger, excluded when unpivoting.
DESCRIPTION_COLUMNS = ("rule_text", "action")


@dataclass(frozen=True)
class Choices:
    """User-selected filters. A filter that matches no data leaves the affected panels empty.

    Defaults to all known regions, the latest quarter, the last complete fiscal year and
    no search terms.
    """

    regions: Collection[str] = ()
    year_quarter: int | None = None
    fiscal_year: int | None = None
    terms: Sequence[str] = ()


def build_panels(
    version: Version, filters: Choices = Choices()
) -> dict[str, DataFrame]:
    """Return the panels by name, pinned to `version` even if a newer one is published later."""

    def read_mart(name: str) -> DataFrame:
        return version.read(f"marts/{name}")

    base_df = growth.base_cut(
        read_mart("sector_region_quarter"), filters.regions or KNOWN_REGIONS
    )
    sector_years = read_mart("sector_fundamentals_year")
    reconciled = read_mart("tax_vs_annual_report")
    return {
        "quarter_kpis": growth.quarter_kpis(base_df),
        "growth_by_region": growth.growth_by_region(base_df),
        "growth_by_sector": growth.growth_by_sector(base_df, filters.year_quarter),
        "turnover_per_employee_by_region": growth.turnover_per_employee_by_region(
            base_df
        ),
        "sector_ranking": fundamentals.sector_ranking(
            sector_years, filters.fiscal_year
        ),
        "source_consistency_by_year": fundamentals.consistency_by_year(reconciled),
        "turnover_ratio_histogram": fundamentals.turnover_ratio_histogram(reconciled),
        "company_search": companies.search(
            read_mart("company_dimension"), filters.terms
        ),
        "data_quality_ledger": read_mart("data_quality_ledger"),
        "match_reason_summary": status.match_reason_summary(
            read_mart("register_join_coverage")
        ),
        "revisions_summary": read_mart("revisions_summary"),
        "snapshot_catalogue": read_mart("snapshot_catalogue"),
    }


def export_panels(
    version: Version, filters: Choices, exports: TableGroup
) -> dict[str, DataFrame]:
    """Write every panel in full as one version of `exports`, and return the written panels."""
    transaction = exports.change(start_over=True)
    panels = build_panels(version, filters)
    written_dfs = run_concurrently(
        version.spark, lambda panel: transaction.replace(*panel), panels.items()
    )
    filter_values = vars(filters) | {"regions": sorted(filters.regions)}
    transaction.commit(served_version=version.number, choices=filter_values)
    return dict(zip(panels, written_dfs, strict=True))


def unpivot_panels(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all panels into one table, with a row per `panel`, `row_key` and `column_name`.

    Numeric values go in `number_value` and all others in `text_value`; a null leaves both null.
    """
    return union_all(_unpivot_panel(name, df) for name, df in panels.items())


def _unpivot_panel(panel_name: str, df: DataFrame) -> DataFrame:
    key = PANEL_KEY_COLUMNS[panel_name]
    schema = df.schema
    row_key = f"concat_ws('|', {comma_separated(_as_text(schema[column]) for column in key)}) AS row_key"
    value_exprs = {
        field.name: _cell_exprs(field)
        for field in schema
        if field.name not in (*key, *DESCRIPTION_COLUMNS)
    }
    keyed_df = df.selectExpr(f"'{panel_name}' AS panel", row_key, *value_exprs)
    return unpivot_groups(keyed_df, ["panel", "row_key"], "column_name", value_exprs)


def _cell_exprs(field: StructField) -> dict[str, str]:
    if isinstance(field.dataType, NumericType):
        return {"number_value": f"double({field.name})", "text_value": "string(NULL)"}
    return {"number_value": "double(NULL)", "text_value": _as_text(field)}


def _as_text(field: StructField) -> str:
    is_timestamp = isinstance(field.dataType, TimestampNTZType)
    return format_utc_timestamp(field.name) if is_timestamp else f"string({field.name})"
