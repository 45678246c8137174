"""Validate and cast the four sources. Only this module parses strings into numbers and dates.

Each input row is exactly one of: dropped by the privacy filter, rejected with its reasons, or
typed. Empty strings are treated as null, and nulls are never filled with zero. No step shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from firmtrail.functions.measures import value_if
from firmtrail.functions.parsing import AMOUNT, DOTTED_DATE, ISO_DATE, YEAR, Format
from firmtrail.functions.places import register_county, tax_county, tax_municipality
from firmtrail.functions.text import (
    empty_to_null,
    full_match,
    is_non_empty,
    literal,
    trimmed,
)
from firmtrail.operators import quarantine
from firmtrail.operators.quarantine import FieldRule, optional_field
from firmtrail.sources.families import (
    ELEMENTS,
    REGISTER,
    REPORTS,
    TAX,
    TAX_FIGURES,
    Family,
)
from firmtrail.sources.tables import ROW_KEY

TYPED_LINEAGE = (*ROW_KEY, "retrieved_at")

# Deduplication order: the row that sorts highest on these columns is kept.
RECENCY_ORDER = ("retrieved_at", *ROW_KEY)

# Source literals: the value for "yes", and the statement name used for unlabelled value pairs.
YES = "Jah"
UNLABELLED_STATEMENT = "PDF"

IS_LABELLED = (
    f"({is_non_empty('statement_name')} AND statement_name <> '{UNLABELLED_STATEMENT}')"
)
SNAPSHOT_DAY = "left(snapshot_id, 10)"


class RejectedRowError(ValueError):
    """Raised in strict mode when a row fails validation."""


@dataclass(frozen=True)
class StagingSpec:
    """Validation rules and typed output column expressions for a source family."""

    family: Family
    rules: tuple[FieldRule, ...]
    columns: tuple[str, ...]

    def typed(self, df: DataFrame) -> DataFrame:
        """Return rows that pass the privacy filter and validation, cast to the target schema."""
        valid_df = quarantine.get_valid_rows(df.filter(self.family.keep), self.rules)
        return valid_df.selectExpr(*self.columns, *TYPED_LINEAGE)

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows to quarantine, with all source columns, lineage and `faults`."""
        return quarantine.get_rejected_rows(df.filter(self.family.keep), self.rules)

    def rejected_values(self, rejected_df: DataFrame) -> DataFrame:
        """Explode `rejected_df` into one row per validation error."""
        table_name_expr = f"{literal(self.family.table)} AS table_name"
        return rejected_df.selectExpr(table_name_expr, *ROW_KEY, "inline(faults)")

    def require_none_rejected(self, df: DataFrame) -> None:
        """Enforce strict mode: raise `RejectedRowError` with one invalid value, if any exist."""
        if violation := self.rejected_values(self.rejected(df)).first():
            raise RejectedRowError(violation.asDict())


def _text_exprs(*columns: str) -> list[str]:
    return [f"{empty_to_null(column)} AS {column}" for column in columns]


def _trimmed_text_exprs(*columns: str) -> list[str]:
    return [f"{trimmed(column)} AS {column}" for column in columns]


def _extract_year_suffix(column: str) -> str:
    suffix = f"right({column}, 4)"
    return value_if(f"try_cast({suffix} AS int)", full_match(suffix, "[0-9]{4}"))


def _value(column: str, source_format: Format, alias: str | None = None) -> str:
    return (
        f"if({column} = '', NULL, {source_format.convert(column)}) AS {alias or column}"
    )


TAX_YEARS = StagingSpec(
    TAX,
    rules=(
        FieldRule("registry_code"),
        FieldRule("tax_year", YEAR),
        FieldRule("data_date", DOTTED_DATE),
        *(optional_field(*field_spec) for field_spec in TAX_FIGURES.items()),
    ),
    columns=(
        "registry_code",
        "taxpayer_type",
        *_trimmed_text_exprs("taxpayer_name", "activity_name", "county_text"),
        f"{tax_county('county_text')} AS county",
        f"{tax_municipality('county_text')} AS municipality",
        _value("tax_year", YEAR),
        _value("data_date", DOTTED_DATE, "release_date"),
        *(_value(*field_spec) for field_spec in TAX_FIGURES.items()),
    ),
)

REGISTER_ENTRIES = StagingSpec(
    REGISTER,
    rules=(
        FieldRule("registry_code"),
        optional_field("first_entry_date", DOTTED_DATE),
        FieldRule("snapshot_id", ISO_DATE, part=SNAPSHOT_DAY),
    ),
    columns=(
        "registry_code",
        *_trimmed_text_exprs("company_name"),
        *_text_exprs(
            "legal_form",
            "legal_form_subtype",
            "vat_number",
            "status_code",
            "status_name",
        ),
        _value("first_entry_date", DOTTED_DATE),
        *_text_exprs("area_code", "area_name"),
        f"{register_county('area_name')} AS county",
        *_text_exprs("postal_code", "address"),
        _value(SNAPSHOT_DAY, ISO_DATE, "snapshot_date"),
    ),
)

_REPORT_DATES = ("period_start", "period_end", "submitted_date")

ANNUAL_REPORTS = StagingSpec(
    REPORTS,
    rules=(
        FieldRule("report_id"),
        FieldRule("registry_code"),
        FieldRule("fiscal_year", YEAR),
        *(optional_field(name, DOTTED_DATE) for name in _REPORT_DATES),
    ),
    columns=(
        "report_id",
        *_text_exprs("filled_report_id"),
        # When `filled_report_id` is set, the report's elements are keyed by that id instead.
        f"coalesce({empty_to_null('filled_report_id')}, report_id) AS element_report_id",
        "registry_code",
        *_text_exprs("legal_form_short", "company_status_name"),
        _value("fiscal_year", YEAR),
        f"{empty_to_null('consolidated')} = '{YES}' AS is_consolidated",
        *(_value(name, DOTTED_DATE) for name in _REPORT_DATES),
        f"{empty_to_null('audited')} = '{YES}' AS is_audited",
        *_text_exprs("size_category_selected", "size_category_minimum"),
        *_text_exprs("audit_engagement_type", "auditor_opinion_type"),
        "cutoff_date AS release_cutoff_date",
    ),
)

REPORT_ELEMENTS = StagingSpec(
    ELEMENTS,
    rules=(
        FieldRule("report_id"),
        FieldRule("value_text", AMOUNT),
        FieldRule("element_code", required_if=IS_LABELLED),
    ),
    columns=(
        "report_id",
        *_text_exprs("statement_name", "element_label", "element_code"),
        "value_text",
        _value("value_text", AMOUNT, "value"),
        f"{_extract_year_suffix('source_name')} AS file_fiscal_year",
        "cutoff_date AS release_cutoff_date",
    ),
)

STAGING_SPECS = (REGISTER_ENTRIES, TAX_YEARS, ANNUAL_REPORTS, REPORT_ELEMENTS)
