"""The four source families: their fields, file format, privacy filter and freshness thresholds."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from firmtrail.functions.calendar import QUARTERS
from firmtrail.functions.parsing import BIGINT, INT
from firmtrail.functions.text import case_when, is_non_empty, literal, is_in

# Values that publishers use to mark natural persons and non-residents.
NATURAL_PERSON_FORM = "Füüsilisest isikust ettevõtja"
EXCLUDED_TAXPAYER_TYPES = ("Self-employed person", "Non-resident")

TAX_METRIC_FORMATS = {
    "state_taxes": BIGINT,
    "labour_taxes": BIGINT,
    "turnover": BIGINT,
    "employees": INT,
}
TAX_METRICS = tuple(TAX_METRIC_FORMATS)
TAX_FIGURES = {
    f"{metric}_q{quarter}": value_format
    for metric, value_format in TAX_METRIC_FORMATS.items()
    for quarter in QUARTERS
}


@dataclass(frozen=True)
class Family:
    """A group of sources that share a schema. A source's name prefix identifies its family.

    `keep` is the privacy filter, a SQL predicate that never evaluates to null. Freshness checks
    warn after `warn_days` without an update and fail after `error_days`.
    """

    name: str
    table: str
    fields: tuple[str, ...]
    warn_days: int
    error_days: int
    delimiter: str = ";"
    keep: str = "true"


REGISTER = Family(
    name="register",
    table="register_rows",
    fields=(
        "company_name",
        "registry_code",
        "legal_form",
        "legal_form_subtype",
        "vat_number",
        "status_code",
        "status_name",
        "first_entry_date",
        "legacy_address",
        "street",
        "area_code",
        "area_name",
        "postal_code",
        "address_id",
        "address_object_id",
        "address",
        "info_link",
    ),
    warn_days=2,
    error_days=4,
    keep=f"legal_form IS DISTINCT FROM {literal(NATURAL_PERSON_FORM)}",
)
TAX = Family(
    name="tax",
    table="tax_rows",
    fields=(
        "data_date",
        "registry_code",
        "taxpayer_name",
        "taxpayer_type",
        "county_text",
        "activity_name",
        "tax_year",
        *TAX_FIGURES,
    ),
    warn_days=100,
    error_days=120,
    delimiter=",",
    keep=f"{is_non_empty('taxpayer_type')} AND NOT {is_in('taxpayer_type', EXCLUDED_TAXPAYER_TYPES)}",
)
REPORTS = Family(
    name="reports",
    table="report_rows",
    fields=(
        "report_id",
        "filled_report_id",
        "registry_code",
        "legal_form_short",
        "company_status_name",
        "fiscal_year",
        "consolidated",
        "period_start",
        "period_end",
        "submitted_date",
        "audited",
        "size_category_selected",
        "size_category_minimum",
        "audit_engagement_type",
        "auditor_opinion_type",
        "remark_emphasis",
        "remark_other",
        "remark_going_concern",
        "audit_firm",
    ),
    warn_days=40,
    error_days=70,
)
ELEMENTS = Family(
    name="elements",
    table="element_rows",
    fields=(
        "report_id",
        "statement_name",
        "element_label",
        "element_code",
        "value_text",
    ),
    warn_days=40,
    error_days=70,
)
FAMILIES = (REGISTER, TAX, REPORTS, ELEMENTS)
FAMILY_BY_NAME = {family.name: family for family in FAMILIES}


def in_families(families: Iterable[Family]) -> str:
    """Build a SQL predicate that checks whether `source_name` belongs to any of the families."""
    conditions = [f"startswith(source_name, '{family.name}_')" for family in families]
    return f"({' OR '.join(conditions) or 'false'})"


def family_name_expr() -> str:
    """Build a SQL expression for the family of `source_name`; null for unknown sources."""
    return case_when({family.name: in_families([family]) for family in FAMILIES})


def family_case_expr(expr_for_family: Callable[[Family], str | int]) -> str:
    """Build a CASE expression over the family of `source_name`; null for unknown sources."""
    branches = (
        f"WHEN {in_families([family])} THEN {expr_for_family(family)}"
        for family in FAMILIES
    )
    return f"CASE {' '.join(branches)} END"
