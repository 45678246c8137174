"""Data contracts for each model: grain, required columns and accepted values.

Every build stores the results. The contracts hold by construction, so they do not gate publishing.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from firmtrail.functions.places import KNOWN_REGIONS, UNKNOWN_PLACE
from firmtrail.functions.text import all_not_null
from firmtrail.operators.eav import RESOLUTIONS
from firmtrail.operators.expectations import (
    RowCheck,
    accepted_values,
    check_references,
    check_table,
    check_unique,
    not_null,
)
from firmtrail.operators.frames import union_all
from firmtrail.plans.companies import MATCH_REASONS
from firmtrail.plans.facts import REGISTER_BASES
from firmtrail.plans.marts import SECTOR_YEAR
from firmtrail.plans.reports import LINK_STATUSES, REPORT_KEY
from firmtrail.plans.sections import UNKNOWN_SECTION
from firmtrail.plans.tax import QUARTER_KEY
from firmtrail.sources.families import TAX_METRICS


@dataclass(frozen=True)
class TableContract:
    """A table's unique `key` and the row-level `checks` it must pass."""

    key: tuple[str, ...]
    checks: tuple[RowCheck, ...] = ()
    is_key_required: bool = True

    def check(self, df: DataFrame) -> DataFrame:
        """Validate `df` against this contract and return the check results."""
        key_checks = (
            [RowCheck("key_not_null", all_not_null(self.key))]
            if self.is_key_required
            else []
        )
        return check_table(df, self.key, [*key_checks, *self.checks])


TABLE_CONTRACTS = {
    "sections": TableContract(("section_code",), (not_null("activity_name"),)),
    "tax_quarters_all_releases": TableContract(
        (*QUARTER_KEY, "release_date"),
        (RowCheck("quarter_accepted", "quarter BETWEEN 1 AND 4"),),
    ),
    "tax_quarters_latest": TableContract(
        QUARTER_KEY, (not_null("value_release_date"),)
    ),
    "tax_revisions": TableContract(
        (*QUARTER_KEY, "metric", "release_date"),
        (accepted_values("metric", TAX_METRICS),),
    ),
    "release_attributes": TableContract(
        ("registry_code", "release_date"),
        (accepted_values("region_group", (*KNOWN_REGIONS, UNKNOWN_PLACE)),),
    ),
    "company_history": TableContract(
        ("registry_code", "valid_from"),
        (
            RowCheck(
                "range_runs_forward",
                "valid_to > valid_from",
                scope="valid_to IS NOT NULL",
            ),
        ),
    ),
    "reports_latest": TableContract(REPORT_KEY, (not_null("report_id"),)),
    "element_values": TableContract(
        ("element_report_id", "element_code"),
        (
            accepted_values("resolution", RESOLUTIONS),
            RowCheck(
                "null_only_in_conflict", "isnull(value) = (resolution = 'conflict')"
            ),
        ),
    ),
    "report_link_coverage": TableContract(
        ("element_report_id", *REPORT_KEY),
        (not_null("element_report_id"), accepted_values("link_status", LINK_STATUSES)),
        is_key_required=False,
    ),
    "company_quarter_facts": TableContract(
        QUARTER_KEY,
        (
            not_null("section_code"),
            accepted_values("register_attributes_basis", REGISTER_BASES),
        ),
    ),
    "annual_fundamentals": TableContract(REPORT_KEY, (not_null("report_id"),)),
    "company_dimension": TableContract(("registry_code",)),
    "sector_region_quarter": TableContract(
        ("year_quarter", "section_code", "region_group", "county")
    ),
    "sector_fundamentals_year": TableContract(SECTOR_YEAR),
    "tax_vs_annual_report": TableContract(REPORT_KEY),
    "register_join_coverage": TableContract(
        ("registry_code",),
        (not_null("match_reason"), accepted_values("match_reason", MATCH_REASONS)),
    ),
    "data_quality_ledger": TableContract(("rule_number",)),
}


def check_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one result per table and check, skipping tables not in `TABLE_CONTRACTS`."""
    sections = tables["sections"]
    results = [
        (name, TABLE_CONTRACTS[name].check(tables[name]))
        for name in TABLE_CONTRACTS
        if name in tables
    ]
    results.append(
        ("sections", check_unique(sections, ["activity_name"], "activity_name_unique"))
    )
    if (facts := tables.get("company_quarter_facts")) is not None:
        facts_with_section = facts.filter(f"section_code <> '{UNKNOWN_SECTION}'")
        foreign_key_result = check_references(
            facts_with_section, sections, "section_code"
        )
        results.append(("company_quarter_facts", foreign_key_result))
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "*") for name, df in results
    )
