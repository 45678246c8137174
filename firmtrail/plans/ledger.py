"""Data-quality ledger: row counts for each rule that drops, nulls or flags data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from firmtrail.functions.measures import safe_divide
from firmtrail.functions.text import literal
from firmtrail.operators.frames import union_all
from firmtrail.operators.reshape import unpivot_groups
from firmtrail.plans.tax import IS_COMPANY
from firmtrail.sources.families import Family


@dataclass(frozen=True)
class LedgerRule:
    """A rule reported in the ledger. `affected` and `out_of` are count names from `COUNTS`."""

    area: str
    text: str
    affected: str
    out_of: str
    action: str


# Count expressions grouped by source table, so that each table is scanned once.
COUNTS = {
    "privacy_counts": {
        "records": "sum(rows_total)",
        "private_records": "sum(rows_dropped)",
    },
    "tax_quarters_all_releases": {
        "released_quarters": "count(*)",
        "unpublished_quarters": "count_if(NOT is_published)",
    },
    "tax_quarters_latest": {
        "quarters": f"count_if({IS_COMPANY})",
        "empty_quarters": f"count_if({IS_COMPANY} AND NOT has_any_value)",
        "unknown_head_counts": f"count_if({IS_COMPANY} AND employees IS NULL)",
        "turnovers": f"count_if({IS_COMPANY} AND turnover IS NOT NULL)",
        "negative_turnovers": f"count_if({IS_COMPANY} AND turnover < 0)",
        "dropped_quarters": f"count_if({IS_COMPANY} AND NOT is_in_latest_release)",
    },
    "tax_revisions": {"revisions": "count(*)"},
    "element_values": {
        "figures": "count(*)",
        "repeated_figures": "count_if(resolution = 'identical_copies')",
        "conflicts": "count_if(resolution = 'conflict')",
    },
    "report_link_coverage": {
        "element_rows": "sum(n_element_rows)",
        "unlabelled_rows": "sum(n_pdf_rows)",
        "links": "count(*)",
        "reports": "count(report_id)",
        "bare_reports": "count_if(link_status = 'report_without_elements')",
        "unlabelled_reports": "count_if(link_status = 'pdf_elements_only')",
        "unclaimed_ids": "count_if(link_status = 'elements_without_report')",
    },
    "register_join_coverage": {
        "taxed": "count(*)",
        "unmatched": "count_if(NOT is_matched)",
    },
}

RULES = (
    LedgerRule(
        "ingestion",
        "Record of a natural person or non-resident, counted in every snapshot",
        "private_records",
        "records",
        "never stored in the lake",
    ),
    LedgerRule(
        "tax",
        "Quarter had not ended on the day of the release",
        "unpublished_quarters",
        "released_quarters",
        "left out of latest values",
    ),
    LedgerRule(
        "tax",
        "Company quarter without any figure",
        "empty_quarters",
        "quarters",
        "stays, but does not count as reporting",
    ),
    LedgerRule(
        "tax", "Head count is unknown", "unknown_head_counts", "quarters", "stays null"
    ),
    LedgerRule(
        "tax",
        "Turnover is below zero",
        "negative_turnovers",
        "turnovers",
        "stays as published",
    ),
    LedgerRule(
        "tax",
        "Quarter is missing from its year's newest release",
        "dropped_quarters",
        "quarters",
        "last published value stays",
    ),
    LedgerRule(
        "tax",
        "Revised figures of any taxpayer type, per company quarter",
        "revisions",
        "quarters",
        "the later value counts",
    ),
    LedgerRule(
        "annual_reports",
        "Element row is an unlabelled pair",
        "unlabelled_rows",
        "element_rows",
        "left out of figures",
    ),
    LedgerRule(
        "annual_reports",
        "Copies of a figure agree",
        "repeated_figures",
        "figures",
        "counted once",
    ),
    LedgerRule(
        "annual_reports",
        "Copies of a figure disagree",
        "conflicts",
        "figures",
        "figure is null",
    ),
    LedgerRule(
        "annual_reports",
        "Report has no element rows",
        "bare_reports",
        "reports",
        "figures are null",
    ),
    LedgerRule(
        "annual_reports",
        "Report has only unlabelled pairs",
        "unlabelled_reports",
        "reports",
        "figures are null",
    ),
    LedgerRule(
        "annual_reports",
        "Element rows belong to no current report",
        "unclaimed_ids",
        "links",
        "listed in report_link_coverage",
    ),
    LedgerRule(
        "join",
        "Taxed company is not in the newest register snapshot",
        "unmatched",
        "taxed",
        "stays, with its reason in register_join_coverage",
    ),
)


def privacy_counts(dfs_by_family: Mapping[Family, DataFrame]) -> DataFrame:
    """Count total rows and rows dropped by the privacy filter. Inputs must be unfiltered."""
    return union_all(
        df.selectExpr(
            "count(*) AS rows_total", f"count_if(NOT ({family.keep})) AS rows_dropped"
        )
        for family, df in dfs_by_family.items()
    )


def data_quality_ledger(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per rule, computed from the tables listed in `COUNTS`."""
    counts_df = union_all(
        tables[table].selectExpr(
            *(f"{expr} AS {name}" for name, expr in count_exprs.items())
        )
        for table, count_exprs in COUNTS.items()
    )
    totals_df = counts_df.selectExpr(
        *(f"coalesce(max({name}), 0) AS {name}" for name in counts_df.columns)
    )
    rule_exprs = {
        rule_number: {
            "area": literal(rule.area),
            "rule_text": literal(rule.text),
            "affected": rule.affected,
            "out_of": rule.out_of,
            "share": safe_divide(rule.affected, rule.out_of),
            "action": literal(rule.action),
        }
        for rule_number, rule in enumerate(RULES, start=1)
    }
    return unpivot_groups(totals_df, [], "rule_number", rule_exprs)
