"""The company dimension and the reconciliation of tax files to the register, per company."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firmtrail.functions.measures import last_non_null, value_if
from firmtrail.functions.text import case_when, is_in
from firmtrail.operators.frames import aggregate
from firmtrail.operators.latest import latest_per_key
from firmtrail.plans.sections import REGION_OR_UNKNOWN
from firmtrail.plans.tax import IS_COMPANY

# Company status values as they appear in the annual-report file.
DELETED_STATUSES = ("Kustutatud",)
WINDING_UP_STATUSES = ("Likvideerimisel", "Pankrotis")

# Reasons a company in the tax files is or is not in the register; the first match takes precedence.
MATCH_REASONS = {
    "matched": "is_present",
    "left register after first snapshot": "NOT is_present",
    "deleted (per annual-report file)": is_in(
        "status_in_report_file", DELETED_STATUSES
    ),
    "liquidation/bankruptcy (per annual-report file)": is_in(
        "status_in_report_file", WINDING_UP_STATUSES
    ),
    "registered per report file, missing from basic data": "status_in_report_file IS NOT NULL",
    "no register or report record": "true",
}


def company_dimension(history: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return the current record of every entity ever in the register or taxed as a company."""
    first_seen = "min(valid_from) OVER (PARTITION BY registry_code) AS first_seen"
    register_records = history.selectExpr("*", first_seen).filter("is_current")
    latest = latest_per_key(
        attributes.filter(IS_COMPANY), ["registry_code"], ["release_date"]
    )
    tax_records = latest.withColumnRenamed("county", "tax_county")
    return register_records.join(tax_records, "registry_code", "full").selectExpr(
        "registry_code",
        "coalesce(company_name, taxpayer_name) AS company_name",
        "legal_form",
        "status_code",
        "status_name",
        "is_present IS TRUE AS is_in_register_now",
        "area_code",
        "area_name",
        "county AS register_county",
        "section_code",
        "activity_name",
        "tax_county",
        "municipality AS tax_municipality",
        REGION_OR_UNKNOWN,
        "release_date AS tax_last_release_date",
        "release_date IS NOT NULL AS is_tax_company",
        "first_seen AS first_seen_in_register_snapshot",
        "bigint(coalesce(version_number, 0)) AS n_register_versions",
    )


def register_join_coverage(
    latest_quarters: DataFrame, history: DataFrame, latest_reports: DataFrame
) -> DataFrame:
    """Match companies in the tax files to the latest register snapshot, with a match reason."""
    tax_companies = aggregate(
        latest_quarters.filter(IS_COMPANY),
        ["registry_code"],
        "max(value_release_date) AS last_release_date",
        f"max({value_if('year_quarter', 'has_any_value')}) AS last_reporting_year_quarter",
    )
    presence = history.filter("is_current").selectExpr("registry_code", "is_present")
    statuses = aggregate(
        latest_reports,
        ["registry_code"],
        f"{last_non_null('company_status_name', 'fiscal_year')} AS status_in_report_file",
    )
    return (
        tax_companies.join(presence, "registry_code", "left")
        .join(statuses, "registry_code", "left")
        .selectExpr(
            *tax_companies.columns,
            "is_present IS TRUE AS is_matched",
            "status_in_report_file",
            f"{case_when(MATCH_REASONS)} AS match_reason",
        )
    )
