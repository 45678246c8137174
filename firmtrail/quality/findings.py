"""Non-blocking data quality checks on source files and ingestion metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firmtrail.functions.calendar import QUARTERS, quarter_end
from firmtrail.functions.text import (
    all_not_null,
    empty_to_null,
    full_match,
    is_non_empty,
    comma_separated,
)
from firmtrail.operators.expectations import (
    RowCheck,
    accepted_values,
    check_rows,
    get_failing_rows,
    find_duplicate_keys,
)
from firmtrail.operators.frames import aggregate, union_all
from firmtrail.operators.joins import lookup_join
from firmtrail.plans.models import Models
from firmtrail.plans.sections import with_section_code
from firmtrail.plans.staging import IS_LABELLED
from firmtrail.plans.tax import IS_COMPANY
from firmtrail.sources.families import (
    ELEMENTS,
    REGISTER,
    REPORTS,
    TAX,
    TAX_METRICS,
    Family,
)
from firmtrail.sources.manifest import find_malformed_values
from firmtrail.sources.tables import ROW_KEY, SNAPSHOT_KEY

# Taxpayer types and register statuses documented by the publishers.
TAXPAYER_TYPES = (
    "Company",
    "Non-profit association",
    "Foundation",
    "Government or state authority",
    "International organisation located in Estonia",
)
STATUS_CODES = ("R", "L", "N")


def _all_non_negative(*metrics: str) -> str:
    columns_sql = comma_separated(
        f"{metric}_q{quarter}" for metric in metrics for quarter in QUARTERS
    )
    return f"least(0, {columns_sql}) = 0"


def _published_or_empty(quarter: int) -> str:
    columns_sql = comma_separated(f"{metric}_q{quarter}" for metric in TAX_METRICS)
    return f"({quarter_end('tax_year', quarter)} < release_date OR coalesce({columns_sql}) IS NULL)"


# Applied to typed tax rows enriched with `section_code`.
TAX_CHECKS = (
    RowCheck(
        "company_code_format", full_match("registry_code", "[0-9]{8}"), scope=IS_COMPANY
    ),
    accepted_values("taxpayer_type", TAXPAYER_TYPES, "type_accepted"),
    RowCheck(
        "activity_known", "section_code IS NOT NULL", scope="activity_name IS NOT NULL"
    ),
    RowCheck(
        "county_parsed",
        f"county_text IS NULL OR {all_not_null(['county', 'municipality'])}",
    ),
    RowCheck("taxes_not_negative", _all_non_negative("state_taxes", "labour_taxes")),
    RowCheck("employees_not_negative", _all_non_negative("employees")),
    RowCheck(
        "unpublished_quarters_empty", " AND ".join(map(_published_or_empty, QUARTERS))
    ),
)

# Applied to raw text rows, before any are rejected during type casting.
TEXT_CHECKS = {
    REGISTER: (
        RowCheck("register_code_filled", is_non_empty("registry_code")),
        RowCheck("legal_form_filled", is_non_empty("legal_form")),
        accepted_values(empty_to_null("status_code"), STATUS_CODES, "status_accepted"),
    ),
    REPORTS: (
        RowCheck(
            "element_report_id_filled",
            f"{is_non_empty('report_id')} OR {is_non_empty('filled_report_id')}",
        ),
        RowCheck("fiscal_year_filled", is_non_empty("fiscal_year")),
    ),
    ELEMENTS: (
        RowCheck("report_id_filled", is_non_empty("report_id")),
        RowCheck("value_filled", is_non_empty("value_text")),
        RowCheck(
            "value_format", full_match("value_text", r"-?[0-9]+(?:\.[0-9]{1,2})?")
        ),
        RowCheck(
            "element_code_filled", is_non_empty("element_code"), scope=IS_LABELLED
        ),
    ),
}

# Maps each grain to its typed source model and key columns.
_COMPANY = "registry_code AS entity_id"
GRAINS = {
    "taxpayer_year": (
        "tax_years_typed",
        _COMPANY,
        "tax_year AS key_year",
        "release_date",
        "source_name",
    ),
    "register_entity": ("register_typed", _COMPANY, "snapshot_id"),
    "report": ("reports_typed", "report_id AS entity_id", "snapshot_id"),
    "company_year": (
        "reports_typed",
        _COMPANY,
        "fiscal_year AS key_year",
        "snapshot_id",
    ),
}

# Applied to catalogue rows enriched with duplicate counts by snapshot and content hash.
CATALOGUE_CHECKS = (
    RowCheck("repeated_snapshot", "n_of_snapshot IS NULL"),
    RowCheck("repeated_content", "n_of_content IS NULL"),
    RowCheck("not_converted", "is_converted"),
    RowCheck("counts_disagree", "rows_total = try_add(rows_kept, rows_dropped)"),
)


def tax_source_checks(models: Models) -> DataFrame:
    """Run `TAX_CHECKS` and return one result per check."""
    return check_rows(_read_rows_to_check(models, TAX), TAX_CHECKS)


def register_and_report_checks(models: Models) -> DataFrame:
    """Run `TEXT_CHECKS` and return one result per check."""
    return union_all(
        check_rows(_read_rows_to_check(models, family), checks).selectExpr(
            "check_name", f"'{family.table}' AS table_name", "* EXCEPT (check_name)"
        )
        for family, checks in TEXT_CHECKS.items()
    )


def failing_source_rows(models: Models) -> DataFrame:
    """Return the source file and row for each failure of `TAX_CHECKS` and `TEXT_CHECKS`."""
    return union_all(
        get_failing_rows(_read_rows_to_check(models, family), checks).selectExpr(
            "check_name", f"'{family.table}' AS table_name", *ROW_KEY
        )
        for family, checks in {TAX: TAX_CHECKS, **TEXT_CHECKS}.items()
    )


def grain_violations(models: Models) -> DataFrame:
    """Find duplicate keys in the typed sources, whether or not their other values match."""
    duplicates = union_all(
        find_duplicate_keys(getattr(models, model_name), key).selectExpr(
            f"'{grain}' AS grain", "*"
        )
        for grain, (model_name, *key) in GRAINS.items()
    )
    return duplicates.selectExpr("* EXCEPT (n_rows)", "n_rows")


def unknown_activities(models: Models) -> DataFrame:
    """Find activity names missing from the sector lookup, e.g. after a classification change."""
    return aggregate(
        _read_rows_to_check(models, TAX).filter(
            "activity_name IS NOT NULL AND section_code IS NULL"
        ),
        ["activity_name"],
        "count(*) AS n_rows",
        "count(DISTINCT registry_code) AS n_taxpayers",
        "min(release_date) AS first_release_date",
        "max(release_date) AS last_release_date",
    )


def catalogue_checks(models: Models) -> DataFrame:
    """Run `CATALOGUE_CHECKS` and return one row per catalogue entry and failed check."""
    entries = models.snapshot_catalogue.selectExpr(
        "*", "coalesce(snapshot_id, '') AS snapshot"
    )
    with_counts = entries
    for count_column, key_column in (
        ("n_of_snapshot", "snapshot"),
        ("n_of_content", "sha256"),
    ):
        key = ["source_name", key_column]
        with_counts = lookup_join(
            with_counts, find_duplicate_keys(entries, key).toDF(*key, count_column), key
        )
    failures = get_failing_rows(with_counts, CATALOGUE_CHECKS)
    return failures.selectExpr("local_path", "check_name", *SNAPSHOT_KEY)


def malformed_bookkeeping(models: Models) -> DataFrame:
    """Find values in the manifest and conversion log that cannot be parsed."""
    return find_malformed_values(models.read("manifest"), models.read("conversion_log"))


def _read_rows_to_check(models: Models, family: Family) -> DataFrame:
    if family is TAX:
        return with_section_code(models.tax_years_typed, models.sections)
    return models.read(family.table).filter(family.keep)


# Every build stores these findings alongside its models.
FINDINGS = {
    finding.__name__: finding
    for finding in (
        tax_source_checks,
        register_and_report_checks,
        grain_violations,
        unknown_activities,
        catalogue_checks,
        malformed_bookkeeping,
    )
}
