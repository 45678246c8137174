"""SCD Type 2 company history built from daily full snapshots of the register."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from firmtrail.operators import scd2
from firmtrail.operators.frames import aggregate
from firmtrail.operators.joins import broadcast_if_small
from firmtrail.operators.latest import latest_per_key
from firmtrail.plans.staging import RECENCY_ORDER
from firmtrail.sources.tables import SNAPSHOT_KEY

COMPANY_DIMENSION = scd2.Dimension(
    key="registry_code",
    attributes=(
        "company_name",
        "legal_form",
        "legal_form_subtype",
        "status_code",
        "status_name",
        "vat_number",
        "area_code",
        "area_name",
        "county",
        "address",
    ),
    # Status and area names are not tracked: they can be reworded without the company changing.
    tracked=(
        "company_name",
        "legal_form",
        "legal_form_subtype",
        "status_code",
        "vat_number",
        "area_code",
        "address",
    ),
    kept_when_absent=("company_name", "legal_form", "legal_form_subtype"),
    absent_labels={"status_name": "Absent from register snapshot"},
)


def build_observations(register_df: DataFrame) -> DataFrame:
    """Deduplicate to one row per company and date, adding the next snapshot date as `next_date`.

    A source's last snapshot of a day fully replaces its earlier ones. All sources share a calendar.
    """
    snapshots_df = broadcast_if_small(
        aggregate(
            register_df,
            ["source_name", "snapshot_date"],
            "max(snapshot_id) AS snapshot_id",
        )
    )
    filtered_df = register_df.join(snapshots_df, list(SNAPSHOT_KEY), "left_semi")
    daily_df = latest_per_key(
        filtered_df, [COMPANY_DIMENSION.key, "snapshot_date"], RECENCY_ORDER
    )
    return scd2.with_next_date(daily_df, snapshots_df)


def company_history(register_df: DataFrame) -> DataFrame:
    """Return one row per company version, dated by when each change was first observed."""
    return scd2.build_history(build_observations(register_df), COMPANY_DIMENSION)


def extend_company_history(
    history_df: DataFrame | None, new_df: DataFrame, first_date: date | None
) -> DataFrame:
    """Extend the history with new typed rows starting on `first_date`, or build it if missing."""
    if history_df is None:
        return company_history(new_df)
    return scd2.extend_history(
        history_df, build_observations(new_df), first_date, COMPANY_DIMENSION
    )
