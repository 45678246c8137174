"""Change events and churn derived from the company history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firmtrail.operators.frames import aggregate, union_all
from firmtrail.operators.revisions import detect_value_changes
from firmtrail.plans.register import COMPANY_DIMENSION


def build_change_feed(history: DataFrame) -> DataFrame:
    """Return one row per tracked attribute changed since the company's last present version."""
    present_versions = history.filter("is_present").selectExpr(
        COMPANY_DIMENSION.key,
        "version_number",
        "valid_from",
        *COMPANY_DIMENSION.tracked,
    )
    return detect_value_changes(
        present_versions,
        [COMPANY_DIMENSION.key],
        "version_number",
        COMPANY_DIMENSION.tracked,
    ).selectExpr(
        COMPANY_DIMENSION.key,
        "valid_from AS changed_on",
        "attribute",
        "previous_value AS old_value",
        "value AS new_value",
        "version_number > previous_version_number + 1 AS after_absence",
    )


def compute_churn(history: DataFrame, register: DataFrame) -> DataFrame:
    """Count new, removed, returning and changed companies per date in the typed `register`.

    Many removals followed by as many returns indicate a bad snapshot rather than real closures.
    """
    was_present_expr = f"lag(is_present) OVER (PARTITION BY {COMPANY_DIMENSION.key} ORDER BY valid_from) AS was_present"
    events = history.selectExpr(
        "valid_from AS snapshot_date", "is_present", was_present_expr
    )
    daily_counts = aggregate(
        union_all([events, register.select("snapshot_date")]),
        ["snapshot_date"],
        "count_if(is_present AND was_present IS NULL) AS n_new",
        "count_if(NOT is_present) AS n_left",
        "count_if(is_present AND NOT was_present) AS n_returned",
        "count_if(is_present AND was_present) AS n_changed",
    )
    # The unpartitioned window is safe because there is only one row per day.
    running_total_expr = (
        "sum(n_new + n_returned - n_left) OVER (ORDER BY snapshot_date) AS n_present"
    )
    return daily_counts.selectExpr(
        "snapshot_date", running_total_expr, "* EXCEPT (snapshot_date)"
    )
