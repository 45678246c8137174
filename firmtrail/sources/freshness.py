"""Freshness checks: whether each source is polled and updated within its family's thresholds."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from firmtrail.functions.calendar import age_in_days
from firmtrail.functions.parsing import UTC_TIME
from firmtrail.functions.text import all_not_null, case_when, literal
from firmtrail.operators.frames import aggregate, union_all
from firmtrail.sources.families import TAX, Family, family_case_expr
from firmtrail.sources.tables import SNAPSHOT_KEY


def source_freshness(
    manifest: DataFrame, check_log: DataFrame, now: datetime
) -> DataFrame:
    """Return each source's check age and content age, to distinguish two causes of stale data.

    A high `check_age_days` means our polling has stalled; a high `content_age_days` means the
    publisher has. The larger age determines `freshness`; an unknown age or family gives 'error'.
    """
    retrieved_at = UTC_TIME.parse("retrieved_at_utc")
    check_events = union_all(
        [
            manifest.selectExpr(
                "source_name",
                f"{retrieved_at} AS checked",
                f"coalesce({UTC_TIME.parse('last_modified_utc')}, {retrieved_at}) AS content",
            ),
            check_log.selectExpr(
                "source_name", f"{UTC_TIME.parse('checked_at_utc')} AS checked"
            ),
        ]
    )
    latest_timestamps = aggregate(
        check_events,
        ["source_name"],
        "max(checked) AS last_checked",
        "max(content) AS last_content",
    )
    source_ages = latest_timestamps.selectExpr(
        "*",
        f"double(round({age_in_days('last_checked', now)}, 1)) AS check_age_days",
        f"double(round({age_in_days('last_content', now)}, 1)) AS content_age_days",
        f"{family_case_expr(lambda family: family.warn_days)} AS warn_days",
        f"{family_case_expr(lambda family: family.error_days)} AS error_days",
    )
    can_evaluate = all_not_null(["check_age_days", "content_age_days", "error_days"])
    status = _freshness_status("greatest(check_age_days, content_age_days)")
    return source_ages.selectExpr(
        "*", f"if({can_evaluate}, {status}, 'error') AS freshness"
    )


def lake_freshness(lake_rows: Mapping[Family, DataFrame], now: datetime) -> DataFrame:
    """Return the age of each feed's latest row. A feed is a tax source or a non-tax family."""

    def summarize_snapshots(family: Family) -> DataFrame:
        snapshots = aggregate(
            lake_rows[family], SNAPSHOT_KEY, "max(retrieved_at) AS retrieved_at"
        )
        return snapshots.selectExpr(
            f"{literal(family.table)} AS table_name",
            f"{'source_name' if family is TAX else literal(family.table)} AS feed",
            f"{family.warn_days} AS warn_days",
            f"{family.error_days} AS error_days",
            "retrieved_at",
        )

    feeds = aggregate(
        union_all(map(summarize_snapshots, lake_rows)),
        ["table_name", "feed", "warn_days", "error_days"],
        "max(retrieved_at) AS last_retrieved_at",
        "count(*) AS n_snapshots",
    )
    age = age_in_days("last_retrieved_at", now)
    return feeds.selectExpr(
        "table_name",
        "feed",
        "last_retrieved_at",
        f"double({age}) AS age_days",
        "n_snapshots",
        "warn_days",
        "error_days",
        f"{_freshness_status(age)} AS freshness",
    )


def _freshness_status(age: str) -> str:
    return case_when(
        {"error": f"{age} > error_days", "warn": f"{age} > warn_days"}, "ok"
    )
