"""Detect sources that revert to a previously published file."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firmtrail.functions.parsing import UTC_TIME
from firmtrail.operators.asof import MatchDirection, asof_join
from firmtrail.operators.frames import aggregate
from firmtrail.operators.latest import latest_per_key
from firmtrail.sources.manifest import typed_manifest


def find_content_reversions(check_log: DataFrame, manifest: DataFrame) -> DataFrame:
    """Find content served by a source that differed from its latest stored snapshot at the time.

    The store deduplicates by content, so a reversion from B to A is only logged as 'unchanged' and
    the models keep using B. Each row gives the served file, the file in use and the time range.
    """
    checks = check_log.selectExpr(
        "source_name",
        f"{UTC_TIME.parse('checked_at_utc')} AS checked_at",
        "sha256 AS served_sha256",
        "local_path AS served_path",
    ).distinct()
    snapshots = latest_per_key(
        typed_manifest(manifest), ["source_name", "retrieved_at"], ["local_path"]
    )
    checks_with_snapshots = asof_join(
        checks,
        snapshots.selectExpr(
            "source_name", "retrieved_at", "sha256", "local_path AS believed_path"
        ),
        on=["source_name"],
        left_time="checked_at",
        right_time="retrieved_at",
        match=MatchDirection.BACKWARD_INCLUSIVE,
        split_by_day=True,
    )
    return aggregate(
        checks_with_snapshots.filter("served_sha256 <> sha256"),
        ["source_name", "served_path", "believed_path"],
        "count(*) AS n_checks",
        "min(checked_at) AS first_checked_at",
        "max(checked_at) AS last_checked_at",
    )
