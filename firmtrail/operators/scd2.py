"""Build type 2 slowly changing dimension (SCD2) history from full snapshots.

A version covers consecutive snapshot dates on which a key has the same tracked attributes.
Consecutive dates on which a previously seen key is missing form an absent (tombstone) version.
Validity is half-open, `[valid_from, valid_to)`, and every key has exactly one current version.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtrail.functions.calendar import date_literal
from firmtrail.functions.text import comma_separated, literal
from firmtrail.operators.frames import aggregate, union_all


@dataclass(frozen=True)
class Dimension:
    """SCD2 configuration for one entity type.

    A change to a `tracked` attribute starts a new version; other attributes take their values from
    the version's last snapshot. An absent version carries `kept_when_absent` forward from the
    previous version, applies `absent_labels` and sets the remaining attributes to null.
    """

    key: str
    attributes: Sequence[str]
    tracked: Sequence[str]
    kept_when_absent: Sequence[str] = ()
    absent_labels: Mapping[str, str] = field(default_factory=dict)


def with_next_date(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add `next_date`, the first `snapshot_date` in `snapshots` after the row's snapshot date."""
    # The calendar has at most one entry per day, so it fits in one row and can be broadcast.
    days = snapshots.selectExpr("sort_array(collect_set(snapshot_date)) AS days")
    calendar = days.selectExpr(
        "inline(arrays_zip(days, slice(days, 2, size(days)))) AS (snapshot_date, next_date)"
    )
    return df.join(F.broadcast(calendar), "snapshot_date", "left")


def build_history(observations: DataFrame, dimension: Dimension) -> DataFrame:
    """Build the full history with one shuffle and one sort.

    `observations` must have one row per key and `snapshot_date`, with the attributes and the
    `next_date` from `with_next_date`. The number of snapshot dates thus bounds the rows per key.
    """
    return _build_versions(_observation_intervals(observations, dimension), dimension)


def extend_history(
    history: DataFrame, observations: DataFrame, first_date: date, dimension: Dimension
) -> DataFrame:
    """Incrementally update a history with later observations, which begin on `first_date`.

    The result equals a full rebuild from all snapshots. Each current version summarizes the
    observations it was built from, and closed versions pass through without a shuffle.
    """
    current_intervals = history.filter("is_current").selectExpr(
        dimension.key,
        *dimension.attributes,
        "is_present",
        "valid_from AS _start",
        f"{date_literal(first_date)} AS _end",
        "n_snapshots_observed AS _n_dates",
        "version_number - 1 AS _n_closed",
    )
    intervals = union_all(
        [current_intervals, _observation_intervals(observations, dimension)]
    )
    return union_all(
        [_build_versions(intervals, dimension), history.filter("NOT is_current")]
    )


def versions_as_of(history: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the versions valid on each date, labelled with `as_of_date`, without a shuffle."""
    as_of_expr = (
        f"explode(array({comma_separated(map(date_literal, dates))})) AS as_of_date"
    )
    return history.selectExpr(as_of_expr, "*").filter(
        "valid_from <= as_of_date AND (valid_to IS NULL OR as_of_date < valid_to)"
    )


def check_history_integrity(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count current versions, gaps or overlaps, and invalid ranges per key, and add `is_sound`."""
    next_start = f"lead(valid_from) OVER (PARTITION BY {comma_separated(key)} ORDER BY valid_from)"
    return aggregate(
        history.selectExpr("*", f"{next_start} AS _next_from"),
        key,
        "count(*) AS n_versions",
        "count_if(is_current) AS n_current",
        "count_if(_next_from IS NOT NULL AND valid_to IS DISTINCT FROM _next_from) AS n_breaks",
        "count_if(valid_to <= valid_from) AS n_bad_ranges",
    ).selectExpr("*", "n_current = 1 AND n_breaks = 0 AND n_bad_ranges = 0 AS is_sound")


def _observation_intervals(observations: DataFrame, dimension: Dimension) -> DataFrame:
    """Convert each observation to a validity interval from its snapshot date to the next one."""
    return observations.selectExpr(
        dimension.key,
        *dimension.attributes,
        "true AS is_present",
        "snapshot_date AS _start",
        "next_date AS _end",
        "1L AS _n_dates",
        "0 AS _n_closed",
    )


def _build_versions(intervals: DataFrame, dimension: Dimension) -> DataFrame:
    """Build one version per run of intervals, plus an absent version if a gap follows the run."""

    def build_attribute_expr(name: str) -> str:
        if name in dimension.kept_when_absent:
            return name
        label = dimension.absent_labels.get(name)
        return f"if(_is_gap, {'NULL' if label is None else literal(label)}, {name}) AS {name}"

    is_gap_expr = (
        "explode(if(_gap_follows, array(false, true), array(false))) AS _is_gap"
    )
    valid_to = "if(_is_gap OR NOT is_present, _next_start, _end)"
    return (
        _collapse_intervals(intervals, dimension)
        .selectExpr("*", is_gap_expr)
        .selectExpr(
            dimension.key,
            "int(_n_versions - if(_gap_follows AND NOT _is_gap, 1, 0)) AS version_number",
            "if(_is_gap, _end, _run_start) AS valid_from",
            f"{valid_to} AS valid_to",
            f"{valid_to} IS NULL AS is_current",
            "is_present AND NOT _is_gap AS is_present",
            *map(build_attribute_expr, dimension.attributes),
            "if(_is_gap, 0L, _run_dates) AS n_snapshots_observed",
        )
    )


def _collapse_intervals(intervals: DataFrame, dimension: Dimension) -> DataFrame:
    """Keep the last interval of each run of contiguous intervals with equal tracked attributes.

    That interval already has the run's attributes, so no grouping is needed: a run starts at the
    previous retained row's `_next_start`, and running totals give its length and version number.
    """
    window = f"PARTITION BY {dimension.key} ORDER BY _start"
    cumulative_window = f"{window} ROWS UNBOUNDED PRECEDING"
    tracked = f"struct({comma_separated(dimension.tracked)})"
    gap_follows = "is_present AND _end IS DISTINCT FROM _next_start"
    last_intervals = intervals.selectExpr(
        "*",
        f"lead(_start) OVER ({window}) AS _next_start",
        f"lead({tracked}) OVER ({window}) <=> {tracked} AS _stays_equal",
        f"first(_start) OVER ({cumulative_window}) AS _first_start",
        f"first(_n_closed) OVER ({cumulative_window}) AS _n_earlier",
        f"sum(_n_dates) OVER ({cumulative_window}) AS _dates_so_far",
    ).filter("NOT (is_present AND _stays_equal AND _end <=> _next_start)")
    return last_intervals.selectExpr(
        "*",
        f"{gap_follows} AS _gap_follows",
        f"coalesce(lag(_next_start) OVER ({window}), _first_start) AS _run_start",
        f"_dates_so_far - lag(_dates_so_far, 1, 0) OVER ({window}) AS _run_dates",
        f"_n_earlier + sum(if({gap_follows}, 2, 1)) OVER ({cumulative_window}) AS _n_versions",
    )
