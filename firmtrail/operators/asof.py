"""As-of joins: match each row to the nearest row in time from another table.

The tables are unioned and sorted by time within each key, and a running window forward-fills the
last right row onto the left rows that follow it. This takes one shuffle and linear work, without
generating row pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from enum import Enum
from typing import NamedTuple

from pyspark.sql import DataFrame

from firmtrail.functions.text import all_not_null, comma_separated
from firmtrail.operators.frames import aggregate, union_all


class MatchDirection(Enum):
    """The search direction of an as-of join, and whether equal timestamps match."""

    FORWARD_STRICT = "forward_strict"
    FORWARD_INCLUSIVE = "forward_inclusive"
    BACKWARD_STRICT = "backward_strict"
    BACKWARD_INCLUSIVE = "backward_inclusive"

    @property
    def is_forward(self) -> bool:
        """Whether the join searches forward in time from the left row."""
        return self in (MatchDirection.FORWARD_STRICT, MatchDirection.FORWARD_INCLUSIVE)

    @property
    def is_inclusive(self) -> bool:
        """Whether a right row with an equal timestamp matches."""
        return self in (
            MatchDirection.FORWARD_INCLUSIVE,
            MatchDirection.BACKWARD_INCLUSIVE,
        )


class AsofTable(NamedTuple):
    """The right table of an as-of join, with its time column and match direction."""

    rows: DataFrame
    time: str
    match: MatchDirection


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    match: MatchDirection,
    split_by_day: bool = False,
) -> DataFrame:
    """Return every left row with the non-key columns of its nearest right row, or nulls if none.

    The tables must share only the join keys, and `right` must be unique by key and time. All added
    values come from the same right row, including nulls. A null key or time never matches.

    By default each key is sorted in one task, which suits tables with one row per key and period.
    Set `split_by_day` for skewed keys: the window is then partitioned by key and day, and each
    partition is seeded with the last right row from the preceding days in sort order.
    """
    columns = [column for column in right.columns if column not in on]
    timeline, partition_by = _build_timeline(
        left, on, left_time, {right_time: right}
    ), list(on)
    if split_by_day:
        timeline, partition_by = _split_by_day(
            timeline, on, columns, right_time, match
        ), [*on, "_day"]
    nearest = [
        f"{_nearest_value_expr(column, right_time, partition_by, match)} AS {column}"
        for column in columns
    ]
    return _select_left_rows(timeline, *left.columns, *nearest)


def asof_join_directions(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    matches: Iterable[MatchDirection],
) -> DataFrame:
    """Run several as-of joins in one shuffle, adding the right columns as `<match>_<column>`."""
    nearest = [
        f"{_nearest_value_expr(column, right_time, on, match)} AS {match.value}_{column}"
        for match in matches
        for column in right.columns
        if column not in on
    ]
    return _select_left_rows(
        _build_timeline(left, on, left_time, {right_time: right}),
        *left.columns,
        *nearest,
    )


def asof_join_all(
    left: DataFrame, on: Sequence[str], left_time: str, *tables: AsofTable
) -> DataFrame:
    """Like `asof_join`, but join several right tables in one shuffle."""
    nearest = [
        f"{_nearest_value_expr(column, table.time, on, table.match)} AS {column}"
        for table in tables
        for column in table.rows.columns
        if column not in on
    ]
    timeline = _build_timeline(
        left, on, left_time, {table.time: table.rows for table in tables}
    )
    return _select_left_rows(timeline, *left.columns, *nearest)


def _build_timeline(
    left: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_tables: Mapping[str, DataFrame],
) -> DataFrame:
    right_dfs = [
        df.filter(all_not_null([*on, time])).selectExpr(
            "*", f"{time} AS _time", "false AS _is_left"
        )
        for time, df in right_tables.items()
    ]
    left_df = left.selectExpr("*", f"{left_time} AS _time", "true AS _is_left")
    return union_all([left_df, *right_dfs])


def _select_left_rows(timeline: DataFrame, *columns: str) -> DataFrame:
    return timeline.selectExpr("_is_left", *columns).filter("_is_left").drop("_is_left")


def _order_and_aggregate(match: MatchDirection) -> tuple[str, str]:
    """Return the sort order that puts candidates first and the aggregate that picks the nearest."""
    return ("DESC", "min_by") if match.is_forward else ("ASC", "max_by")


def _nearest_value_expr(
    column: str, right_time: str, partition_by: Sequence[str], match: MatchDirection
) -> str:
    """Build the window expression for a single column, so that Spark can prune unused columns."""
    direction, agg_func = _order_and_aggregate(match)
    order = f"_time {direction} NULLS FIRST, _is_left {'ASC' if match.is_inclusive else 'DESC'}"
    window = f"PARTITION BY {comma_separated(partition_by)} ORDER BY {order} ROWS UNBOUNDED PRECEDING"
    return f"{agg_func}({column}, {right_time}) OVER ({window})"


def _split_by_day(
    timeline: DataFrame,
    on: Sequence[str],
    columns: Sequence[str],
    right_time: str,
    match: MatchDirection,
) -> DataFrame:
    """Add `_day` and seed each (key, day) partition with the last right row sorted before it.

    Left rows with a null time never match, so they are salted across many days to avoid skew.
    """
    direction, agg_func = _order_and_aggregate(match)
    day = "coalesce(unix_date(cast(_time AS date)), pmod(hash(*), 1024)) AS _day"
    timeline = timeline.selectExpr("*", day)
    last_row = f"{agg_func}(struct(_time, {comma_separated(columns)}), {right_time}) AS _closing"
    preceding_days = (
        f"PARTITION BY {comma_separated(on)} ORDER BY _day {direction} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    seed_rows = (
        aggregate(timeline, [*on, "_day"], last_row)
        .selectExpr(
            *on, "_day", f"last(_closing, true) OVER ({preceding_days}) AS _opening"
        )
        .selectExpr(*on, "_day", "_opening.*", "false AS _is_left")
    )
    return union_all([timeline, seed_rows])
