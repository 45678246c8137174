"""Helpers for quarters, dates and elapsed time."""

from __future__ import annotations

from datetime import UTC, date, datetime

QUARTERS = (1, 2, 3, 4)
SECONDS_PER_DAY = 86_400


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def date_literal(day: date | None) -> str:
    """Return a SQL date literal, or a typed null for None."""
    return f"DATE '{day.isoformat()}'" if day else "cast(NULL AS date)"


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(timestamp: datetime) -> str:
    """Return a TIMESTAMP_NTZ literal, normalized with `to_naive_utc`."""
    return f"TIMESTAMP_NTZ '{to_naive_utc(timestamp).isoformat()}'"


def year_quarter(year: str, quarter: str) -> str:
    """Return a sortable quarter code, such as 20262."""
    return f"({year} * 10 + {quarter})"


def quarter_index(year: str, quarter: str) -> str:
    """Return a quarter index that is consecutive across year boundaries."""
    return f"({year} * 4 + {quarter})"


def quarter_end(year: str, quarter: str | int) -> str:
    """Return the last day of a calendar quarter."""
    return f"last_day(make_date({year}, {quarter} * 3, 1))"


def quarter_label(quarter_code: str) -> str:
    """Format a quarter code for display, e.g. 20262 as '2026 Q2'."""
    return f"format_string('%d Q%d', {quarter_code} div 10, {quarter_code} % 10)"


def age_in_days(column: str, now: datetime) -> str:
    """Return the days from a timestamp to `now`, as a decimal so that later rounding is exact."""
    return f"(cast({timestamp_literal(now)} - {column} AS decimal(32,20)) / {SECONDS_PER_DAY})"
