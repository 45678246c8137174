"""Conditional aggregates and safe division. Nulls are never coerced to zero."""

from __future__ import annotations


def value_if(value: str, condition: str) -> str:
    """Return the value if the condition is true, otherwise null, which aggregates ignore."""
    return f"CASE WHEN {condition} THEN {value} END"


def sum_if(value: str, condition: str) -> str:
    """Sum the value over rows matching the condition, returning null if none match."""
    return f"sum({value_if(value, condition)})"


def true_fraction(condition: str) -> str:
    """Return the fraction of rows where the condition is true, ignoring nulls."""
    return f"avg(cast({condition} AS int))"


def last_non_null(value: str, order: str) -> str:
    """Return the last non-null value by `order`. Plain `max_by` does not skip null values."""
    return f"max_by({value}, {order}) FILTER (WHERE {value} IS NOT NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if either operand is null or the denominator is zero."""
    return f"try_divide(cast({numerator} AS double), cast({denominator} AS double))"


def growth_rate(current: str, previous: str) -> str:
    """Return the relative change from `previous` to `current`."""
    return f"({safe_divide(current, previous)} - 1)"
