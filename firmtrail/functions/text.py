"""String expressions for literals, null and empty handling, regex matching and labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def literal(value: str) -> str:
    """Quote a string as a SQL literal, escaped to prevent Spark's `${variable}` substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def comma_separated(expressions: Iterable[str]) -> str:
    """Join expressions into an argument list."""
    return ", ".join(expressions)


def is_in(column: str, values: Iterable[str]) -> str:
    """Check whether the column is in `values`. Null input yields null unless `values` is empty."""
    literals = comma_separated(map(literal, values))
    return f"{column} IN ({literals})" if literals else "false"


def all_not_null(columns: Iterable[str]) -> str:
    """Check whether all the columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def is_non_empty(column: str) -> str:
    """Check whether the string is neither null nor empty. The result is never null."""
    return f"({column} IS NOT NULL AND {column} <> '')"


def empty_to_null(column: str) -> str:
    """Replace empty strings with null."""
    return f"nullif({column}, '')"


def trimmed(column: str) -> str:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return empty_to_null(f"trim({column})")


def full_match(column: str, pattern: str) -> str:
    """Check whether the whole string matches. Unlike `^...$`, this rejects a trailing newline."""
    return f"{column} RLIKE " + literal(rf"\A(?:{pattern})\z")


def extract_group(column: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from the first match, or an empty string if nothing matches."""
    return f"regexp_extract({column}, {literal(pattern)}, {group})"


def case_when(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression that returns the first label whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {'NULL' if otherwise is None else literal(otherwise)} END"
