"""Strict type validation: invalid rows are quarantined with reasons, never coerced to nulls."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from firmtrail.functions.measures import value_if
from firmtrail.functions.parsing import Format
from firmtrail.functions.text import (
    empty_to_null,
    full_match,
    is_non_empty,
    comma_separated,
    literal,
)

# Safe as a field delimiter because no format allows this character.
SEPARATOR = ";"


@dataclass(frozen=True)
class FieldRule:
    """A validation rule for a string column.

    The value must be non-empty when `required_if` is true, and any non-empty value must match the
    format. If `part` is set, that expression is validated instead of the whole column.
    """

    column: str
    written_as: Format | None = None
    required_if: str = "true"
    part: str | None = None

    @property
    def text(self) -> str:
        """The SQL expression to validate."""
        return self.part or self.column


def optional_field(column: str, field_format: Format) -> FieldRule:
    """Build a rule that accepts values that are null, empty or in the given format."""
    return FieldRule(column, field_format, required_if="false")


def get_valid_rows(df: DataFrame, rules: Sequence[FieldRule]) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(_all_rules_pass(rules))


def get_rejected_rows(df: DataFrame, rules: Sequence[FieldRule]) -> DataFrame:
    """Return invalid rows with an added `faults` array of `column_name`, `raw_text`, `reason`."""
    return df.filter(f"NOT ({_all_rules_pass(rules)})").selectExpr(
        "*", f"{_violations_expr(rules)} AS faults"
    )


def _all_rules_pass(rules: Sequence[FieldRule]) -> str:
    """Build a predicate that is true when every rule passes; never null.

    Formats are checked with one regex over the concatenated fields. A regex per field would make
    the generated code for a wide table too long for the JVM to compile, and reads several times
    slower.
    """
    predicates = [
        f"(NOT {rule.required_if} OR {is_non_empty(rule.text)})"
        for rule in rules
        if rule.required_if != "false"
    ]
    if format_rules := [rule for rule in rules if rule.written_as]:
        fields = comma_separated(f"coalesce({rule.text}, '')" for rule in format_rules)
        pattern = SEPARATOR.join(
            f"(?:{rule.written_as.pattern}|)" for rule in format_rules
        )
        predicates.append(full_match(f"concat_ws('{SEPARATOR}', {fields})", pattern))
    return " AND ".join(predicates)


def _violations_expr(rules: Sequence[FieldRule]) -> str:
    def build_violation_expr(rule: FieldRule) -> str:
        violation = (
            f"struct({literal(rule.column)} AS column_name,"
            f" {empty_to_null(rule.column)} AS raw_text,"
            f" if({is_non_empty(rule.column)}, 'malformed', 'missing') AS reason)"
        )
        return value_if(violation, f"NOT ({_all_rules_pass([rule])})")

    return f"array_compact(array({comma_separated(map(build_violation_expr, rules))}))"
