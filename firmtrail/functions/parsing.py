"""Strict string parsing.

Spark's casts trim spaces, accept signs and complete partial dates. Each format here has a regex
that matches exactly the valid strings, including numeric range and calendar rules, so input can be
validated without casting it.
"""

from __future__ import annotations

from dataclasses import dataclass

from firmtrail.functions.text import full_match


@dataclass(frozen=True)
class Format:
    """A string format for `data_type`. The `castable` template prepares input `{0}` for casting."""

    pattern: str
    data_type: str
    castable: str = "{0}"

    def parse(self, column: str) -> str:
        """Parse the column, returning null unless it matches this format exactly."""
        return f"CASE WHEN {full_match(column, self.pattern)} THEN {self.convert(column)} END"

    def convert(self, column: str) -> str:
        """Cast a column whose values are already known to be null or to match this format."""
        return f"try_cast({self.castable.format(column)} AS {self.data_type})"


def _integer_pattern(bits: int) -> str:
    """Build a regex for signed integers that fit in `bits` bits. Short numbers are tried first."""

    def build_fixed_width_pattern(max_value: int) -> str:
        digits = str(max_value)
        below_max_patterns = [
            f"{digits[:position]}[0-{int(digit) - 1}][0-9]{{{len(digits) - position - 1}}}"
            for position, digit in enumerate(digits)
            if digit != "0"
        ]
        return "|".join([*below_max_patterns, digits])

    limit = 2 ** (bits - 1)
    short_pattern = f"[0-9]{{1,{len(str(limit)) - 1}}}+"
    return f"-?+{short_pattern}|-?0*(?=[0-9])(?:{build_fixed_width_pattern(limit - 1)})|-0*{limit}"


def _date_pattern(layout: str, zero: str = "0") -> str:
    """Build a regex for valid dates in years 1 to 9999. `zero` matches day and month padding."""
    year = "(?!0000)[0-9]{4}"
    multiple_of_four = "(?:0[48]|[2468][048]|[13579][26])"
    leap_year = f"[0-9]{{2}}{multiple_of_four}|{multiple_of_four}00"
    date_part_patterns = [
        (f"{zero}[1-9]|1[0-9]|2[0-8]", f"{zero}[1-9]|1[0-2]", year),
        ("29|30", f"{zero}[13-9]|1[0-2]", year),
        ("31", f"{zero}[13578]|1[02]", year),
        ("29", f"{zero}2", leap_year),
    ]
    alternatives = (
        layout.format(d=f"(?:{d})", m=f"(?:{m})", y=f"(?:{y})")
        for d, m, y in date_part_patterns
    )
    return f"(?:{'|'.join(alternatives)})"


INT = Format(_integer_pattern(32), "int")
BIGINT = Format(_integer_pattern(64), "bigint")
COUNT = Format(f"(?!-)(?:{BIGINT.pattern})", "bigint")
AMOUNT = Format(r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?", "decimal(18,2)")
YEAR = Format("[1-9][0-9]{3}", "int")

ISO_DATE = Format(_date_pattern("{y}-{m}-{d}"), "date")
DOTTED_DATE = Format(
    _date_pattern(r"{d}\.{m}\.{y}", zero="0?"),
    "date",
    "concat_ws('-', substring_index({0}, '.', -1),"
    " substring_index(substring_index({0}, '.', 2), '.', -1), substring_index({0}, '.', 1))",
)
COMPACT_DATE = Format(
    _date_pattern("{d}{m}{y}"),
    "date",
    "concat(right({0}, 4), '-', substr({0}, 3, 2), '-', left({0}, 2))",
)
UTC_TIME = Format(
    ISO_DATE.pattern + "T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z",
    "timestamp_ntz",
    "left({0}, 19)",
)


def format_utc_timestamp(column: str) -> str:
    """Format a timestamp as `UTC_TIME`, truncating fractional seconds."""
    return f"concat(replace(left(cast({column} AS string), 19), ' ', 'T'), 'Z')"


def snapshot_time(column: str) -> str:
    """Parse a snapshot id's timestamp: yyyy-MM-ddTHHmmssZ, or midnight for a plain yyyy-MM-dd."""
    iso_timestamp = (
        f"regexp_replace(left({column}, 18), 'T(..)(..)(..)Z', 'T$1:$2:$3Z')"
    )
    midnight = f"cast({ISO_DATE.parse(column)} AS timestamp_ntz)"
    return f"coalesce({UTC_TIME.parse(iso_timestamp)}, {midnight})"
