"""Tests for scalar expressions, using inputs that a lenient cast or regex would mishandle."""

import re
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from itertools import product

import pytest

from firmtrail.functions import calendar, measures, parsing, places, text, urls

PAGE_URL = "https://open.example/en/data/page?next=/a/b#top"
NOW = datetime(2026, 9, 24, 9)


def resolved(link):
    return urls.remove_dot_segments(urls.resolve_url(link, text.literal(PAGE_URL)))


def rounded_age(column):
    return (
        f"double(round({calendar.age_in_days(parsing.UTC_TIME.parse(column), NOW)}, 1))"
    )


CASES = {
    parsing.BIGINT.parse: {
        "007": 7,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            ["9223372036854775808", "+1", " 1", "1\n", "1.0", "1e3", "١", "", None]
        ),
    },
    parsing.COUNT.parse: {"0": 0, "-1": None},
    parsing.AMOUNT.parse: {
        "120.0": Decimal("120.00"),
        "-9999999999999999.99": Decimal("-9999999999999999.99"),
        **dict.fromkeys(["1.234", "1,5", ".5", "5.", "12345678901234567"]),
    },
    parsing.YEAR.parse: {"1000": 1000, "0999": None, "20245": None},
    parsing.DOTTED_DATE.parse: {
        "1.2.2015": date(2015, 2, 1),
        "29.02.2024": date(2024, 2, 29),
        **dict.fromkeys(
            ["29.2.2023", "1.1.26", "2026-01-01", "1.1.2026 ", "1.1.0000", "0.1.2026"]
        ),
    },
    parsing.COMPACT_DATE.parse: {"31082026": date(2026, 8, 31), "31092026": None},
    parsing.ISO_DATE.parse: {
        "2026-08-31": date(2026, 8, 31),
        "2026-8-31": None,
        "2026": None,
    },
    parsing.UTC_TIME.parse: {
        "2026-03-08T02:30:00Z": datetime(2026, 3, 8, 2, 30),
        **dict.fromkeys(
            ["2026-03-08T02:30:00", "2026-03-08T24:00:00Z", "2026-02-30T00:00:00Z"]
        ),
    },
    parsing.snapshot_time: {
        "2026-06-30": datetime(2026, 6, 30),
        "2026-06-30T150102Z-17": datetime(2026, 6, 30, 15, 1, 2),
        "latest": None,
    },
    places.tax_county: {
        "Harju ( Tallinn )": "Harju",
        "Harju": None,
        "( Tallinn )": None,
    },
    places.tax_municipality: {
        " Harju(Tallinn) ": "Tallinn",
        "Tartu ( Elva ( linn )": "Elva ( linn",
        "A ( b ) ( c )": "c",
        "Harju (  )": None,
        "Harju ( Tallinn ) x": None,
    },
    places.register_county: {
        "A, B, Harju maakond": "Harju",
        "Ida-Viru maakond \t": "Ida-Viru",
        "A maakond, B": None,
        "A, maakond": None,
    },
    text.trimmed: {" a\t ": "a\t", "  ": None, "it's \\ ${x}": "it's \\ ${x}"},
    resolved: {
        "new/f.zip": "https://open.example/en/data/new/f.zip",
        "../f.zip": "https://open.example/en/f.zip",
        "../../../../f.zip": "https://open.example/f.zip",
        "/a/./b/../f.zip": "https://open.example/a/f.zip",
        "//cdn.example/f.zip": "https://cdn.example/f.zip",
        "http://m.example/a/../f.zip": "http://m.example/f.zip",
        "get?file=/../f.zip": "https://open.example/en/data/get?file=/../f.zip",
        "?file=/f.zip": "https://open.example/en/data/page?file=/f.zip",
    },
    rounded_age: {
        "2026-09-22T07:48:00Z": 2.1,
        "2026-09-22T07:48:01Z": 2.0,
        "2026-09-24T10:12:00Z": -0.1,
    },
}


def evaluate(spark, *expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


@pytest.mark.parametrize(
    "function", CASES, ids=lambda function: next(iter(CASES[function]))
)
def test_scalar_function_returns_expected_values(spark, function):
    inputs = [
        "string(NULL)" if value is None else text.literal(value)
        for value in CASES[function]
    ]
    results = evaluate(spark, *map(function, inputs))
    assert dict(zip(CASES[function], results, strict=True)) == CASES[function]


@pytest.mark.parametrize(
    ("written_as", "limit"), [(parsing.INT, 2**31), (parsing.BIGINT, 2**63)]
)
def test_integer_patterns_enforce_exact_type_bounds(written_as, limit):
    offsets = [0, *(digit * 10**power for digit in range(1, 10) for power in range(20))]
    for offset, direction, sign, zeros in product(
        offsets, (1, -1), ("", "-"), ("", "0", "0" * 25)
    ):
        number = f"{sign}{zeros}{abs(limit + direction * offset)}"
        assert bool(re.fullmatch(written_as.pattern, number)) == (
            -limit <= int(number) < limit
        )
    assert re.fullmatch(written_as.pattern, "0" * 30)


def test_date_patterns_match_only_valid_dates():
    candidate_dates = product((1900, 2000, 2023, 2024), range(14), range(33))
    for year, month, day in [
        *candidate_dates,
        *((year, 2, 29) for year in range(10_000)),
    ]:
        try:
            is_valid = bool(date(year, month, day))
        except ValueError:
            is_valid = False
        for date_format, date_str in [
            (parsing.ISO_DATE, f"{year:04}-{month:02}-{day:02}"),
            (parsing.COMPACT_DATE, f"{day:02}{month:02}{year:04}"),
            (parsing.DOTTED_DATE, f"{day:02}.{month:02}.{year:04}"),
            (parsing.DOTTED_DATE, f"{day}.{month}.{year:04}"),
        ]:
            assert bool(re.fullmatch(date_format.pattern, date_str)) == is_valid


def test_quarter_end_label_and_index(spark):
    assert evaluate(
        spark,
        calendar.quarter_end("2024", 1),
        calendar.quarter_label(calendar.year_quarter("2026", "2")),
        f"{calendar.quarter_index('2026', '1')} - {calendar.quarter_index('2025', '4')}",
    ) == [date(2024, 3, 31), "2026 Q2", 1]


def test_timezone_aware_timestamp_is_formatted_as_utc(spark):
    timestamp = datetime(2026, 1, 1, 1, 2, 3, 999, timezone(timedelta(hours=2)))
    assert evaluate(
        spark, parsing.format_utc_timestamp(calendar.timestamp_literal(timestamp))
    ) == ["2025-12-31T23:02:03Z"]


def test_region_groups(spark):
    locations = [
        ("'Harju'", "'Tallinn'"),
        ("'Harju'", "NULL"),
        ("'Tartu'", "'Elva'"),
        ("NULL", "'Tallinn'"),
    ]
    assert evaluate(
        spark, *(places.region_group(*location) for location in locations)
    ) == [
        "Tallinn",
        "Harju (excl. Tallinn)",
        "Rest of Estonia",
        "Unknown",
    ]


def test_undefined_ratios_are_null(spark):
    ratios = [
        measures.safe_divide("1", "0"),
        measures.safe_divide("NULL", "2"),
        measures.growth_rate("3", "2.00"),
    ]
    assert evaluate(spark, *ratios) == [None, None, 0.5]
