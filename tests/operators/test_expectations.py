"""Test that data quality checks fail on invalid tables and that invalid rows are quarantined."""

import pytest

from firmtrail.functions.parsing import INT
from firmtrail.operators import expectations, quarantine
from firmtrail.operators.expectations import RowCheck, accepted_values, not_null
from tests.support.compare import collect_sorted_values

CHECKS = [
    not_null("kind"),
    accepted_values("kind", ["a"]),
    RowCheck("positive", "amount > 0", scope="kind = 'a'"),
]
RULES = [quarantine.FieldRule("code"), quarantine.optional_field("staff", INT)]


@pytest.fixture(scope="module")
def rows(spark):
    data = [(1, "a", 5), (1, "a", None), (2, "b", -1), (3, None, -1)]
    return spark.createDataFrame(data, "id int, kind string, amount int")


@pytest.fixture(scope="module")
def texts(spark):
    data = [(1, "01", ""), (2, "01", "7"), (3, "", "7.5")]
    return spark.createDataFrame(data, "id int, code string, staff string")


def test_row_checks_count_null_as_failure_only_in_scope(rows):
    assert collect_sorted_values(expectations.check_rows(rows, CHECKS)) == [
        ("kind_accepted", 4, 1, False),
        ("kind_not_null", 4, 1, False),
        ("positive", 2, 1, False),
    ]
    assert collect_sorted_values(
        expectations.get_failing_rows(rows, CHECKS), "check_name", "id"
    ) == [
        ("kind_accepted", 2),
        ("kind_not_null", 3),
        ("positive", 1),
    ]


def test_detects_duplicate_keys(rows):
    assert collect_sorted_values(expectations.find_duplicate_keys(rows, ["id"])) == [
        (1, 2)
    ]
    assert collect_sorted_values(expectations.check_unique(rows, ["id"], "once")) == [
        ("once", 3, 1, False)
    ]
    assert collect_sorted_values(
        expectations.check_table(rows, ["id"], CHECKS[2:])
    ) == [
        ("key_unique", 3, 1, False),
        ("positive", 2, 1, False),
    ]


def test_detects_referential_integrity_violations(rows):
    result = expectations.check_references(rows, rows.filter("id = 2"), "kind")
    assert collect_sorted_values(result) == [("kind_listed", 3, 2, False)]


def test_detects_row_count_mismatch(rows):
    result = expectations.check_row_count(
        rows, rows.filter("id < 3"), "doubled", factor=2
    )
    assert collect_sorted_values(result) == [("doubled", 8, 5, False)]


def test_each_row_is_accepted_or_rejected_with_all_validation_errors(texts):
    assert collect_sorted_values(quarantine.get_valid_rows(texts, RULES), "id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_values(
        quarantine.get_rejected_rows(texts, RULES), "id", "inline(faults)"
    ) == [
        (3, "code", None, "missing"),
        (3, "staff", "7.5", "malformed"),
    ]
