"""Test SCD Type 2 history from snapshots: changes, absences, reappearances and incremental loads."""

import random
from datetime import date

import pytest

from firmtrail.operators import scd2
from tests.support.compare import get_final_plan, collect_sorted_values

DIMENSION = scd2.Dimension(
    key="code",
    attributes=("name", "state", "note"),
    tracked=("name", "state"),
    kept_when_absent=("name",),
    absent_labels={"note": "gone"},
)


def day(day_number):
    return date(2026, 1, day_number)


def make_snapshots_df(spark, rows):
    snapshots_df = spark.createDataFrame(
        [
            (code, day(day_number), *attributes)
            for code, day_number, *attributes in rows
        ],
        "code string, snapshot_date date, name string, state string, note string",
    )
    return scd2.with_next_date(snapshots_df, snapshots=snapshots_df)


def history(spark, rows):
    return scd2.build_history(make_snapshots_df(spark, rows), DIMENSION)


@pytest.fixture(scope="module")
def four_lives(spark):
    states_by_code = {
        "changes": "RRLL",
        "returns": "R RR",
        "leaves": "RR  ",
        "arrives": "  RR",
    }
    return history(
        spark,
        [
            (code, day_number, "Name", state, f"day {day_number}")
            for code, daily_states in states_by_code.items()
            for day_number, state in enumerate(daily_states, 1)
            if state != " "
        ],
    )


def test_history_tracks_changed_absent_reappearing_and_new_keys(four_lives):
    assert collect_sorted_values(four_lives) == [
        ("arrives", 1, day(3), None, True, True, "Name", "R", "day 4", 2),
        ("changes", 1, day(1), day(3), False, True, "Name", "R", "day 2", 2),
        ("changes", 2, day(3), None, True, True, "Name", "L", "day 4", 2),
        ("leaves", 1, day(1), day(3), False, True, "Name", "R", "day 2", 2),
        ("leaves", 2, day(3), None, True, False, "Name", None, "gone", 0),
        ("returns", 1, day(1), day(2), False, True, "Name", "R", "day 1", 1),
        ("returns", 2, day(2), day(3), False, False, "Name", None, "gone", 0),
        ("returns", 3, day(3), None, True, True, "Name", "R", "day 4", 2),
    ]


def test_build_history_shuffles_and_sorts_once(four_lives):
    plan = get_final_plan(four_lives)
    assert plan.count("hashpartitioning(code") == 1
    assert plan.count("Sort [code") == 1


def test_versions_as_of_dates(four_lives):
    result = scd2.versions_as_of(four_lives, [date(2025, 12, 31), day(2)])
    assert collect_sorted_values(result, "as_of_date", "code", "version_number") == [
        (day(2), "changes", 1),
        (day(2), "leaves", 1),
        (day(2), "returns", 2),
    ]


def test_value_moved_between_columns_creates_new_version(spark):
    history_df = history(
        spark, [("a", 1, "X", None, "note"), ("a", 2, None, "X", "note")]
    )
    assert collect_sorted_values(history_df, "version_number", "valid_from") == [
        (1, day(1)),
        (2, day(2)),
    ]


def test_untracked_attribute_uses_latest_value_even_if_null(spark):
    history_df = history(spark, [("a", 1, "X", "R", "note"), ("a", 2, "X", "R", None)])
    assert collect_sorted_values(history_df, "version_number", "note") == [(1, None)]


@pytest.mark.parametrize("first_new_day", [1, 2, 5, 8])
def test_incremental_load_matches_full_rebuild(spark, first_new_day):
    rng = random.Random(5)
    rows = [
        (
            str(code),
            day_number,
            "Name",
            rng.choice(["R", "R", "R", None]),
            str(day_number),
        )
        for code in range(60)
        for day_number in range(1, 9)
        if rng.random() < 0.6
    ]
    history_df = history(spark, [row for row in rows if row[1] < first_new_day])
    new_snapshots_df = make_snapshots_df(
        spark, [row for row in rows if row[1] >= first_new_day]
    )
    extended_df = scd2.extend_history(
        history_df, new_snapshots_df, day(first_new_day), DIMENSION
    )
    assert collect_sorted_values(extended_df) == collect_sorted_values(
        history(spark, rows)
    )


def test_integrity_check_detects_each_violation_type(spark):
    # Synthetic data: a real build could only produce the first of these histories.
    validity_ranges = {
        "sound": [(1, 2), (2, None)],
        "gap": [(1, 2), (3, None)],
        "overlap": [(1, 3), (2, None)],
        "two open": [(1, None), (2, None)],
        "backward": [(2, 2)],
    }
    history_df = spark.createDataFrame(
        [
            (code, day(start), end and day(end), end is None)
            for code, versions in validity_ranges.items()
            for start, end in versions
        ],
        "code string, valid_from date, valid_to date, is_current boolean",
    )
    assert collect_sorted_values(
        scd2.check_history_integrity(history_df, ["code"])
    ) == [
        ("backward", 1, 0, 0, 1, False),
        ("gap", 2, 1, 1, 0, False),
        ("overlap", 2, 1, 1, 0, False),
        ("sound", 2, 1, 0, 0, True),
        ("two open", 2, 2, 1, 0, False),
    ]
