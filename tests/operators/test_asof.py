"""Test the as-of join against a brute-force search of all right-side rows."""

import random
from datetime import datetime, timedelta

import pytest

from firmtrail.operators.asof import MatchDirection, asof_join, asof_join_directions
from tests.support.compare import get_final_plan, collect_sorted_values

MATCH_PREDICATES = {
    MatchDirection.FORWARD_STRICT: lambda right, left: right > left,
    MatchDirection.FORWARD_INCLUSIVE: lambda right, left: right >= left,
    MatchDirection.BACKWARD_STRICT: lambda right, left: right < left,
    MatchDirection.BACKWARD_INCLUSIVE: lambda right, left: right <= left,
}


@pytest.fixture(scope="module")
def rows():
    """Generate low-cardinality rows so that ties and null keys, timestamps and values are common."""
    choice = random.Random(3).choice
    timestamps = [
        None,
        *(datetime(2026, 1, 1) + timedelta(hours=9 * step) for step in range(25)),
    ]
    left = [
        (row_id, choice(["a", "b", "c", None]), choice(timestamps))
        for row_id in range(300)
    ]
    right = {
        (choice(["a", "b", "d", None]), choice(timestamps)): choice([1, 2, None])
        for _ in range(30)
    }
    return left, [(*key, value) for key, value in right.items()]


@pytest.fixture(scope="module")
def frames(spark, rows):
    return (
        spark.createDataFrame(rows[0], "id int, key string, asked timestamp_ntz"),
        spark.createDataFrame(rows[1], "key string, seen timestamp_ntz, value int"),
    )


def brute_force_asof_join(rows, direction):
    left, right = rows
    for row_id, key, left_ts in left:
        candidates = [
            (right_ts, value)
            for right_key, right_ts, value in right
            if key
            and left_ts
            and right_ts
            and right_key == key
            and MATCH_PREDICATES[direction](right_ts, left_ts)
        ]
        yield row_id, *min(
            candidates, key=lambda row: abs(row[0] - left_ts), default=(None, None)
        )


@pytest.mark.parametrize("split_by_day", [False, True])
@pytest.mark.parametrize("match", MatchDirection)
def test_asof_join_matches_nearest_row(rows, frames, match, split_by_day):
    joined_df = asof_join(*frames, ["key"], "asked", "seen", match, split_by_day)
    assert joined_df.columns == ["id", "key", "asked", "seen", "value"]
    assert collect_sorted_values(joined_df, "id", "seen", "value") == list(
        brute_force_asof_join(rows, match)
    )


def test_all_match_directions_share_one_shuffle(rows, frames):
    joined_df = asof_join_directions(*frames, ["key"], "asked", "seen", MatchDirection)
    for direction in MatchDirection:
        actual = collect_sorted_values(
            joined_df, "id", f"{direction.value}_seen", f"{direction.value}_value"
        )
        assert actual == list(brute_force_asof_join(rows, direction))
    plan = get_final_plan(joined_df)
    assert plan.count("Exchange") == 1
    assert "Join" not in plan
