"""Test reshaping, latest-record selection, change detection, panels and duplicate resolution."""

import pytest

from firmtrail.operators import eav
from firmtrail.operators.frames import aggregate
from firmtrail.operators.latest import latest_with_aggregates, latest_per_key
from firmtrail.operators.panel import matched_count, matched_sums, with_lagged_values
from firmtrail.operators.reshape import histogram, pivot_aggregates, unpivot_groups
from firmtrail.operators.revisions import detect_value_changes
from tests.support.compare import get_final_plan, collect_sorted_values

RELEASES_SCHEMA = "unit string, release int, sales int, staff int"
DUPLICATES_SCHEMA = "report string, release int, code string, figure int"


def test_unpivot_preserves_all_null_groups(spark):
    wide_df = spark.createDataFrame(
        [("a", 5, None, None, None)], "id string, x1 int, y1 int, x2 int, y2 int"
    )
    groups = {half: {"x": f"x{half}", "y": f"y{half}"} for half in (1, 2)}
    assert collect_sorted_values(unpivot_groups(wide_df, ["id"], "half", groups)) == [
        ("a", 1, 5, None),
        ("a", 2, None, None),
    ]


def test_pivot_returns_null_for_missing_attribute(spark):
    long_df = spark.createDataFrame(
        [("r", 1, "Sales", 5), ("r", 1, "Other", 6)], DUPLICATES_SCHEMA
    )
    columns = pivot_aggregates("code", "figure", {"sales": "Sales", "cash": "Cash"})
    assert collect_sorted_values(
        aggregate(long_df, ["report"], *columns, "count(*)")
    ) == [("r", 5, None, 2)]


def test_histogram_includes_empty_bins(spark):
    counts_df = spark.createDataFrame([(2, 4), (2, 1)], "bin int, n bigint")
    assert collect_sorted_values(histogram(counts_df, "bin", "n", 3)) == [
        (1, 0),
        (2, 5),
        (3, 0),
    ]


def test_latest_per_key_preserves_nulls_and_keys_missing_from_later_releases(spark):
    df = spark.createDataFrame(
        [
            ("kept", 1, 10, 1),
            ("kept", 1, 10, 1),
            ("kept", 2, 11, None),
            ("dropped", 1, 5, 2),
        ],
        RELEASES_SCHEMA,
    )
    expected = [("dropped", 1, 5, 2), ("kept", 2, 11, None)]
    assert collect_sorted_values(latest_per_key(df, ["unit"], ["release"])) == expected

    result = latest_with_aggregates(
        df, ["unit"], ["release"], "collect_set(release) AS releases"
    )
    assert collect_sorted_values(result.drop("releases")) == expected
    assert collect_sorted_values(result, "unit", "sort_array(releases)") == [
        ("dropped", [1]),
        ("kept", [1, 2]),
    ]


def test_change_detection_skips_missing_releases_and_is_null_safe(spark):
    df = spark.createDataFrame(
        [
            ("a", 1, 10, None),
            ("a", 3, 11, None),
            ("a", 4, 10, 2),
            ("a", 5, 10, 2),
            ("b", 4, 1, 1),
        ],
        RELEASES_SCHEMA,
    )
    changes_df = detect_value_changes(df, ["unit"], "release", ["sales", "staff"])
    columns = ["previous_release", "release", "attribute", "previous_value", "value"]
    assert collect_sorted_values(changes_df, *columns) == [
        (1, 3, "sales", 10, 11),
        (3, 4, "sales", 11, 10),
        (3, 4, "staff", None, 2),
    ]


def test_matches_only_units_with_values_in_both_periods(spark):
    panel_df = spark.createDataFrame(
        [
            *[("stays", 2, 10, 0), ("stays", 3, 12, 0)],
            *[("skips a period", 1, 50, 0), ("skips a period", 3, 70, 0)],
            *[("goes silent", 2, 30, 0), ("goes silent", 3, None, 0)],
        ],
        RELEASES_SCHEMA,
    )
    lagged_df = with_lagged_values(
        panel_df, ["unit"], "release", {"before": ("sales", 1)}
    )
    measures = [
        "sum(sales)",
        matched_count("sales", "before"),
        *matched_sums("sales", "before"),
    ]
    assert collect_sorted_values(lagged_df.filter("release = 3"), *measures) == [
        (82, 1, 12, 10)
    ]


def test_resolves_duplicates_within_latest_release(spark):
    df = spark.createDataFrame(
        [
            ("r", 1, "Only before", 1),
            ("r", 1, "Once", 70),
            ("r", 2, "Once", 75),
            *[("r", 2, "Agreeing", 50)] * 2,
            *[("r", 2, "Disagreeing", 0), ("r", 2, "Disagreeing", 9)],
        ],
        DUPLICATES_SCHEMA,
    )
    aggregated_df = aggregate(
        eav.filter_latest_release(df, "report", "release"),
        ["code"],
        *eav.duplicate_aggregates("figure"),
    )
    assert collect_sorted_values(
        eav.resolve_duplicates(aggregated_df), "code", "value", "resolution"
    ) == [
        ("Agreeing", 50, "identical_copies"),
        ("Disagreeing", None, "conflict"),
        ("Once", 75, "single"),
    ]


def test_diff_releases_detects_added_removed_and_changed_values(spark):
    df = spark.createDataFrame(
        [
            *[("r", release, "Same", 1) for release in (1, 4, 6)],
            *[("r", 1, "Returns", 2), ("r", 6, "Returns", 2)],
            *[("r", 1, "Doubt", 3), ("r", 4, "Doubt", 3), ("r", 4, "Doubt", 4)],
            *[("r", 6, "Doubt", 5), ("r", 6, "Doubt", 6)],
            ("single release", 4, "Same", 1),
        ],
        DUPLICATES_SCHEMA,
    )
    assert collect_sorted_values(
        eav.diff_releases(df, "report", "code", "figure", "release")
    ) == [
        ("r", "Doubt", 1, 4, "changed", 3, None),
        ("r", "Returns", 1, 4, "removed", 2, None),
        ("r", "Returns", 4, 6, "added", None, 2),
    ]


@pytest.mark.parametrize("tasks_per_core", [2, 6])
def test_diff_releases_scales_partitions_with_row_count(
    spark, monkeypatch, tasks_per_core
):
    monkeypatch.setattr("firmtrail.operators.frames.TASK_ROWS", 100, raising=False)
    n_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    df = spark.range(100 * n_tasks).selectExpr(
        "string(id DIV 1000000) AS report",
        "id % 2 AS release",
        "id DIV 2 AS code",
        "id AS figure",
    )
    diff_df = eav.diff_releases(df, "report", "code", "figure", "release")
    assert f", {n_tasks}), REPARTITION_BY_NUM" in get_final_plan(diff_df)
    assert collect_sorted_values(diff_df) == [
        ("0", code, 0, 1, "changed", 2 * code, 2 * code + 1)
        for code in range(50 * n_tasks)
    ]
