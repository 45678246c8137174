"""Test correctness and partition balance when one hot key holds a third of the rows."""

import pytest

from firmtrail.llm.hot_groups import (
    MAX_HOT_KEYS,
    find_hot_keys,
    salted_left_join,
    with_group_min_id,
)
from tests.support.compare import collect_sorted_values

N_ROWS = 90_000
N_HOT = N_ROWS // 3


@pytest.fixture
def rows(spark, settings):
    """Build one hot group followed by two-row groups, each keyed by its minimum ID."""
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    ids_df = spark.range(N_ROWS, numPartitions=2)
    return ids_df.selectExpr("id", f"if(id < {N_HOT}, 0, id - id % 2) AS name")


def assert_correct_and_balanced(result_df):
    pdf = (
        result_df.selectExpr("*", "spark_partition_id() AS task").toArrow().to_pandas()
    )
    assert sorted(pdf["id"]) == list(range(N_ROWS))
    assert (pdf["smallest"] == pdf["name"]).all()
    assert pdf[pdf["name"] == 0]["task"].value_counts().max() < N_HOT / 4


def test_salted_left_join_handles_skew(rows):
    counts_df = rows.groupBy("name").count()
    lookup_df = counts_df.selectExpr("name", "name AS smallest")
    hot_keys_df = find_hot_keys(counts_df, N_ROWS)
    assert_correct_and_balanced(
        salted_left_join(rows, lookup_df, ["name"], hot_keys_df, "id")
    )


def test_group_min_id_handles_skew(rows):
    assert_correct_and_balanced(with_group_min_id(rows, "name", "id", N_ROWS))


def test_threshold_scales_with_row_count_to_limit_hot_keys(spark):
    counts_df = spark.createDataFrame(
        [(1, 1_000), (2, 5_000), (3, 5_001)], "name int, count bigint"
    )
    assert collect_sorted_values(find_hot_keys(counts_df, 20_000), "name") == [
        (2,),
        (3,),
    ]
    assert collect_sorted_values(
        find_hot_keys(counts_df, 5_000 * MAX_HOT_KEYS), "name"
    ) == [(3,)]
