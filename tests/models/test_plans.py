"""Test the physical plan properties needed to scale on a cluster, including skew handling."""

import re

import pytest

from firmtrail.catalog import QUERIES
from firmtrail.operators.eav import filter_latest_release
from firmtrail.operators.frames import aggregate
from firmtrail.operators.joins import broadcast_if_small, lookup_join
from firmtrail.operators.latest import latest_per_key
from firmtrail.sources.families import FAMILIES
from firmtrail.storage.scratch import materialize
from tests.support.compare import assert_matches_definition, get_final_plan

# Make Spark plan and partition tables of a few thousand rows as if they were large.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.files.maxPartitionBytes": "64k",
}
CORE_QUERIES = [
    "company_quarter_facts",
    "annual_fundamentals",
    "sector_region_quarter",
    "report_link_coverage",
    "element_restatements",
    "growth_by_vintage",
    "turnover_ratio_histogram",
]


@pytest.fixture
def hot_rows(spark, settings):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    settings(LARGE_INPUT_CONF)
    df = spark.range(60_000, numPartitions=8)
    return df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "1 AS release", "md5(string(id)) AS value"
    )


@pytest.mark.parametrize("name", CORE_QUERIES)
def test_queries_are_correct_and_avoid_cross_joins_without_auto_broadcast(
    spark, sample_dir, settings, name
):
    settings(LARGE_INPUT_CONF)
    result = QUERIES[name](spark, sample_dir)
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", get_final_plan(result))
    assert_matches_definition(result, sample_dir, name)


def test_lookup_join_on_aggregate_uses_skew_join(hot_rows):
    counts_df = aggregate(hot_rows, ["key"], "count(*) AS n")
    assert "skew=true" in get_final_plan(lookup_join(hot_rows, counts_df, ["key"]))


def test_filter_latest_release_uses_skew_join(hot_rows):
    plan = get_final_plan(filter_latest_release(hot_rows, "key", "release"))
    assert "skew=true" in plan
    assert "Window" not in plan


def test_latest_per_key_deduplicates_before_shuffle(hot_rows):
    plan = get_final_plan(latest_per_key(hot_rows, ["key"], ["value"]))
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_company_search_limits_to_top_matches_before_shuffle(spark, sample_dir):
    plan = get_final_plan(
        QUERIES["company_search"](spark, sample_dir, ["vär", "tor%cargo"])
    )
    assert re.search(r"WindowGroupLimit \[term[^\n]*50, Partial", plan)


@pytest.mark.parametrize(
    ("limit_bytes", "join"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_table_is_broadcast_only_below_size_limit(spark, hot_rows, limit_bytes, join):
    lookup_df = broadcast_if_small(spark.range(10).toDF("key"), limit_bytes)
    assert join in get_final_plan(hot_rows.join(lookup_df, "key"))


def test_growth_mart_prunes_scans_and_pushes_down_filters(spark, sample_dir, settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.debug.maxToStringFields": "200",
        }
    )
    scans = re.findall(
        "FileScan.*",
        get_final_plan(QUERIES["sector_region_quarter"](spark, sample_dir)),
    )
    assert not [
        scan
        for scan in scans
        if re.search("register_rows|taxpayer_name|file_sha256", scan)
    ]
    for scan in (scan for scan in scans if "tax_rows" in scan):
        assert re.search(r"PushedFilters: .*Not\(In\(taxpayer_type", scan)


def test_data_quality_ledger_scans_each_source_at_most_twice(
    spark, sample_dir, settings, monkeypatch
):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_final_plan(df))
        return materialize(df)

    monkeypatch.setattr(
        "firmtrail.plans.models.materialize", capture_plan_and_materialize
    )
    plans.append(get_final_plan(QUERIES["data_quality_ledger"](spark, sample_dir)))
    # These counts exclude the small job that lists the register snapshots.
    for family in FAMILIES:
        assert len(re.findall(f"FileScan.*{family.table}", "".join(plans))) in (1, 2)


def test_element_rows_are_aggregated_before_shuffle(spark, sample_dir, settings):
    settings(LARGE_INPUT_CONF)
    stages = get_final_plan(QUERIES["element_values"](spark, sample_dir)).split(
        "Exchange"
    )
    scan_stages = [
        stage.partition("FileScan")[0] for stage in stages if "FileScan" in stage
    ]
    assert ["Aggregate" in stage for stage in scan_stages] == [True, True]


def test_superseded_element_rows_are_filtered_before_sort(spark, messy_dir, settings):
    settings(LARGE_INPUT_CONF)
    result = QUERIES["element_values"](spark, messy_dir)
    stages = get_final_plan(result).split("Exchange")
    scan_stage = next(stage for stage in stages if "FileScan" in stage)
    assert re.search(
        r"Aggregate.*BroadcastHashJoin[^\n]*LeftSemi.*FileScan", scan_stage, re.DOTALL
    )
    assert_matches_definition(result, messy_dir, "element_values")


def test_sector_lookup_adds_no_shuffle(spark, sample_dir):
    assert (
        get_final_plan(QUERIES["release_attributes"](spark, sample_dir)).count(
            "ShuffleQuery"
        )
        == 1
    )


def test_quarter_facts_join_both_attribute_types_with_single_union(spark, sample_dir):
    assert (
        get_final_plan(QUERIES["company_quarter_facts"](spark, sample_dir)).count(
            "Union"
        )
        == 1
    )
