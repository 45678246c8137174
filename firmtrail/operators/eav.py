"""Operators for entity-attribute-value (EAV) releases, each of which may contain duplicates.

The data can be arbitrarily skewed by entity, so these operators avoid per-entity windows. Releases
are found by aggregation and joined back, and the rows are then grouped by attribute as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from firmtrail.functions.measures import value_if
from firmtrail.functions.text import all_not_null, case_when
from firmtrail.operators.frames import (
    aggregate,
    collect_aggregates,
    estimate_task_count,
)
from firmtrail.operators.joins import lookup_join
from firmtrail.storage.scratch import materialize

RESOLUTIONS = ("single", "identical_copies", "conflict")


def filter_latest_release(df: DataFrame, entity: str, release: str) -> DataFrame:
    """Keep the rows of each entity's latest release; attributes only in older ones are dropped."""
    latest_releases = aggregate(df, [entity], f"max({release}) AS {release}")
    return lookup_join(df, latest_releases, [entity, release], "left_semi")


def duplicate_aggregates(value: str) -> list[str]:
    """Return the count, min and max expressions used to detect conflicting duplicates."""
    return [
        "count(*) AS n_rows",
        f"min({value}) AS min_value",
        f"max({value}) AS max_value",
    ]


def merge_duplicate_aggregates() -> list[str]:
    """Return expressions that merge partial `duplicate_aggregates` results."""
    return [
        "sum(n_rows) AS n_rows",
        "min(min_value) AS min_value",
        "max(max_value) AS max_value",
    ]


def resolve_duplicates(duplicate_stats: DataFrame) -> DataFrame:
    """Add `value` and `resolution` to `duplicate_aggregates` output; conflicts get a null value."""
    single, identical, conflict = RESOLUTIONS
    all_equal = "min_value = max_value"
    resolution = case_when(
        {single: "n_rows = 1", identical: all_equal}, otherwise=conflict
    )
    return duplicate_stats.selectExpr(
        "*",
        f"{value_if('min_value', all_equal)} AS value",
        f"{resolution} AS resolution",
    )


def diff_releases(
    df: DataFrame, entity: str, attribute: str, value: str, release: str
) -> DataFrame:
    """Find attributes 'added', 'removed' or 'changed' between an entity's consecutive releases.

    Returns the entity, the attribute, `previous_<release>`, the release, `change_kind`,
    `previous_value` and `value`. Conflicting duplicates are treated as null.

    Rows are first repartitioned by entity and attribute to a fixed target size, then aggregated
    into a release-to-value map per entity and attribute. The number of releases bounds each map.
    """
    df = df.filter(all_not_null([entity, release])).select(
        entity, attribute, release, value
    )
    sorted_releases = f"sort_array(collect_set({release})) AS _releases"
    entity_releases = materialize(
        aggregate(
            aggregate(df, [entity, release], "count(*) AS _n_rows"),
            [entity],
            sorted_releases,
            "sum(_n_rows) AS _n_rows",
        )
    )
    n_rows = collect_aggregates(
        entity_releases, n_rows="coalesce(sum(_n_rows), 0)"
    ).n_rows
    repartitioned = df.repartition(
        estimate_task_count(df.sparkSession, n_rows), entity, attribute
    )
    resolved_value = value_if(f"min({value})", f"min({value}) = max({value})")
    histories = aggregate(
        aggregate(
            repartitioned, [entity, attribute, release], f"{resolved_value} AS _value"
        ),
        [entity, attribute],
        f"map_from_entries(collect_list(struct({release}, _value))) AS _values",
    )
    in_previous = "map_contains_key(_values, _from)"
    in_current = "map_contains_key(_values, _to)"
    release_pairs = "arrays_zip(_releases, slice(_releases, 2, size(_releases)))"
    kind = case_when(
        {"added": f"NOT {in_previous}", "removed": f"NOT {in_current}"}, "changed"
    )
    compared = (
        lookup_join(histories, entity_releases.drop("_n_rows"), [entity], "inner")
        .selectExpr(
            entity, attribute, "_values", f"inline({release_pairs}) AS (_from, _to)"
        )
        .filter(f"_to IS NOT NULL AND ({in_previous} OR {in_current})")
        .selectExpr(
            entity,
            attribute,
            f"_from AS previous_{release}",
            f"_to AS {release}",
            f"{kind} AS change_kind",
            "_values[_from] AS previous_value",
            "_values[_to] AS value",
        )
    )
    return compared.filter(
        "change_kind <> 'changed' OR previous_value IS DISTINCT FROM value"
    )
