"""The lake's conversion log: one row per snapshot, with its row counts and Parquet path."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtrail.functions.calendar import timestamp_literal, utc_now
from firmtrail.functions.parsing import format_utc_timestamp
from firmtrail.functions.text import case_when
from firmtrail.operators.frames import aggregate, union_all
from firmtrail.sources.tables import SCHEMAS, SNAPSHOT_KEY

# Bump this when the conversion logic changes, so that every snapshot is reprocessed.
CONVERTER_VERSION = "1"

SCHEMA = (
    f"{SCHEMAS['conversion_log']}, table_name string, local_path string, header array<string>,"
    " header_mapping string, replaced_paths array<string>, merge_action string"
)


def filter_up_to_date(log: DataFrame, header_names: Mapping[str, str]) -> DataFrame:
    """Return the entries written with the current converter version and header mapping."""
    same_mapping = f"header_mapping <=> {_header_mapping_hash(header_names)}"
    return log.filter(f"converter_version = '{CONVERTER_VERSION}' AND {same_mapping}")


def build_log_entries(
    snapshots: DataFrame, written_rows: DataFrame, header_names: Mapping[str, str]
) -> DataFrame:
    """Build log entries for newly converted snapshots, counting rows read back from the lake."""
    join_keys = [*SNAPSHOT_KEY, "parquet_path"]
    return snapshots.join(
        aggregate(written_rows, join_keys, "count(*) AS n_kept"), join_keys, "left"
    ).selectExpr(
        *join_keys,
        "sha256",
        f"'{CONVERTER_VERSION}' AS converter_version",
        "string(n_records) AS rows_total",
        "string(coalesce(n_kept, 0)) AS rows_kept",
        "string(n_records - coalesce(n_kept, 0)) AS rows_dropped",
        f"{format_utc_timestamp(timestamp_literal(utc_now()))} AS converted_at_utc",
        "table_name",
        "local_path",
        "header",
        f"{_header_mapping_hash(header_names)} AS header_mapping",
    )


def upsert(log: DataFrame, entries: DataFrame | None) -> DataFrame:
    """Upsert the entries into the log by snapshot and set `merge_action` on every row.

    `replaced_paths` tracks the paths of a snapshot's superseded rows so readers can exclude them.
    """
    if entries is None:
        return log.withColumn("merge_action", F.lit("unchanged"))
    old = log.selectExpr("struct(*) AS old")
    new = union_all([log.filter("false"), entries]).selectExpr("struct(*) AS new")
    join_condition = F.expr(
        "old.source_name = new.source_name AND old.snapshot_id = new.snapshot_id"
        " AND (old.table_name IS NULL OR old.table_name = new.table_name)"
    )
    action = case_when(
        {"unchanged": "new IS NULL", "inserted": "old IS NULL"}, "replaced"
    )
    replaced_paths = (
        "array_append(coalesce(old.replaced_paths, array()), old.parquet_path)"
    )
    return (
        old.join(new, join_condition, "full")
        .selectExpr("old", "coalesce(new, old) AS entry", f"{action} AS action")
        .selectExpr(
            "entry.* EXCEPT (replaced_paths, merge_action)",
            f"if(action = 'replaced', {replaced_paths}, old.replaced_paths) AS replaced_paths",
            "action AS merge_action",
        )
    )


def _header_mapping_hash(header_names: Mapping[str, str]) -> str:
    digest = hashlib.sha256(
        json.dumps(sorted(header_names.items())).encode()
    ).hexdigest()
    return f"'{digest}'" if header_names else "string(NULL)"
