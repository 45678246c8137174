"""Typed views of the metadata tables: the manifest, conversion log and snapshot catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firmtrail.functions.parsing import COUNT, ISO_DATE, UTC_TIME
from firmtrail.functions.text import empty_to_null
from firmtrail.operators.frames import union_all
from firmtrail.operators.quarantine import FieldRule, optional_field, get_rejected_rows
from firmtrail.sources.tables import SNAPSHOT_KEY

# Files are stored at raw/<source_name>/<snapshot_id>/<file name>.
SNAPSHOT_ID_IN_PATH = empty_to_null("split_part(local_path, '/', 3)")
ROW_COUNTS = ("rows_total", "rows_kept", "rows_dropped")

MANIFEST_RULES = (
    FieldRule("local_path", part=SNAPSHOT_ID_IN_PATH),
    FieldRule("retrieved_at_utc", UTC_TIME),
    optional_field("last_modified_utc", UTC_TIME),
    optional_field("cutoff_date", ISO_DATE),
    FieldRule("size_bytes", COUNT),
    optional_field("content_length", COUNT),
)
CONVERSION_LOG_RULES = (
    *(FieldRule(column, COUNT) for column in ROW_COUNTS),
    FieldRule("converted_at_utc", UTC_TIME),
)


def typed_manifest(manifest: DataFrame) -> DataFrame:
    """Parse the manifest's snapshot ids, timestamps, dates and sizes; malformed values become null."""
    return manifest.selectExpr(
        "local_path",
        "source_name",
        "url",
        f"{SNAPSHOT_ID_IN_PATH} AS snapshot_id",
        f"{UTC_TIME.parse('retrieved_at_utc')} AS retrieved_at",
        f"{UTC_TIME.parse('last_modified_utc')} AS publisher_last_modified_at",
        f"{ISO_DATE.parse('cutoff_date')} AS cutoff_date",
        f"{COUNT.parse('size_bytes')} AS size_bytes",
        "sha256",
    )


def row_count_exprs() -> list[str]:
    """Return SQL expressions that parse the conversion log's three row counts as numbers."""
    return [f"{COUNT.parse(column)} AS {column}" for column in ROW_COUNTS]


def snapshot_catalogue(manifest: DataFrame, conversion_log: DataFrame) -> DataFrame:
    """Return every stored snapshot with its conversion counts, joined on snapshot key and hash."""
    join_key = [*SNAPSHOT_KEY, "sha256"]
    conversions = conversion_log.selectExpr(
        *join_key,
        *row_count_exprs(),
        f"{UTC_TIME.parse('converted_at_utc')} AS converted_at",
        "true AS is_converted",
    )
    snapshots = typed_manifest(manifest)
    return snapshots.join(conversions, join_key, "left").selectExpr(
        *snapshots.columns,
        "left(sha256, 12) AS sha256_short",
        *ROW_COUNTS,
        "converted_at",
        "is_converted IS TRUE AS is_converted",
    )


def find_malformed_values(manifest: DataFrame, conversion_log: DataFrame) -> DataFrame:
    """Return the metadata values that fail to parse and so appear as null in the catalogue."""
    manifest_errors = get_rejected_rows(manifest, MANIFEST_RULES).selectExpr(
        "'manifest' AS table_name",
        "source_name",
        "local_path AS entry",
        "inline(faults)",
    )
    log_errors = get_rejected_rows(conversion_log, CONVERSION_LOG_RULES).selectExpr(
        "'conversion_log' AS table_name",
        "source_name",
        "snapshot_id AS entry",
        "inline(faults)",
    )
    return union_all([manifest_errors, log_errors])
