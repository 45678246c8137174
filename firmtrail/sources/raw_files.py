"""Verify the raw store against its manifest, and validate and read its files.

A stored file is a row with either inline `content` or a `file_uri`. Content is hashed where it is
read, so only narrow rows are joined afterwards. This module parses inline files, distributed evenly
across tasks; `large_files` parses files referenced by URI.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from firmtrail.functions.text import all_not_null, case_when, literal
from firmtrail.operators.frames import aggregate, union_all
from firmtrail.operators.joins import lookup_join
from firmtrail.sources import delimited
from firmtrail.sources.families import (
    FAMILY_BY_NAME,
    family_name_expr,
    family_case_expr,
)
from firmtrail.sources.files import with_size_and_hash
from firmtrail.sources.manifest import typed_manifest
from firmtrail.sources.records import File, describe_files, read_records
from firmtrail.sources.tables import FILE_LINEAGE, SNAPSHOT_KEY

VALIDATION_RESULT_SCHEMA = "file_status string, header array<string>, n_records bigint"
DELIMITER = family_case_expr(lambda family: literal(family.delimiter))


def is_archive(path: str) -> str:
    """Return a SQL predicate that identifies zip archives by file extension."""
    return f"endswith(lower({path}), '.zip')"


def verify_store(manifest: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Return one row per manifest entry and integrity problem, or no rows if the store is valid.

    Only the first of 'missing', 'size_mismatch' and 'hash_mismatch' that applies is reported.
    Independently, each entry after the first with the same source and hash is 'duplicate_content'.
    """
    actual_files = with_size_and_hash(stored_files).selectExpr(
        "local_path", "size_bytes AS actual_size_bytes", "sha256 AS actual_sha256"
    )
    content_key = ["source_name", "sha256"]
    first_entries = aggregate(manifest, content_key, "min(local_path) AS first_path")
    duplicate_check = case_when({"duplicate_content": "first_path < local_path"})
    integrity_check = case_when(
        {
            "missing": "actual_size_bytes IS NULL",
            "size_mismatch": "string(actual_size_bytes) <> size_bytes",
            "hash_mismatch": "actual_sha256 <> sha256",
        }
    )
    problems = f"explode(array_compact(array({duplicate_check}, {integrity_check}))) AS problem"
    return (
        lookup_join(manifest, first_entries, content_key)
        .join(actual_files, "local_path", "left")
        .selectExpr("local_path", problems, "source_name", "actual_size_bytes")
    )


def manifest_entries(manifest: DataFrame) -> DataFrame:
    """Return the typed manifest with `family` and `is_usable` columns.

    An entry is usable if it has a family, a snapshot id and a retrieval time, and its `local_path`
    sorts last among the entries for its snapshot.
    """
    entries = typed_manifest(manifest).selectExpr(
        "*", f"{family_name_expr()} AS family"
    )
    last_paths = aggregate(entries, SNAPSHOT_KEY, "max(local_path) AS last_path")
    is_usable = f"{all_not_null(['family', 'retrieved_at'])} AND local_path <=> last_path AS is_usable"
    return lookup_join(entries, last_paths, SNAPSHOT_KEY).selectExpr(
        *entries.columns, is_usable
    )


def check_contents(
    entries: DataFrame,
    stored_files: DataFrame,
    header_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Validate each usable entry that has inline `content`, keying the results by `local_path`."""
    files = _with_content(entries.filter("is_usable"), stored_files, "sha256")
    hashed = files.selectExpr("*", "sha2(content, 256) = sha256 AS is_intact")
    return describe_files(
        hashed,
        partial(_validate_file, header_names),
        ["local_path"],
        VALIDATION_RESULT_SCHEMA,
    )


def locate_files(entries: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Return the usable entries whose `file_uri` exists, with lineage and an `is_intact` flag."""
    usable_entries = entries.filter("is_usable").withColumnRenamed(
        "sha256", "file_sha256"
    )
    files = usable_entries.select("local_path", *FILE_LINEAGE).join(
        stored_files.select("local_path", "file_uri", "file_bytes"), "local_path"
    )
    existing_files = with_size_and_hash(files).filter("sha256 IS NOT NULL")
    return existing_files.selectExpr(
        *files.columns, "sha256 <=> file_sha256 AS is_intact"
    )


def audit_files(entries: DataFrame, *validation_results: DataFrame) -> DataFrame:
    """Add `file_status` to `manifest_entries`, plus `header` and `n_records` for 'ok' files.

    Other files get the first status that applies: 'bad_entry', 'missing', 'damaged' (hash mismatch),
    'bad_archive' or 'bad_csv'. Failures are returned rather than raised, so an invalid file does
    not block the others.
    """
    return entries.join(union_all(validation_results), "local_path", "left").selectExpr(
        *entries.columns,
        "coalesce(file_status, if(is_usable, 'missing', 'bad_entry')) AS file_status",
        "header",
        "n_records",
    )


def plan_reads_by_family(valid_files: DataFrame) -> list[Row]:
    """Return a read plan (file count and path range) for each family with 'ok' files in an audit."""
    read_plans = aggregate(
        valid_files,
        ["family"],
        "count(*) AS n_files",
        "min(local_path) AS first_path",
        "max(local_path) AS last_path",
    )
    return read_plans.take(len(FAMILY_BY_NAME))


def read_stored_records(
    valid_files: DataFrame,
    read_plan: Row,
    stored_files: DataFrame,
    header_names: Mapping[str, str],
) -> DataFrame:
    """Read one family's 'ok' files as string columns with lineage, before privacy filtering."""
    entries = valid_files.withColumnRenamed("sha256", "file_sha256")
    # Predicate pushdown lets the scan skip row groups that contain only other families.
    in_range = stored_files.filter(
        F.col("local_path").between(read_plan.first_path, read_plan.last_path)
    )
    files = _with_content(entries, in_range, *FILE_LINEAGE)
    fields = FAMILY_BY_NAME[read_plan.family].fields
    records = read_records(
        files, _read, FILE_LINEAGE, fields, header_names, share_out=True
    )
    return records.withColumnRenamed("record_number", "source_row")


def _with_content(
    entries: DataFrame, stored_files: DataFrame, *columns: str
) -> DataFrame:
    files = stored_files.join(entries, "local_path").selectExpr(
        "local_path",
        *columns,
        "content",
        f"{is_archive('local_path')} AS is_archive",
        f"{DELIMITER} AS delimiter",
    )
    return files.hint("rebalance", "local_path")


def _validate_file(header_names: Mapping[str, str] | None, file: File) -> File:
    if not file["is_intact"]:
        return {"file_status": "damaged"}
    return delimited.validate_file(_read(file), header_names)


def _read(file: File) -> Iterator[pa.Table]:
    return delimited.read_file(
        io.BytesIO(file["content"]), file["is_archive"], file["delimiter"]
    )
