"""Append-only snapshot store for source files, deduplicated by content hash."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmtrail.functions.measures import value_if
from firmtrail.functions.parsing import format_utc_timestamp
from firmtrail.functions.text import case_when, literal
from firmtrail.operators.frames import aggregate, union_all
from firmtrail.operators.joins import broadcast_if_small, lookup_join
from firmtrail.reporting import Report, count_failures
from firmtrail.session import run_concurrently
from firmtrail.sources.files import (
    copy_files,
    split_inline_and_uri_files,
    with_size_and_hash,
)
from firmtrail.sources.manifest import SNAPSHOT_ID_IN_PATH
from firmtrail.sources.tables import SCHEMAS
from firmtrail.storage.folder import Folder
from firmtrail.storage.scratch import materialize
from firmtrail.storage.tables import Transaction, TableGroup, Version

logger = logging.getLogger(__name__)

CONTENT_KEY = ("source_name", "sha256")
DOWNLOAD_KEY = ("source_name", "retrieved_at", "download_id")
ATTEMPT_SCHEMA = (
    "download_id bigint, source_name string, url string, file_name string,"
    " retrieved_at timestamp_ntz, last_modified_at timestamp_ntz, cutoff_date date,"
    " content_length bigint, size_bytes bigint, sha256 string, outcome string, local_path string"
)


class SnapshotStore:
    """Stored files, manifest and check log under one root folder. All three are append-only.

    `earlier` optionally supplies legacy tables with the same names that predate the store. They are
    included in reads and never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        earlier: Mapping[str, DataFrame] | None = None,
    ):
        self.tables = TableGroup(spark, root)
        self._earlier = earlier or {}

    def stored_files(self) -> DataFrame:
        """Return all snapshots by `local_path`, as ingested: inline `content` or a `file_uri`."""
        version = self.tables.current()
        stored_df = version.read("stored_files", SCHEMAS["stored_files"])
        if (paths_df := version.get("stored_paths")) is not None:
            uri_expr = (
                f"concat_ws('/', {literal(self._location())}, copy_path) AS file_uri"
            )
            stored_df = union_all(
                [stored_df, paths_df.selectExpr("local_path", uri_expr, "file_bytes")]
            )
        if (legacy_df := self._earlier.get("stored_files")) is None:
            return stored_df
        # An orphaned legacy file (not in any manifest) may share its path with a newer snapshot.
        orphans_df = legacy_df.select("local_path").join(
            stored_df, "local_path", "left_semi"
        )
        return union_all(
            [
                stored_df,
                legacy_df.join(
                    broadcast_if_small(orphans_df), "local_path", "left_anti"
                ),
            ]
        )

    def manifest(self) -> DataFrame:
        """Return one row per stored snapshot."""
        return self._read(self.tables.current(), "manifest")

    def check_log(self) -> DataFrame:
        """Return one row per complete download, whether its content was new or unchanged."""
        return self._read(self.tables.current(), "check_log")

    def attempts(self) -> DataFrame:
        """Return the metadata of all registered downloads, including incomplete ones."""
        return self.tables.current().read("attempts", ATTEMPT_SCHEMA)

    def register(self, downloads: DataFrame) -> Report:
        """Store new content and log all downloads in a single commit.

        A download has either inline `content`, or a `file_uri` and `file_bytes` with no size limit.
        The report contains each download's `outcome`, `sha256` and `local_path`, and counts
        incomplete downloads as failures. Idempotent: an already registered download keeps its
        outcome and adds no rows.
        """
        txn = self.tables.change()
        join_key = list(DOWNLOAD_KEY)
        inline_df, uri_df = split_inline_and_uri_files(downloads)
        # Hash inline content during the scan; hash URI files only if they are not yet registered.
        hashed_dfs = [] if inline_df is None else [fingerprint_downloads(inline_df)]
        if uri_df is not None:
            hashed_dfs.append(
                fingerprint_downloads(
                    uri_df.join(self.attempts(), join_key, "left_anti")
                )
            )
        unregistered_df = materialize(
            union_all(hashed_dfs).join(self.attempts(), join_key, "left_anti")
        )
        if not unregistered_df.isEmpty():
            manifest = self._read(txn.base, "manifest")
            attempts = materialize(classify_downloads(unregistered_df, manifest))
            new_df = attempts.filter("outcome = 'new'")
            logs = {
                "attempts": attempts.select(StructType.fromDDL(ATTEMPT_SCHEMA).names),
                "manifest": to_manifest_rows(new_df),
                "check_log": to_check_log_rows(attempts),
            }
            if uri_df is not None:
                logs["stored_paths"] = self._copied(
                    txn, new_df.filter("file_uri IS NOT NULL")
                )
            writes = [partial(txn.accumulate, *log) for log in logs.items()]
            if inline_df is not None:
                contents = inline_df.join(new_df, join_key).select(
                    "local_path", "content"
                )
                writes.append(partial(txn.append, "stored_files", contents))
            run_concurrently(self.tables.spark, call, writes)
            txn.commit()
        attempts = self.attempts().join(downloads, join_key, "left_semi")
        failures = count_failures(
            attempts, "Incomplete downloads", "outcome = 'incomplete'"
        )
        return Report(attempts, failures)

    def _copied(self, txn: Transaction, files: DataFrame) -> DataFrame:
        """Copy files into the store and return their paths relative to its root."""
        if n_files := files.filter("content_length IS NULL").count():
            logger.warning(
                "Files without a declared length, which may be cut short: %d", n_files
            )
        folder = txn.add_plain_folder("copies")
        return copy_files(files, f"{self._location()}/{folder}").selectExpr(
            "local_path",
            f"concat_ws('/', '{folder}', copy_name) AS copy_path",
            "file_bytes",
        )

    def _location(self) -> str:
        return Folder(self.tables.spark, self.tables.root).location

    def _read(self, version: Version, name: str) -> DataFrame:
        stored_df = version.read(name, SCHEMAS[name])
        return (
            union_all([stored_df, self._earlier[name]])
            if name in self._earlier
            else stored_df
        )


def fingerprint_downloads(downloads: DataFrame) -> DataFrame:
    """Replace each download's content with its size and hash, and add an `is_complete` flag."""
    is_complete = (
        "(coalesce(content_length, size_bytes) = size_bytes) IS TRUE AS is_complete"
    )
    return with_size_and_hash(downloads).selectExpr("*", is_complete)


def classify_downloads(fingerprints: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add `outcome` and `local_path`, as if each source's downloads were processed sequentially.

    The first complete download of content missing from the manifest is 'new'. Other complete
    downloads are 'unchanged' and point to the stored copy. To avoid sorting a whole source, the
    first download of each group is found by aggregation and joined back.
    """
    arrival_expr = "struct(retrieved_at, download_id, file_name)"
    occurrences = union_all(
        [
            fingerprints.filter("is_complete").selectExpr(
                *CONTENT_KEY, f"{arrival_expr} AS arrival"
            ),
            manifest.select(*CONTENT_KEY, "local_path"),
        ]
    )
    contents = materialize(
        aggregate(
            occurrences,
            CONTENT_KEY,
            "min(arrival) AS first",
            "max(local_path) AS local_path",
        ).filter("first IS NOT NULL")
    )
    paths_df = union_all(
        [
            _assign_snapshot_ids(contents.filter("local_path IS NULL"), manifest),
            contents.filter("local_path IS NOT NULL").drop("first"),
        ]
    )
    outcome_expr = case_when(
        {"incomplete": "NOT is_complete", "new": f"first = {arrival_expr}"}, "unchanged"
    )
    return lookup_join(fingerprints, paths_df, CONTENT_KEY).selectExpr(
        "* EXCEPT (is_complete, first, local_path)",
        f"{outcome_expr} AS outcome",
        f"{value_if('local_path', 'is_complete')} AS local_path",
    )


def to_manifest_rows(attempts: DataFrame) -> DataFrame:
    """Convert attempts to the all-string manifest schema."""
    return attempts.selectExpr(
        "local_path",
        "source_name",
        "url",
        f"{format_utc_timestamp('retrieved_at')} AS retrieved_at_utc",
        f"{format_utc_timestamp('last_modified_at')} AS last_modified_utc",
        "string(cutoff_date) AS cutoff_date",
        "string(size_bytes) AS size_bytes",
        "string(content_length) AS content_length",
        "sha256",
    )


def to_check_log_rows(attempts: DataFrame) -> DataFrame:
    """Convert complete attempts to the all-string check log schema."""
    return attempts.filter("outcome <> 'incomplete'").selectExpr(
        f"{format_utc_timestamp('retrieved_at')} AS checked_at_utc",
        "source_name",
        "url",
        "outcome AS check_result",
        "sha256",
        "string(size_bytes) AS size_bytes",
        "local_path",
    )


def _assign_snapshot_ids(contents: DataFrame, manifest: DataFrame) -> DataFrame:
    """Build paths from the first free snapshot id: date, timestamp, or timestamp plus download id."""
    timestamp_expr = f"replace({format_utc_timestamp('first.retrieved_at')}, ':', '')"
    existing_ids = manifest.selectExpr(
        "source_name", f"{SNAPSHOT_ID_IN_PATH} AS wanted"
    )
    assigned_df = contents.selectExpr(
        *CONTENT_KEY, "first", "string(NULL) AS snapshot_id"
    )
    for candidate_expr in (f"left({timestamp_expr}, 10)", timestamp_expr):
        assigned_df = _assign_ids_to_earliest(
            assigned_df.selectExpr("*", f"{candidate_expr} AS wanted"), existing_ids
        )
    id_expr = f"coalesce(snapshot_id, concat({timestamp_expr}, '-', first.download_id))"
    path_expr = (
        f"concat_ws('/', 'raw', source_name, {id_expr}, first.file_name) AS local_path"
    )
    return assigned_df.selectExpr(*CONTENT_KEY, "first", path_expr)


def _assign_ids_to_earliest(contents: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Assign each unused candidate id (`wanted`) to the earliest content without an id."""
    join_key = ["source_name", "wanted"]
    candidates = union_all([contents.filter("snapshot_id IS NULL"), existing_ids])
    earliest_expr = value_if("min(first)", "every(first IS NOT NULL)")
    id_expr = value_if("wanted", "first = winner")
    return lookup_join(
        contents,
        aggregate(candidates, join_key, f"{earliest_expr} AS winner"),
        join_key,
    ).selectExpr(
        *CONTENT_KEY, "first", f"coalesce(snapshot_id, {id_expr}) AS snapshot_id"
    )
