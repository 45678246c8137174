"""Versioned groups of Parquet tables with atomic commits.

A writer writes its tables to a new folder, then adds one commit log entry recording each table's
location. Readers use the latest entry, so they see all of a transaction or none of it, and never
read a failed writer's uncommitted files. Files are never overwritten or deleted; `unused_folders`
lists the folders that the storage's retention policy can safely remove.
"""

from __future__ import annotations

import dataclasses
import itertools
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmtrail.storage.folder import Folder, JsonLog

PARTITION_COLUMN = "part"
FOLD_EVERY = 8
PARQUET_OPTIONS = {
    "compression": "zstd",
    # A row may contain a whole file, so don't wait the default 100 rows to check the page size.
    "parquet.page.size.row.check.min": "1",
}


class ConcurrentWriteError(RuntimeError):
    """Another writer is writing to the same tables or has committed a conflicting change."""


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognises as empty."""
    return spark.sql(f"SELECT inline(cast(array() AS array<struct<{schema}>>))").filter(
        "false"
    )


def get_partition_values(df: DataFrame, partition_expr: str) -> list[str]:
    """Collect the distinct partition values. These are periods, such as years, so there are few."""
    return df.selectExpr(f"collect_set(string({partition_expr}))").first()[0]


@dataclasses.dataclass(frozen=True)
class Version:
    """An immutable view of the tables as of one commit. It remains readable after later commits."""

    spark: SparkSession
    root: str
    number: int
    tables: Mapping[str, Mapping[str, Any]]
    notes: Mapping[str, Any]

    def folders(self, name: str, parts: Collection[str] | None = None) -> list[str]:
        """Return a table's folders relative to the root, optionally filtered by partition."""
        folders = self.tables[name]["folders"] if name in self.tables else []
        if parts is None:
            return folders
        return [
            folder
            for folder in folders
            if folder.rpartition(f"/{PARTITION_COLUMN}=")[2] in parts
        ]

    def read(
        self, name: str, schema: str | None = None, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table. With a schema, columns resolve by name and a missing table is empty."""
        if name not in self.tables:
            if schema is None:
                raise LookupError(f"No table {name} has been committed in {self.root}.")
            return empty_table(self.spark, schema)
        stored_schema = StructType.fromJson(self.tables[name]["schema"])
        return self.read_folders(self.folders(name, parts), schema or stored_schema)

    def read_folders(
        self, folders: Sequence[str], schema: str | StructType
    ) -> DataFrame:
        """Read the given `folders` of a table."""
        paths = [f"{self.root}/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def get(self, name: str, parts: Collection[str] | None = None) -> DataFrame | None:
        """Like `read`, but return None if the table or the requested partitions do not exist."""
        return self.read(name, parts=parts) if self.folders(name, parts) else None


class Transaction:
    """Table writes staged on top of a base version, invisible to readers until `commit`.

    Each write returns the written rows, read back from storage. Threads may write to different
    tables concurrently.
    """

    def __init__(self, base: Version, commit_log: JsonLog):
        self.base = base
        self._pointers = commit_log
        self._folder = f"v{base.number + 1:08d}-{uuid.uuid4().hex[:8]}"
        self._tables = dict(base.tables)
        self._notes = dict(base.notes)

    def folder_of(self, name: str) -> str:
        """Return the table's output folder for this transaction, relative to the root."""
        return f"{self._folder}/{name}"

    def path_of(self, name: str) -> str:
        """Return `folder_of` as a full path."""
        return f"{self.base.root}/{self.folder_of(name)}"

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df`."""
        stored_df = self._write(name, df)
        return self._record(name, stored_df, [self.folder_of(name)])

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows. Partition columns only determine the folder layout and are not read back."""
        stored_df = self._write(name, df, partition_by)
        return self._record(
            name, stored_df, [*self.base.folders(name), self.folder_of(name)]
        )

    def accumulate(
        self,
        name: str,
        df: DataFrame,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append rows with tiered compaction, for tables that receive many small appends.

        Every `FOLD_EVERY` folders in one tier are compacted into one folder in the next, applying
        `merge` if given. After n appends, a table has O(log n) folders and each row has been
        rewritten O(log n) times.
        """
        n_appends = self.base.tables.get(name, {}).get("n_added", 0) + 1
        n_full_tiers = next(
            n for n in itertools.count() if n_appends % FOLD_EVERY ** (n + 1)
        )
        folders = self.base.folders(name)
        n_retained = len(folders) - n_full_tiers * (FOLD_EVERY - 1)
        if n_full_tiers:
            df = df.union(self.base.read_folders(folders[n_retained:], df.schema))
            df = merge(df) if merge else df.hint("rebalance")
        self._record(
            name, self._write(name, df), [*folders[:n_retained], self.folder_of(name)]
        )
        self._tables[name]["n_added"] = n_appends

    def add_plain_folder(self, name: str) -> str:
        """Return a root-relative folder for arbitrary files and mark it as permanently in use."""
        self._tables[name] = {
            "folders": [*self.base.folders(name), self.folder_of(name)]
        }
        return self.folder_of(name)

    def narrow_to(self, name: str, folders: Collection[str]) -> None:
        """Restrict the table's folders to those listed in `folders`."""
        retained = [
            folder for folder in self._tables[name]["folders"] if folder in folders
        ]
        self._tables[name] = {**self._tables[name], "folders": retained}

    def replace_parts(
        self, name: str, df: DataFrame, partition_expr: str, replaced: Collection[str]
    ) -> DataFrame:
        """Drop the `replaced` partitions and add `df`, partitioned by `partition_expr`.

        Other partitions are not rewritten, so cost scales with the update rather than the table.
        """
        stored_df = self._write(
            name,
            df.selectExpr("*", f"string({partition_expr}) AS {PARTITION_COLUMN}"),
            [PARTITION_COLUMN],
        )
        dropped = self.base.folders(name, replaced)
        retained = [
            folder for folder in self.base.folders(name) if folder not in dropped
        ]
        added = Folder(self.base.spark, self.base.root).matching(
            f"{self.folder_of(name)}/{PARTITION_COLUMN}=*"
        )
        return self._record(name, stored_df, retained + added)

    def keep(self, name: str, source_version: Version) -> DataFrame:
        """Reuse a table from an earlier version of the group without copying its files."""
        return self._record(
            name, source_version.read(name), source_version.folders(name)
        )

    def extend(self, name: str, source_version: Version, df: DataFrame) -> DataFrame:
        """Reuse a table as in `keep`, append `df` and return the full table."""
        schema = self._write(name, df).schema
        folders = [*source_version.folders(name), self.folder_of(name)]
        return self._record(name, source_version.read_folders(folders, schema), folders)

    def note(self, **notes: Any) -> None:
        """Record small metadata values, such as input offsets, to commit with the tables."""
        self._notes.update(notes)

    def commit(self, **notes: Any) -> Version:
        """Publish the new version, or raise if another writer has committed since `base`."""
        entry = {"tables": self._tables, "notes": self._notes | notes}
        if not self._pointers.claim(self.base.number + 1, entry):
            raise ConcurrentWriteError(
                f"{self.base.root} was changed by another writer."
            )
        return Version(self.base.spark, self.base.root, self.base.number + 1, **entry)

    def _write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        path = self.path_of(name)
        df.write.options(**PARQUET_OPTIONS).parquet(
            path, partitionBy=list(partition_by) or None
        )
        schema = StructType(
            [field for field in df.schema if field.name not in partition_by]
        )
        return self.base.spark.read.schema(schema).parquet(
            path, recursiveFileLookup=True
        )

    def _record(self, name: str, stored_df: DataFrame, folders: list[str]) -> DataFrame:
        self._tables[name] = {
            "folders": folders,
            "schema": stored_df.schema.jsonValue(),
        }
        return stored_df


class TableGroup:
    """Tables that are versioned together under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._pointers = JsonLog(spark, f"{self.root}/_versions")

    def current(self) -> Version:
        """Return the latest committed version, or an empty version 0 before the first commit."""
        version, entry = self._pointers.newest()
        return Version(
            self.spark,
            self.root,
            version,
            entry.get("tables", {}),
            entry.get("notes", {}),
        )

    def change(self, start_over: bool = False) -> Transaction:
        """Begin a transaction from the current tables, or from no tables if `start_over` is set."""
        base = self.current()
        if start_over:
            base = dataclasses.replace(base, tables={})
        return Transaction(base, self._pointers)

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List folders that no retained version references and no writer can still commit."""
        latest_version = self.current().number
        referenced = {
            folder
            for version in range(1, latest_version + 1)[-max(keep_versions, 1) :]
            for table in self._pointers.read(version)["tables"].values()
            for folder in table["folders"]
        }
        ancestors = {
            str(parent)
            for folder in referenced
            for parent in PurePosixPath(folder).parents
        }
        root = Folder(self.spark, self.root)

        def find_unused(folder: str) -> list[str]:
            if folder in ancestors:
                return [
                    path
                    for child in root.matching(f"{folder}/[^_]*")
                    for path in find_unused(child)
                ]
            return [] if folder in referenced else [f"{self.root}/{folder}"]

        candidates = [
            name
            for name in root.matching("v[0-9]*-*")
            if int(name[1:9]) <= latest_version
        ]
        return sorted(path for name in candidates for path in find_unused(name))
