"""The data lake: stores every snapshot as compressed, string-typed Parquet with lineage columns.

Records dropped by the privacy filter are counted but never written. Each conversion adds one folder
per family and commits it together with the upserted conversion log, so snapshots become visible
atomically and an interrupted conversion can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from firmtrail.functions.measures import value_if
from firmtrail.functions.parsing import ISO_DATE
from firmtrail.functions.text import comma_separated, literal, is_in
from firmtrail.operators.frames import aggregate, collect_aggregates, union_all
from firmtrail.operators.joins import broadcast_if_small
from firmtrail.reporting import count_failures
from firmtrail.session import run_concurrently
from firmtrail.sources import conversion_log, large_files, raw_files
from firmtrail.sources.families import FAMILY_BY_NAME, Family, in_families
from firmtrail.sources.files import split_inline_and_uri_files
from firmtrail.sources.tables import SCHEMAS, SNAPSHOT_KEY, string_schema
from firmtrail.storage.scratch import materialize, temporary_folder
from firmtrail.storage.tables import (
    Transaction,
    TableGroup,
    Version,
    empty_table,
    get_partition_values,
)

# Columns beyond the source fields and lineage. Only files read by URI are numbered.
EXTRA_COLUMNS_SCHEMA = "extra_fields map<string,string>, file_number int, file_row bigint, parquet_path string"


class _FamilyWriteResult(NamedTuple):
    """One family's conversion result: one metadata row per snapshot, and the rows written."""

    family: Family
    snapshots: DataFrame
    kept: DataFrame


class Lake:
    """A data lake stored under a root folder.

    `earlier_log` seeds the log with conversions that predate this lake. `header_names` maps
    alternative or renamed source headers to canonical field names. The mapping is persisted and
    reused by later writers that do not provide one. The privacy filter depends on it, so changing
    it marks every snapshot for reprocessing.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        earlier_log: DataFrame | None = None,
        header_names: Mapping[str, str] | None = None,
    ):
        self.tables = TableGroup(spark, root)
        self._spark = spark
        self._earlier_log = earlier_log
        self._header_names = header_names

    def rows(self, family: Family, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Read all snapshots of a family as one DataFrame, matching columns by name.

        Columns added by a publisher are in the `extra_fields` map. Those listed in `extra_columns`
        are also returned as top-level columns, null for files that lack them.
        """
        version = self.tables.current()
        df = version.read(family.table, _row_schema(family))
        if len(version.folders(family.table)) > 1:
            replaced = self._log(version).selectExpr(
                *SNAPSHOT_KEY, "explode(replaced_paths) AS parquet_path"
            )
            current_rows = df.join(
                broadcast_if_small(replaced), replaced.columns, "left_anti"
            )
            df = current_rows.selectExpr(*df.columns)
        return df.withColumns(
            {name: F.col("extra_fields")[name] for name in extra_columns}
        )

    def rows_since(self, family: Family, watermark: str) -> DataFrame | None:
        """Read the rows added after `watermark`, the family's entry in an earlier `state()`.

        Returns None unless the changes only append snapshots dated after all previous ones.
        """
        version = self.tables.current()
        folders = version.folders(family.table)
        if watermark not in folders:
            return None
        is_new = f"parquet_path > {literal(watermark)}"
        snapshot_date = ISO_DATE.parse("left(snapshot_id, 10)")
        new_date = value_if(snapshot_date, is_new)
        old_date = value_if(snapshot_date, f"NOT {is_new}")
        changes = collect_aggregates(
            self._log(version).filter(f"table_name = '{family.table}'"),
            replaces=f"some({is_new} AND replaced_paths IS NOT NULL)",
            is_late=f"min({new_date}) <= max({old_date})",
        )
        if changes.replaces or changes.is_late:
            return None
        return version.read_folders(
            [folder for folder in folders if folder > watermark], _row_schema(family)
        )

    def last_kept_rows(self, snapshots: DataFrame) -> DataFrame:
        """Return the maximum `source_row` of each given non-empty snapshot as `last_kept_row`.

        Only the folders containing these snapshots are read (one per family and conversion).
        """
        version = self.tables.current()
        join_keys = [*SNAPSHOT_KEY, "parquet_path"]
        lake_entries = self._log(version).filter("table_name IS NOT NULL")
        entries = lake_entries.join(snapshots, list(SNAPSHOT_KEY), "left_semi")
        schema = f"{string_schema(*join_keys)}, source_row bigint"
        df = version.read_folders(get_partition_values(entries, "parquet_path"), schema)
        last_rows = aggregate(df, join_keys, "max(source_row) AS last_kept_row")
        return last_rows.join(entries, join_keys, "left_semi").drop("parquet_path")

    def conversion_log(self) -> DataFrame:
        """Return one row per source and snapshot, with the last conversion's `merge_action`."""
        return self._log(self.tables.current())

    def file_audit(self) -> DataFrame:
        """Return the files checked by the last conversion. Those not marked 'ok' were skipped."""
        return self.tables.current().read("file_audit")

    def state(self) -> dict[str, str]:
        """Return each family table's latest folder, which changes whenever its rows change."""
        version = self.tables.current()
        return {
            family.table: max(version.folders(family.table), default="")
            for family in FAMILY_BY_NAME.values()
        }

    def source_folders(self) -> dict[str, Family]:
        """Return the folders registered by `convert_folder`. Like the store, they hold raw data."""
        folders = self.tables.current().notes.get("source_folders", {})
        return {folder: FAMILY_BY_NAME[name] for folder, name in folders.items()}

    def folder_files(self) -> DataFrame | None:
        """Return the last recorded file listing of `source_folders`, including hashes."""
        return self.tables.current().get("folder_files")

    def convert(
        self,
        manifest: DataFrame,
        stored_files: DataFrame,
        *,
        families: Collection[Family] | None = None,
        sources: Collection[str] | None = None,
        force: bool = False,
        start_over: bool = False,
    ) -> int:
        """Convert stored snapshots that are new, changed or outdated, and return the count.

        `families` and `sources` filter the snapshots. `force` reprocesses converted snapshots, and
        `start_over` does a full refresh, discarding the existing lake and log.
        """
        transaction, header_names = self._begin(start_over)
        log = self._log(transaction.base)
        if start_over:
            log = log.filter("false")
        entries = raw_files.manifest_entries(manifest)
        if families is not None:
            entries = entries.filter(in_families(families))
        if sources is not None:
            entries = entries.filter(is_in("source_name", sources))
        if not force:
            up_to_date = conversion_log.filter_up_to_date(log, header_names)
            entries = entries.join(up_to_date, [*SNAPSHOT_KEY, "sha256"], "left_anti")
        inline_files, uri_files = split_inline_and_uri_files(stored_files)

        with temporary_folder(self._spark, "inflated") as temp_folder:
            validation_results, checked_files = [
                raw_files.check_contents(entries, inline_files, header_names)
            ], None
            if uri_files is not None:
                located_files = materialize(raw_files.locate_files(entries, uri_files))
                checked_files = large_files.check_files(
                    located_files.filter("is_intact"),
                    None,
                    temp_folder,
                    header_names=header_names,
                )
                validation_results.append(
                    _validation_results_by_path(located_files, checked_files)
                )
            audit = _write_audit(
                transaction, raw_files.audit_files(entries, *validation_results)
            )
            valid_files = audit.filter("file_status = 'ok'")

            def convert_family(plan: Row) -> _FamilyWriteResult:
                family = FAMILY_BY_NAME[plan.family]
                files = valid_files.filter(f"family = '{plan.family}'")
                records = [
                    raw_files.read_stored_records(
                        files, plan, inline_files, header_names
                    )
                ]
                if checked_files:
                    records.append(
                        checked_files.records(
                            family, header_names, in_families([family])
                        )
                    )
                return _FamilyWriteResult(
                    family, files, _write_rows(transaction, family, union_all(records))
                )

            read_plans = raw_files.plan_reads_by_family(valid_files)
            write_results = run_concurrently(self._spark, convert_family, read_plans)
        _commit(transaction, log, write_results, header_names)
        return sum(plan.n_files for plan in read_plans)

    def convert_folder(
        self,
        folder: str,
        family: Family,
        *,
        force: bool = False,
        range_bytes: int = large_files.RANGE_BYTES,
    ) -> DataFrame:
        """Register and convert files directly from `<folder>/<source>/<snapshot>/<file>`.

        A snapshot may span several files, ordered by name; one invalid file fails the snapshot.
        It is reprocessed whenever a file is added, modified or removed. Returns one row per
        pending file with its status and its total, kept and dropped record counts.
        """
        transaction, header_names = self._begin()
        log = self._log(transaction.base)
        join_keys = list(SNAPSHOT_KEY)
        files = large_files.list_files(self._spark, folder)
        snapshots = large_files.build_snapshot_manifest(files)
        if not force:
            up_to_date = conversion_log.filter_up_to_date(log, header_names)
            snapshots = materialize(
                snapshots.join(up_to_date, [*join_keys, "sha256"], "left_anti")
            )
        if snapshots.isEmpty():
            return empty_table(self._spark, large_files.AUDIT_SCHEMA)
        pending_files = files.join(snapshots, join_keys, "left_semi")
        with temporary_folder(self._spark, "inflated") as temp_folder:
            checked_files = large_files.check_files(
                pending_files, family, temp_folder, range_bytes, header_names
            )
            written_rows = _write_rows(
                transaction, family, checked_files.records(family, header_names)
            )
        audit = _write_audit(transaction, checked_files.audit(written_rows))
        valid_snapshots = aggregate(
            audit.filter("is_snapshot_whole"),
            join_keys,
            "sum(n_records) AS n_records",
            "min_by(header, file_number) AS header",
        )

        if (known_files := transaction.base.get("folder_files")) is not None:
            files = union_all([files, known_files.join(files, join_keys, "left_anti")])
        transaction.replace("folder_files", files)
        transaction.note(
            source_folders=transaction.base.notes.get("source_folders", {})
            | {folder: family.name}
        )
        _commit(
            transaction,
            log,
            [
                _FamilyWriteResult(
                    family, valid_snapshots.join(snapshots, join_keys), written_rows
                )
            ],
            header_names,
        )
        return audit

    def load(self, records_by_family: Mapping[Family, DataFrame]) -> None:
        """Load already parsed records, replacing existing snapshots with the same key.

        Output is partitioned by snapshot and sorted by `source_row` within each file. Rows are
        not shuffled, so a large snapshot stays distributed across many tasks and files.
        """
        transaction, header_names = self._begin()

        def load_family(family: Family) -> _FamilyWriteResult:
            df = records_by_family[family]
            partition_columns = ["source", "snapshot"]
            with_partition_columns = df.selectExpr(
                "*", "source_name AS source", "snapshot_id AS snapshot"
            )
            sorted_rows = with_partition_columns.sortWithinPartitions(
                *partition_columns, "source_row"
            )
            snapshots = aggregate(
                aggregate(df, [*SNAPSHOT_KEY, "file_sha256"], "count(*) AS n_records"),
                SNAPSHOT_KEY,
                "sum(n_records) AS n_records",
                "max(file_sha256) AS sha256",
                "string(NULL) AS local_path",
                f"array({comma_separated(map(literal, family.fields))}) AS header",
            )
            return _FamilyWriteResult(
                family,
                snapshots,
                _write_rows(transaction, family, sorted_rows, partition_columns),
            )

        write_results = run_concurrently(self._spark, load_family, records_by_family)
        _commit(transaction, self._log(transaction.base), write_results, header_names)

    def _begin(self, start_over: bool = False) -> tuple[Transaction, dict[str, str]]:
        """Begin a transaction and return it with the effective header mapping."""
        transaction = self.tables.change(start_over)
        override = self._header_names
        return transaction, dict(
            transaction.base.notes.get("header_names", {})
            if override is None
            else override
        )

    def _log(self, version: Version) -> DataFrame:
        log = version.read("conversion_log", conversion_log.SCHEMA)
        include_earlier_log = version.number == 0 and self._earlier_log is not None
        return union_all([log, self._earlier_log]) if include_earlier_log else log


def _row_schema(family: Family) -> str:
    return f"{SCHEMAS[family.table]}, {EXTRA_COLUMNS_SCHEMA}"


def _validation_results_by_path(
    located_files: DataFrame, checked_files: large_files.CheckedFiles
) -> DataFrame:
    """Join results to stored files (one per snapshot). Only intact files have been validated."""
    validation_results = checked_files.verdicts().drop("local_path")
    return located_files.join(
        validation_results, list(SNAPSHOT_KEY), "left"
    ).selectExpr(
        "local_path",
        "coalesce(file_status, 'damaged') AS file_status",
        "header",
        "n_records",
    )


def _write_audit(transaction: Transaction, audit: DataFrame) -> DataFrame:
    """Write the file audit table and report unreadable files."""
    written_audit = transaction.replace("file_audit", audit)
    message = f"Unreadable files skipped, listed in {transaction.path_of('file_audit')}"
    count_failures(written_audit, message, "file_status <> 'ok'")
    return written_audit


def _write_rows(
    transaction: Transaction,
    family: Family,
    records: DataFrame,
    partition_columns: Sequence[str] = (),
) -> DataFrame:
    """Filter and append records. All record writes go through here to enforce the privacy filter."""
    filtered_rows = records.filter(family.keep).selectExpr(
        "*", _parquet_path(transaction, family)
    )
    return transaction.append(family.table, filtered_rows, partition_columns)


def _parquet_path(transaction: Transaction, family: Family) -> str:
    return f"{literal(transaction.folder_of(family.table))} AS parquet_path"


def _commit(
    transaction: Transaction,
    log: DataFrame,
    write_results: Sequence[_FamilyWriteResult],
    header_names: Mapping[str, str],
) -> None:
    """Write the upserted log after the rows, then commit both atomically.

    Folders whose snapshots have all been replaced are removed from the table so they can be deleted.
    """
    entries = None
    if write_results:
        snapshots = union_all(
            files.selectExpr(
                "*",
                f"'{family.table}' AS table_name",
                _parquet_path(transaction, family),
            )
            for family, files, _ in write_results
        )
        written_rows = union_all(
            result.kept.selectExpr(*SNAPSHOT_KEY, "parquet_path")
            for result in write_results
        )
        entries = conversion_log.build_log_entries(
            snapshots, written_rows, header_names
        )
    log = transaction.replace("conversion_log", conversion_log.upsert(log, entries))
    if tables_to_prune := [
        result.family.table
        for result in write_results
        if transaction.base.folders(result.family.table)
    ]:
        active_paths = set(
            get_partition_values(log.filter("table_name IS NOT NULL"), "parquet_path")
        )
        for table in tables_to_prune:
            transaction.narrow_to(table, active_paths)
    transaction.commit(header_names=header_names)
