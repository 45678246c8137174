"""End-to-end pipeline runs: downloads, snapshot store, lake, models, checks and published marts.

Each step reads committed upstream output and commits atomically, so steps can run independently
and an interrupted run can simply be restarted. All writes hold the writer lease.
"""

from __future__ import annotations

import threading
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firmtrail.functions.calendar import utc_now
from firmtrail.functions.text import is_in
from firmtrail.jobs import warehouse
from firmtrail.jobs.reuse import ReusePlan, content_digest
from firmtrail.jobs.warehouse import Build
from firmtrail.operators.frames import union_all
from firmtrail.plans.models import Models
from firmtrail.quality import privacy
from firmtrail.reporting import Report, build_report, store_report
from firmtrail.sources.families import (
    ELEMENTS,
    FAMILIES,
    REGISTER,
    TAX,
    Family,
    in_families,
)
from firmtrail.sources.freshness import source_freshness
from firmtrail.sources.lake import Lake
from firmtrail.sources.large_files import build_snapshot_manifest
from firmtrail.sources.manifest import row_count_exprs
from firmtrail.sources.raw_files import verify_store
from firmtrail.sources.snapshots import SnapshotStore
from firmtrail.storage.lease import writer_lease
from firmtrail.storage.tables import TableGroup, Version


@dataclass(frozen=True)
class RunStatus:
    """The outcome of a pipeline run.

    `failures` has one row per failure, with columns `step`, `source_name`, `subject` and
    `problem`. `build` is None if the run stopped before the build step.
    """

    failures: Report
    build: Build | None

    @property
    def is_published(self) -> bool:
        """Whether this run's marts were published."""
        return self.build is not None and self.build.is_sound


class Workspace:
    """The pipeline's storage under one shared root folder, and the steps that operate on it.

    `earlier` may provide a manifest, stored files and a check log that predate this workspace.
    `header_names` maps source file headers to field names where the two differ.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        earlier: Mapping[str, DataFrame] | None = None,
        header_names: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.snapshots = SnapshotStore(spark, f"{root}/snapshots", earlier)
        self.lake = Lake(spark, f"{root}/lake", header_names=header_names)
        self.warehouse = TableGroup(spark, f"{root}/warehouse")
        self.serving = TableGroup(spark, f"{root}/serving")
        self.status = TableGroup(spark, f"{root}/status")
        self.exports = TableGroup(spark, f"{root}/exports")
        self._lease_holder: int | None = None

    @contextmanager
    def writing(self, take_over: bool = False) -> Iterator[None]:
        """Hold the writer lease. Reentrant within the same thread."""
        if self._lease_holder == threading.get_ident():
            yield
            return
        with writer_lease(self.spark, self.root, take_over):
            self._lease_holder = threading.get_ident()
            try:
                yield
            finally:
                self._lease_holder = None

    def register(
        self,
        downloads: DataFrame,
        families: Collection[Family] | None = None,
        years: Collection[int] | None = None,
    ) -> Report:
        """Store and log downloads, filtered by `families` and, for element files, by `years`.

        Excluded downloads are neither stored nor logged.
        """
        if families is not None:
            downloads = downloads.filter(in_families(families))
        if years is not None:
            year_filter = is_in("right(source_name, 4)", map(str, years))
            downloads = downloads.filter(
                f"NOT {in_families([ELEMENTS])} OR {year_filter}"
            )
        with self.writing():
            return self.snapshots.register(downloads)

    def manifest(self) -> DataFrame:
        """Return one row per snapshot, from both the store and registered source folders."""
        manifest_df = self.snapshots.manifest()
        files_df = self.lake.folder_files()
        if files_df is None:
            return manifest_df
        return union_all([manifest_df, build_snapshot_manifest(files_df)]).select(
            manifest_df.columns
        )

    def verify(self) -> Report:
        """Recompute the checksums of all registered files and report manifest mismatches."""
        problem_dfs = [
            verify_store(self.snapshots.manifest(), self.snapshots.stored_files())
        ]
        if (files_df := self.lake.folder_files()) is not None:
            files_df = files_df.selectExpr("*", "file_uri AS local_path")
            manifest_df = files_df.selectExpr(
                "*", "string(file_bytes) AS size_bytes", "file_sha256 AS sha256"
            )
            # Multipart snapshots can legitimately have an identical part.
            problem_dfs.append(
                verify_store(manifest_df, files_df).filter(
                    "problem <> 'duplicate_content'"
                )
            )
        return build_report(union_all(problem_dfs), "Problems in the snapshot store")

    def convert(self, **options) -> int:
        """Convert pending snapshots and return their count. Options are passed to `Lake.convert`."""
        with self.writing():
            manifest_df = self.snapshots.manifest()
            stored_files_df = self.snapshots.stored_files()
            return self.lake.convert(manifest_df, stored_files_df, **options)

    def convert_folder(self, folder: str, family: Family, **options) -> DataFrame:
        """Run `Lake.convert_folder` under the writer lease. Later runs rescan the folder."""
        with self.writing():
            return self.lake.convert_folder(folder, family, **options)

    def models(self, sections: DataFrame) -> Models:
        """Return the models over the current state of the lake."""
        log_df = self.lake.conversion_log()
        tables = {family.table: self.lake.rows(family) for family in FAMILIES}
        tables |= {
            "sections": sections,
            "manifest": self.manifest(),
            "conversion_log": log_df,
        }
        # Dropped records are not in the lake, so their counts must come from the conversion log.
        privacy_counts_df = log_df.filter(in_families([REGISTER, TAX])).selectExpr(
            *row_count_exprs()
        )
        return Models(tables.__getitem__, given={"privacy_counts": privacy_counts_df})

    def build(
        self, sections: DataFrame, strict: bool = False, in_full: bool = False
    ) -> Build:
        """Build and check the models. `in_full` also rebuilds models with unchanged inputs."""
        with self.writing():
            state = self.lake.state() | {"sections": content_digest(sections)}
            incremental_readers = {
                REGISTER.table: partial(self.lake.rows_since, REGISTER)
            }
            reuse = (
                ReusePlan()
                if in_full
                else ReusePlan.of(self.warehouse.current(), state, incremental_readers)
            )
            return warehouse.build(
                self.models(sections), self.warehouse, strict, state, reuse
            )

    def publish(self, despite_checks: bool = False) -> Version:
        """Publish the latest build to the serving layer."""
        with self.writing():
            return warehouse.publish(
                Build(self.warehouse.current()), self.serving, despite_checks
            )

    def freshness(self, now: datetime | None = None) -> Report:
        """Report how recently each source was checked and changed."""
        freshness_df = source_freshness(
            self.manifest(), self.snapshots.check_log(), now or utc_now()
        )
        return build_report(
            freshness_df, "Sources that have gone stale", "freshness = 'error'"
        )

    def audit_privacy(self, raw_tables: Mapping[str, DataFrame]) -> Report:
        """Report stored tables containing codes that the unfiltered `raw_tables` mark as private.

        Read-only. Requires a populated lake and a built warehouse.
        """
        version = self.warehouse.current()
        if not (version.tables and self.lake.tables.current().tables):
            raise LookupError(
                f"{self.root} needs both a lake and a warehouse to be audited."
            )
        tables = {
            f"{privacy.INPUT_LAYER}/{table}": df for table, df in raw_tables.items()
        }
        tables |= {
            f"lake/{family.table}": self.lake.rows(family) for family in FAMILIES
        }
        for layer in ("intermediate", "marts"):
            paths = [f"{layer}/{name}" for name in warehouse.LAYERS[layer]]
            tables |= {path: version.read(path) for path in paths}
        private_codes = privacy.private_codes(
            raw_tables[REGISTER.table], raw_tables[TAX.table]
        )
        counts_df = privacy.count_private_rows(tables, private_codes)
        return build_report(
            counts_df, "Stored tables that hold private persons", "NOT passed"
        )

    def run(
        self,
        downloads: DataFrame,
        sections: DataFrame,
        *,
        families: Collection[Family] | None = None,
        years: Collection[int] | None = None,
        keep_going: bool = False,
        strict: bool = False,
        now: datetime | None = None,
        take_over: bool = False,
    ) -> RunStatus:
        """Register, verify, convert, build, publish if the checks pass, and report freshness.

        An incomplete download aborts the run after registration, unless `keep_going` is set.
        Unreadable files are skipped. Rejected rows are quarantined, or raise an error if `strict`
        is set. `take_over` forcibly acquires a lease still held by a killed run.
        """
        with self.writing(take_over):
            registration = self.register(downloads, families, years)
            incomplete_df = registration.rows.filter("outcome = 'incomplete'")
            download_failures_df = _to_failure_rows(
                "register", incomplete_df, "url", "outcome"
            )
            if registration.n_failures and not keep_going:
                return self._finish(None, [download_failures_df])
            build_result, failure_dfs = self._refresh(sections, strict=strict)
            stale_df = self.freshness(now).rows.filter("freshness = 'error'")
            freshness_failures_df = _to_failure_rows(
                "freshness", stale_df, "string(last_content)", "'stale'"
            )
            return self._finish(
                build_result,
                [download_failures_df, *failure_dfs, freshness_failures_df],
            )

    def rebuild(self, sections: DataFrame, take_over: bool = False) -> RunStatus:
        """Run a full backfill from the stored files, ignoring the existing lake and tables."""
        with self.writing(take_over):
            return self._finish(*self._refresh(sections, start_over=True))

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List unreferenced folders left by expired versions and aborted writes."""
        groups = [
            self.snapshots.tables,
            self.lake.tables,
            self.warehouse,
            self.serving,
            self.status,
            self.exports,
        ]
        return [
            folder for group in groups for folder in group.unused_folders(keep_versions)
        ]

    def _refresh(
        self, sections: DataFrame, start_over: bool = False, strict: bool = False
    ) -> tuple[Build, list[DataFrame]]:
        """Verify, convert, build and publish if valid. Return the build and each step's failures."""
        problems_df = self.verify().rows
        self.convert(start_over=start_over)
        audit_dfs = [self.lake.file_audit()]
        audit_dfs += [
            self.lake.convert_folder(*source)
            for source in self.lake.source_folders().items()
        ]
        skipped_files_df = union_all(audit_dfs).filter("file_status <> 'ok'")
        build_result = self.build(sections, strict, in_full=start_over)
        if build_result.is_sound:
            warehouse.publish(build_result, self.serving)
        failed_checks_df = (
            build_result.checks()
            .filter("NOT passed")
            .selectExpr("*", "string(NULL) AS source_name")
        )
        return build_result, [
            _to_failure_rows("verify", problems_df, "local_path", "problem"),
            _to_failure_rows("convert", skipped_files_df, "local_path", "file_status"),
            _to_failure_rows(
                "check", failed_checks_df, "check_name", "n_failed || ' failed'"
            ),
        ]

    def _finish(
        self, build_result: Build | None, failure_dfs: list[DataFrame]
    ) -> RunStatus:
        report = store_report(
            self.status, "failures", union_all(failure_dfs), "Failures in this run"
        )
        return RunStatus(report, build_result)


def _to_failure_rows(
    step: str, df: DataFrame, subject_expr: str, problem_expr: str
) -> DataFrame:
    return df.selectExpr(
        f"'{step}' AS step",
        "source_name",
        f"{subject_expr} AS subject",
        f"{problem_expr} AS problem",
    )
