"""Streaming ingestion of downloads into the snapshot store and the lake."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from firmtrail.operators.frames import aggregate
from firmtrail.operators.joins import broadcast_if_small
from firmtrail.sources.lake import Lake
from firmtrail.sources.manifest import ROW_COUNTS, row_count_exprs
from firmtrail.sources.raw_files import is_archive
from firmtrail.sources.snapshots import (
    CONTENT_KEY,
    DOWNLOAD_KEY,
    SnapshotStore,
    to_manifest_rows,
)
from firmtrail.storage.lease import writer_lease
from firmtrail.storage.scratch import materialize
from firmtrail.streaming.base import FolderStream


class DownloadStream(FolderStream):
    """Registers and converts each micro-batch using the same steps and folders as a batch run.

    Both steps are idempotent, so replays create no duplicates. A micro-batch blocks while a batch
    run holds the writer lease. See `Lake` for `header_names`.
    """

    name = "downloads"
    input_table = "downloads"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        earlier: Mapping[str, DataFrame] | None = None,
        header_names: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, root)
        self.snapshots = SnapshotStore(spark, f"{root}/snapshots", earlier)
        self.lake = Lake(spark, f"{root}/lake", header_names=header_names)

    def result(self) -> DataFrame:
        """Return one row per content first stored here, with download and conversion row counts."""
        join_key = [*CONTENT_KEY, "is_archive"]
        is_archive_expr = f"{is_archive('local_path')} AS is_archive"
        conversions = self.lake.conversion_log().selectExpr(
            *CONTENT_KEY, is_archive_expr, *row_count_exprs()
        )
        contents = self._contents(self.snapshots.attempts()).selectExpr(
            "*", is_archive_expr
        )
        return contents.join(conversions, join_key, "left").selectExpr(
            *CONTENT_KEY,
            "retrieved_at AS first_retrieved_at",
            "size_bytes",
            "n_downloads",
            "rows_total IS NOT NULL AS is_readable",
            *ROW_COUNTS,
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with writer_lease(self.spark, self.root, wait=True):
            registered_df = self.snapshots.register(batch_df).rows
            join_key = list(CONTENT_KEY)
            batch_keys = broadcast_if_small(registered_df.select(join_key).distinct())
            contents = self._contents(
                self.snapshots.attempts().join(batch_keys, join_key, "left_semi")
            )
            payloads = batch_df.select(*DOWNLOAD_KEY, "content")
            files = materialize(contents.join(payloads, list(DOWNLOAD_KEY)))
            self.lake.convert(
                to_manifest_rows(files), files.select("local_path", "content")
            )

    def _contents(self, attempts: DataFrame) -> DataFrame:
        """Return the earliest download of each content first stored here.

        Its file name determines how the content is parsed, even if downloads arrive out of order.
        """
        contents = aggregate(
            attempts.filter("outcome <> 'incomplete'"),
            CONTENT_KEY,
            "min_by(struct(*), struct(retrieved_at, download_id)) AS earliest",
            "count(*) AS n_downloads",
            "some(outcome = 'new') AS is_stored_here",
        )
        folder_expr = "substring_index(earliest.local_path, '/', 3)"
        return contents.filter("is_stored_here").selectExpr(
            "earliest.* EXCEPT (local_path)",
            f"concat({folder_expr}, '/', earliest.file_name) AS local_path",
            "n_downloads",
        )
