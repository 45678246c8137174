"""Stream base classes: file source, checkpointing and exactly-once micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firmtrail.plans.staging import StagingSpec
from firmtrail.session import run_concurrently
from firmtrail.sources.tables import SCHEMAS
from firmtrail.storage.tables import Transaction, TableGroup

# Increment when the semantics of a stream's stored tables change.
STATE_LAYOUT_VERSION = 2


class FolderStream(ABC):
    """Streams files with the schema of `input_table` from a landing folder.

    State is stored in `<root>/streams/<name>`, so all streams and batch runs can share one root.
    """

    name: str
    input_table: str

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.folder = f"{root}/streams/{self.name}"

    def start(
        self,
        landing_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Resume from the checkpoint, triggering every `interval` if given, else `availableNow`."""
        reader = self.spark.readStream.schema(SCHEMAS[self.input_table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream_df = self._prepare(reader.parquet(landing_dir, recursiveFileLookup=True))
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
            .start()
        )

    def catch_up(self, landing_dir: str, files_per_batch: int | None = None) -> None:
        """Process all files that have arrived since the last run, blocking until done."""
        self.start(landing_dir, files_per_batch).awaitTermination()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result table as of the last completed micro-batch."""

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Spark may replay the last one after a restart."""


class StreamingTable(FolderStream):
    """A stream that writes each micro-batch to a table group in a single commit.

    The batch id is committed with the data, so replayed batches are detected and skipped.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.tables = TableGroup(spark, f"{self.folder}/tables")

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        txn = self.tables.change()
        if txn.base.number and txn.base.notes.get("layout") != STATE_LAYOUT_VERSION:
            raise RuntimeError(
                f"{self.folder} has an older layout; start again in a new root."
            )
        if batch_id > txn.base.notes.get("batch_id", -1):
            self._apply(batch_df, txn)
            txn.commit(batch_id=batch_id, layout=STATE_LAYOUT_VERSION)
        else:
            # Spark's state store only advances when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    @abstractmethod
    def _apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        """Write the table updates derived from `txn.base` and the micro-batch."""


class SourceRowsStream(StreamingTable):
    """A stream of one source's raw rows that quarantines invalid rows and processes the rest."""

    source: StagingSpec

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.input_table = self.source.family.table

    def _apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        quarantine = partial(
            txn.accumulate, "quarantine", self.source.rejected(batch_df)
        )
        update = partial(self._update, self.source.typed(batch_df), txn)
        run_concurrently(self.spark, call, [quarantine, update])

    @abstractmethod
    def _update(self, typed_df: DataFrame, txn: Transaction) -> None:
        """Write the table updates derived from `txn.base` and the micro-batch's typed rows."""
