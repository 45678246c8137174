"""Weekly polling activity per source, from the check log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from firmtrail.functions.measures import sum_if
from firmtrail.functions.parsing import COUNT, UTC_TIME
from firmtrail.operators.frames import aggregate
from firmtrail.operators.latest import latest_per_key
from firmtrail.storage.tables import Transaction
from firmtrail.streaming.base import StreamingTable

WEEK_KEY = ("source_name", "week_start")
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class CheckActivityStream(StreamingTable):
    """Deduplicates checks and maintains weekly totals in Spark's state store.

    There is no watermark, because late rows must never be dropped. This costs a 32-byte state key
    for every check ever seen, which RocksDB stores off-heap. Each batch writes only changed totals.
    """

    name = "check-activity"
    input_table = "check_log"

    def start(
        self,
        landing_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query with the RocksDB state store.

        A query copies the session config on start, so the setting can be restored immediately.
        """
        previous_provider = self.spark.conf.get(STATE_STORE)
        self.spark.conf.set(STATE_STORE, ROCKSDB)
        try:
            return super().start(landing_dir, files_per_batch, interval)
        finally:
            self.spark.conf.set(STATE_STORE, previous_provider)

    def result(self) -> DataFrame:
        """Return one row per source and UTC week. Weeks start on Monday."""
        return _get_latest_totals(self.tables.current().read("weeks"))

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        is_new = "check_result = 'new'"
        checks = stream_df.selectExpr(
            "unhex(sha2(to_json(struct(*)), 256)) AS row_hash",
            "source_name",
            "check_result",
            f"{COUNT.parse('size_bytes')} AS size_bytes",
            f"{UTC_TIME.parse('checked_at_utc')} AS checked_at",
        )
        return aggregate(
            checks.filter("checked_at IS NOT NULL").dropDuplicates(["row_hash"]),
            ["source_name", "trunc(date(checked_at), 'week') AS week_start"],
            "count(*) AS n_checks",
            f"count_if({is_new}) AS n_new",
            "count_if(check_result = 'unchanged') AS n_unchanged",
            f"coalesce({sum_if('size_bytes', is_new)}, 0) AS new_bytes",
            "max(checked_at) AS last_checked_at",
        )

    def _apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        txn.accumulate("weeks", batch_df, _get_latest_totals)


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    return latest_per_key(totals, WEEK_KEY, ["n_checks"])
