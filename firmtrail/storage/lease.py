"""Lease-based locking that allows a single writer at a time."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from firmtrail.functions.calendar import utc_now
from firmtrail.storage.folder import JsonLog
from firmtrail.storage.tables import ConcurrentWriteError

LEASE_DURATION = timedelta(hours=6)
RETRY_SECONDS = 2


@contextmanager
def writer_lease(
    spark: SparkSession,
    root: str,
    take_over: bool = False,
    duration: timedelta = LEASE_DURATION,
    wait: bool = False,
) -> Iterator[None]:
    """Hold an exclusive write lease on `root`. If it is already held, raise unless `wait` is set.

    A killed run cannot release its lease, which lasts until it expires or `take_over` breaks it.
    This is safe even if the holder is still running, because commits based on a stale version are
    rejected.
    """
    lease_log = JsonLog(spark, f"{root}/_leases")
    holder = spark.sparkContext.applicationId
    while True:
        try:
            seq_num = _acquire(lease_log, holder, duration, take_over)
            break
        except ConcurrentWriteError:
            if not wait:
                raise
            time.sleep(RETRY_SECONDS)
    try:
        yield
    finally:
        lease_log.claim(seq_num + 1, {})


def _acquire(
    lease_log: JsonLog, holder: str, duration: timedelta, take_over: bool
) -> int:
    seq_num, lease = lease_log.newest()
    if lease and not take_over and datetime.fromisoformat(lease["expires"]) > utc_now():
        raise ConcurrentWriteError(
            f"{lease['holder']} holds the lease until {lease['expires']} UTC."
        )
    new_lease = {
        "holder": holder,
        "expires": (utc_now() + duration).isoformat(timespec="seconds"),
    }
    if not lease_log.claim(seq_num + 1, new_lease):
        raise ConcurrentWriteError("Another writer has just taken the lease.")
    return seq_num + 1
