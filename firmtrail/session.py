"""Spark session configuration and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A build generates several hundred classes, but the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when one side's partitions fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM does not JIT-compile methods larger than this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.useIdInClassName": "false",
}
# Task overhead is low in local mode, so even small inputs are worth parallelizing.
LOCAL_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. `settings` and `spark-submit` options override the defaults."""
    config = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("firmtrail").config(map=config)
    spark = (builder.master(master) if master else builder).getOrCreate()

    context = spark.sparkContext
    defaults = dict(DEFAULTS)
    if context.master.startswith("local"):
        defaults |= {
            **LOCAL_DEFAULTS,
            "spark.sql.shuffle.partitions": context.defaultParallelism,
        }
    for name, value in defaults.items():
        if name not in config and not context.getConf().contains(name):
            spark.conf.set(name, value)
    return spark


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small jobs can use idle cores.

    Results are returned in the order of `items`. Errors are raised after all actions have finished.
    """
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
