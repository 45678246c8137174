"""Intermediate results in the shared folder configured by `spark.checkpoint.dir`.

Nothing is stored on executors, so executor loss causes no data loss.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from firmtrail.storage.folder import OwnedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_DIR, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
            )
        temp_folder = OwnedFolder(spark, f"file:{tempfile.gettempdir()}", "firmtrail")
        temp_folder.remove_on_exit()
        folder = temp_folder.location
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the shared folder, deleted when the application exits."""
    folder = OwnedFolder(spark, get_shared_folder(spark), label)
    folder.remove_on_exit()
    return folder.location


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Like `create_scratch_folder`, but delete the folder when the context exits."""
    folder = OwnedFolder(spark, get_shared_folder(spark), label)
    try:
        yield folder.location
    finally:
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write a reliable checkpoint so a DataFrame reused by several steps is not recomputed."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
