"""List, hash and copy files by URI in Spark tasks, using streaming I/O.

Files are never loaded fully into memory, so there is no size limit. Unlike Spark's built-in file
listing, this one includes empty files.
"""

from __future__ import annotations

import hashlib
import shutil
import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession

from firmtrail.functions.parsing import COMPACT_DATE
from firmtrail.functions.text import extract_group
from firmtrail.operators.frames import collect_aggregates, union_all
from firmtrail.sources.delimited import BLOCK_BYTES
from firmtrail.sources.records import File, arrow_file_system, describe_files
from firmtrail.storage.folder import Folder
from firmtrail.storage.scratch import materialize

TASK_BYTES = 32 * 1024 * 1024
FILE_NAME = "split_part(file_uri, '/', -1)"
CUTOFF_IN_NAME = COMPACT_DATE.parse(extract_group(FILE_NAME, "_until_([0-9]{8})"))
LISTING_SCHEMA = pa.schema(
    {
        "file_uri": pa.string(),
        "file_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)


def list_folder(spark: SparkSession, location: str) -> DataFrame:
    """Return a materialized recursive listing with `file_uri`, `file_bytes` and `modified_at`.

    Subfolders are listed on the executors. As in Spark, names starting with '.' or '_' are skipped.
    """
    folder = Folder(spark, location)
    if not folder.exists():
        raise FileNotFoundError(location)
    entries = [f"{folder.location}/{name}" for name in folder.matching("[^._]*")]
    root_uris = spark.createDataFrame(pa.table({"top": pa.array(entries, pa.string())}))
    schema = "file_uri string, file_bytes bigint, modified_at timestamp_ntz"
    return materialize(root_uris.mapInArrow(_list_recursive, schema))


def tasks_for(
    files: DataFrame, size_expr: str = "file_bytes", task_bytes: int = TASK_BYTES
) -> int:
    """Derive the task count from total file size, since Spark sees only the small metadata rows."""
    n_bytes = collect_aggregates(
        files, n_bytes=f"coalesce(sum({size_expr}), 0)"
    ).n_bytes
    return files.sparkSession.sparkContext.defaultParallelism + n_bytes // task_bytes


def with_size_and_hash(files: DataFrame) -> DataFrame:
    """Add `size_bytes` and `sha256`, computed from `content` or `file_uri`, and drop `content`.

    Both columns are null if the file no longer exists.
    """
    metadata_columns = [column for column in files.columns if column != "content"]
    inline_files, uri_files = split_inline_and_uri_files(files)
    hashed_dfs = []
    if inline_files is not None:
        size = "bigint(length(content)) AS size_bytes"
        digest = "sha2(content, 256) AS sha256"
        hashed_dfs.append(inline_files.selectExpr(*metadata_columns, size, digest))
    if uri_files is not None:
        repartitioned = uri_files.select(metadata_columns).repartition(
            tasks_for(uri_files), "file_uri"
        )
        hashed_dfs.append(
            describe_files(
                repartitioned,
                _hash_file,
                metadata_columns,
                "size_bytes bigint, sha256 string",
            )
        )
    return union_all(hashed_dfs)


def split_inline_and_uri_files(
    files: DataFrame,
) -> tuple[DataFrame | None, DataFrame | None]:
    """Split into inline `content` rows and `file_uri` rows; None where the column is missing."""
    if "file_uri" not in files.columns:
        return files, None
    if "content" not in files.columns:
        return None, files
    return files.filter("file_uri IS NULL"), files.filter("file_uri IS NOT NULL")


def copy_files(files: DataFrame, folder: str) -> DataFrame:
    """Copy each `file_uri` into the folder and add the destination file name as `copy_name`."""
    repartitioned = files.repartition(tasks_for(files), "file_uri")
    return describe_files(
        repartitioned, partial(_copy_file, folder), files.columns, "copy_name string"
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading inside a task."""
    file_system, path = arrow_file_system(uri)
    return file_system.open_input_file(path)


def write_unique_file(source, folder: str) -> str:
    """Write a stream to the folder under a unique name, so that task attempts cannot collide."""
    name = uuid.uuid4().hex
    file_system, path = arrow_file_system(folder)
    file_system.create_dir(path)
    with file_system.open_output_stream(f"{path}/{name}") as destination:
        shutil.copyfileobj(source, destination, BLOCK_BYTES)
    return name


def _list_recursive(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for root in (uri for batch in batches for uri in batch["top"].to_pylist()):
        file_system, path = arrow_file_system(root)
        entries = [file_system.get_file_info(path)]
        if not entries[0].is_file:
            entries = file_system.get_file_info(FileSelector(path, recursive=True))
        files = {info.path.removeprefix(path): info for info in entries if info.is_file}
        rows = [
            {
                "file_uri": root + subpath,
                "file_bytes": info.size,
                "modified_at": info.mtime_ns // 1000,
            }
            for subpath, info in files.items()
            if "/." not in subpath and "/_" not in subpath
        ]
        yield pa.RecordBatch.from_pylist(rows, LISTING_SCHEMA)


def _hash_file(file: File) -> File:
    digest, size = hashlib.sha256(), 0
    try:
        with open_file(file["file_uri"]) as stream:
            while block := stream.read(BLOCK_BYTES):
                digest.update(block)
                size += len(block)
    except FileNotFoundError:
        return {}
    return {"size_bytes": size, "sha256": digest.hexdigest()}


def _copy_file(folder: str, file: File) -> File:
    with open_file(file["file_uri"]) as source:
        return {"copy_name": write_unique_file(source, folder)}
