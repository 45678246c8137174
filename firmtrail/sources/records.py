"""Apply the CSV reader to a DataFrame of files to produce per-file metadata or records."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmtrail import sources
from firmtrail.sources.tables import string_schema

# Serialize this package's code with each task so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sources)

File = dict[str, Any]

BYTES_PER_BATCH = 2 * 1024 * 1024
FILES_PER_SLICE = 256
EXTRA_FIELDS_TYPE = pa.map_(pa.string(), pa.string())


def describe_files(
    files: DataFrame,
    describe: Callable[[File], File],
    passthrough_columns: Sequence[str],
    added_schema: str,
) -> DataFrame:
    """Return one row per file: `passthrough_columns` plus `added_schema` populated by `describe`."""
    schema = _build_output_schema(files, passthrough_columns, added_schema)
    arrow_schema = to_arrow_schema(schema)

    def describe_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            rows = [file | describe(file) for file in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files.mapInArrow(describe_partition, schema)


def read_records(
    files: DataFrame,
    reader: Callable[[File], Iterable[pa.Table]],
    passthrough_columns: Sequence[str],
    fields: Sequence[str],
    header_names: Mapping[str, str],
    share_out: bool = False,
) -> DataFrame:
    """Return one row per record, streaming each file so memory use does not grow with file size.

    Each row has the file's `passthrough_columns`, a 1-based `record_number`, and `fields`, matched
    by header name and null if absent from the file. Any other columns go in the `extra_fields` map.
    `header_names` maps publisher-specific column names to field names.

    With `share_out`, the task reading a file only splits it into blocks of records. The blocks are
    then repartitioned across all tasks to parallelize the write, which is the bottleneck. Blocks are
    arrays that Spark explodes natively, so no Python worker has to load a partition of records.
    """
    record_schema = f"record_number bigint, {string_schema(*fields)}, extra_fields map<string,string>"
    build_batch = _to_block_batch if share_out else _to_row_batch

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            for records in _coalesce_tables(
                _iter_numbered_records(batch, reader, fields, header_names)
            ):
                yield build_batch(
                    batch.select(passthrough_columns),
                    records["owner"],
                    records.remove_column(0),
                )

    if not share_out:
        return files.mapInArrow(
            read_partition,
            _build_output_schema(files, passthrough_columns, record_schema),
        )
    blocks = files.mapInArrow(
        read_partition,
        _build_output_schema(
            files, passthrough_columns, f"block array<struct<{record_schema}>>"
        ),
    )
    repartitioned = blocks.repartition(
        *passthrough_columns, F.expr("block[0].record_number")
    )
    return repartitioned.selectExpr(*passthrough_columns, "inline(block)")


def arrow_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path for use within a task."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", location), safe="/:@"))


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice Spark's batches of thousands of files to limit how many become Python objects at once."""
    for batch in batches:
        max_rows = batch.num_rows * BYTES_PER_BATCH // max(batch.nbytes, 1)
        slice_size = max(1, min(FILES_PER_SLICE, max_rows))
        for start in range(0, batch.num_rows, slice_size):
            yield batch.slice(start, slice_size)


def _to_row_batch(
    files: pa.RecordBatch, owners: pa.Array, records: pa.RecordBatch
) -> pa.RecordBatch:
    names = [*files.column_names, *records.column_names]
    return pa.RecordBatch.from_arrays(
        [*files.take(owners).columns, *records.columns], names
    )


def _to_block_batch(
    files: pa.RecordBatch, owners: pa.Array, records: pa.RecordBatch
) -> pa.RecordBatch:
    runs = pc.run_end_encode(owners)
    blocks = pa.ListArray.from_arrays(
        [0, *runs.run_ends.to_pylist()], records.to_struct_array()
    )
    names = [*files.column_names, "block"]
    return pa.RecordBatch.from_arrays([*files.take(runs.values).columns, blocks], names)


def _build_output_schema(
    files: DataFrame, passthrough_columns: Sequence[str], added_schema: str
) -> StructType:
    return StructType(
        [files.schema[name] for name in passthrough_columns]
        + StructType.fromDDL(added_schema).fields
    )


def _iter_numbered_records(
    files: pa.RecordBatch,
    reader: Callable[[File], Iterable[pa.Table]],
    fields: Sequence[str],
    header_names: Mapping[str, str],
) -> Iterator[pa.Table]:
    """Yield numbered records in a common schema; `owner` is their file's index in the batch."""
    names = ["owner", "record_number", *fields, "extra_fields"]
    for file_index, file in enumerate(files.to_pylist()):
        n_read = 0
        for table in reader(file):
            n_rows = table.num_rows
            header = (header_names.get(name, name) for name in table.column_names)
            columns = dict(zip(header, table.columns, strict=True))
            null_column = pa.nulls(n_rows, pa.string())
            field_columns = [columns.pop(field, null_column) for field in fields]
            file_indices = np.full(n_rows, file_index)
            record_numbers = np.arange(n_read + 1, n_read + n_rows + 1)
            yield pa.table(
                [
                    file_indices,
                    record_numbers,
                    *field_columns,
                    _to_map_array(columns, n_rows),
                ],
                names,
            )
            n_read += n_rows


def _to_map_array(columns: dict[str, pa.ChunkedArray], n_rows: int) -> pa.Array:
    """Build a map of column name to value for each row."""
    if not columns or not n_rows:
        return pa.nulls(n_rows, EXTRA_FIELDS_TYPE)
    row_indices, column_indices = np.divmod(
        np.arange(n_rows * len(columns)), len(columns)
    )
    values = pa.concat_arrays([column.combine_chunks() for column in columns.values()])
    return pa.MapArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * len(columns),
        pa.array(list(columns)).take(column_indices),
        values.take(column_indices * n_rows + row_indices),
    )


def _coalesce_tables(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Concatenate tables from small files into larger batches to reduce transfer overhead."""
    buffer, n_bytes = [], 0
    for table in tables:
        buffer.append(table)
        n_bytes += table.get_total_buffer_size()
        if n_bytes >= BYTES_PER_BATCH:
            yield from pa.concat_tables(buffer).combine_chunks().to_batches()
            buffer, n_bytes = [], 0
    if buffer:
        yield from pa.concat_tables(buffer).combine_chunks().to_batches()
