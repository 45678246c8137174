"""Read CSV and zip files of any size by path, with exact record numbers.

Quoted fields can contain line breaks, so a byte offset alone does not identify a record boundary.
Files are therefore split into byte ranges and read in three passes:

1. A range's first line starts either outside or inside quotes. For both cases, find the offset of
   its first record and whether it ends inside quotes. Window functions over this per-range
   metadata then determine which case applies.
2. Validate and count the records from each range's first record up to the next range's first.
3. Number the records using a running sum of the counts, and read the ranges of valid files.

Zip archives are not splittable, so large ones are first decompressed to the shared folder.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from firmtrail.functions.measures import value_if
from firmtrail.functions.parsing import snapshot_time, format_utc_timestamp
from firmtrail.functions.text import extract_group, comma_separated, literal
from firmtrail.operators.frames import aggregate
from firmtrail.sources import delimited
from firmtrail.sources.families import Family
from firmtrail.sources.files import (
    CUTOFF_IN_NAME,
    FILE_NAME,
    TASK_BYTES,
    list_folder,
    open_file,
    tasks_for,
    with_size_and_hash,
    write_unique_file,
)
from firmtrail.sources.raw_files import DELIMITER, VALIDATION_RESULT_SCHEMA, is_archive
from firmtrail.sources.records import File, describe_files, read_records
from firmtrail.sources.tables import FILE_LINEAGE, SNAPSHOT_KEY
from firmtrail.storage.scratch import materialize

RANGE_BYTES = TASK_BYTES
LOOKAHEAD_BYTES = 64 * 1024
FILE_COLUMNS = (*FILE_LINEAGE, "file_uri")
AUDIT_SCHEMA = (
    "source_name string, snapshot_id string, file_number int, local_path string,"
    f" is_snapshot_whole boolean, {VALIDATION_RESULT_SCHEMA}, rows_kept bigint, rows_dropped bigint"
)


@dataclass(frozen=True)
class CheckedFiles:
    """Validation results, one row per byte range, and the number of tasks to read the ranges with."""

    ranges: DataFrame
    n_tasks: int

    def verdicts(self) -> DataFrame:
        """Return one row per file with its status and, if 'ok', its header and record count."""
        is_valid = "every(file_status = 'ok')"
        return aggregate(
            self.ranges,
            [
                *SNAPSHOT_KEY,
                "file_number",
                "file_uri AS local_path",
                "is_snapshot_whole",
            ],
            "min_by(file_status, file_status = 'ok') AS file_status",
            f"{value_if('min_by(header, offset)', is_valid)} AS header",
            f"{value_if('sum(n_records)', is_valid)} AS n_records",
        )

    def audit(self, kept: DataFrame) -> DataFrame:
        """Return `verdicts` with kept and dropped row counts, given the `kept` subset of `records`."""
        join_key = [*SNAPSHOT_KEY, "file_number"]
        files = self.verdicts()
        rows_kept = value_if("coalesce(n_kept, 0)", "is_snapshot_whole")
        return files.join(
            aggregate(kept, join_key, "count(*) AS n_kept"), join_key, "left"
        ).selectExpr(
            *files.columns,
            f"{rows_kept} AS rows_kept",
            f"n_records - {rows_kept} AS rows_dropped",
        )

    def records(
        self,
        family: Family,
        header_names: Mapping[str, str],
        snapshot_filter: str = "true",
    ) -> DataFrame:
        """Read the records of snapshots whose files are all valid, before privacy filtering.

        `file_row` is the row number within `file_number`; `source_row` spans the whole snapshot.
        `snapshot_filter` is a SQL predicate that selects the snapshots to read.
        """
        passthrough_columns = [
            *FILE_LINEAGE,
            "file_number",
            "file_offset",
            "snapshot_offset",
        ]
        readable = self.ranges.filter(
            f"is_snapshot_whole AND n_records > 0 AND {snapshot_filter}"
        )
        repartitioned = readable.repartitionByRange(self.n_tasks, "file_uri", "start")
        return read_records(
            repartitioned, _read_range, passthrough_columns, family.fields, header_names
        ).selectExpr(
            "* EXCEPT (record_number, file_offset, snapshot_offset)",
            "file_offset + record_number AS file_row",
            "snapshot_offset + record_number AS source_row",
        )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files at `<folder>/<source_name>/<snapshot_id>/<file>` with hashes and lineage.

    Both folder names may be percent-encoded and may be Hive-style (`source_name=...`).
    `retrieved_at` is parsed from the snapshot id, falling back to the file's modification time.
    """

    def parse_partition_value(position: int, column: str) -> str:
        encoded = extract_group(
            f"split_part(file_uri, '/', {position})", rf"(?s)\A(?:{column}=)?(.*)"
        )
        return f"coalesce(try_url_decode(replace({encoded}, '+', '%2B')), {encoded}) AS {column}"

    files = with_size_and_hash(list_folder(spark, folder)).selectExpr(
        parse_partition_value(-3, "source_name"),
        parse_partition_value(-2, "snapshot_id"),
        "sha256 AS file_sha256",
        f"coalesce({snapshot_time('snapshot_id')}, modified_at) AS retrieved_at",
        f"{CUTOFF_IN_NAME} AS cutoff_date",
        "file_uri",
        "size_bytes AS file_bytes",
    )
    return materialize(files)


def build_snapshot_manifest(files: DataFrame) -> DataFrame:
    """Build one manifest row, including `snapshot_id`, per snapshot returned by `list_files`.

    A single-file snapshot uses its file's hash. A multi-file snapshot uses the hash of its file
    hashes, concatenated in URI order.
    """
    hashes = "array_join(sort_array(collect_list(struct(file_uri, file_sha256))).file_sha256, '')"
    folders = comma_separated(
        f"replace({column}, '/', '%2F')" for column in SNAPSHOT_KEY
    )
    return aggregate(
        files,
        SNAPSHOT_KEY,
        f"concat_ws('/', 'raw', {folders}, min({FILE_NAME})) AS local_path",
        "min(file_uri) AS url",
        f"{format_utc_timestamp('max(retrieved_at)')} AS retrieved_at_utc",
        "string(max(cutoff_date)) AS cutoff_date",
        "string(sum(file_bytes)) AS size_bytes",
        f"if(count(*) = 1, {hashes}, sha2({hashes}, 256)) AS sha256",
    )


def check_files(
    files: DataFrame,
    family: Family | None,
    work_folder: str,
    range_bytes: int = RANGE_BYTES,
    header_names: Mapping[str, str] | None = None,
) -> CheckedFiles:
    """Find record boundaries and validate (passes 1 and 2) files in the `list_files` format.

    If `family` is None, it is inferred from each source name. Large zips are decompressed to
    `work_folder` and left there.
    """
    text_files = _resolve_text_files(files, family, work_folder, range_bytes)
    n_tasks = tasks_for(text_files, "text_bytes", range_bytes)
    ranges = text_files.selectExpr(
        "*",
        f"explode(sequence(0L, greatest(text_bytes - 1, 0), {range_bytes}L)) AS offset",
    )

    def map_ranges(df: DataFrame, describe, added_schema: str) -> DataFrame:
        repartitioned = df.repartitionByRange(n_tasks, "file_uri", "offset")
        return describe_files(repartitioned, describe, df.columns, added_schema)

    scanned = map_ranges(
        ranges,
        partial(_scan_range, range_bytes),
        "first_records array<bigint>, end_states array<int>",
    )
    validated = map_ranges(
        materialize(_resolve_range_bounds(scanned)),
        partial(_check_range, header_names),
        VALIDATION_RESULT_SCHEMA,
    )
    return CheckedFiles(materialize(_add_range_offsets(validated)), n_tasks)


def _resolve_text_files(
    files: DataFrame, family: Family | None, folder: str, range_bytes: int
) -> DataFrame:
    """Resolve the URI and size of each file's text, decompressing large archives."""
    # The store renames its copies; `local_path` preserves the original file name.
    path_column = "local_path" if "local_path" in files.columns else "file_uri"
    text_files = files.selectExpr(
        *FILE_COLUMNS,
        f"{literal(family.delimiter) if family else DELIMITER} AS delimiter",
        "file_uri AS text_uri",
        "file_bytes AS text_bytes",
        f"{is_archive(path_column)} AS is_archive",
    )
    decompressed = describe_files(
        text_files.repartitionByRange(
            tasks_for(files, task_bytes=range_bytes), "file_uri"
        ),
        partial(_decompress_if_large, folder, range_bytes),
        [*FILE_COLUMNS, "delimiter"],
        "text_uri string, text_bytes bigint, is_archive boolean",
    )
    return materialize(decompressed)


def _resolve_range_bounds(scanned: DataFrame) -> DataFrame:
    """Add each range's record-aligned `start` and `end` offsets and its file's `ends_quoted` flag.

    A range either resets the quote state to a fixed value, preserves it or flips it. The state is
    therefore the last reset value plus the number of flips since, modulo 2. The windows operate on
    one row per range.
    """
    file_window = "PARTITION BY file_uri ORDER BY offset"
    later_ranges = (
        f"{file_window} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    reset_state = value_if("end_states[0] + n_flips", "end_states[0] = end_states[1]")
    quote_state = f"int((coalesce(last({reset_state}, true) OVER ({file_window}), 0) + n_flips) % 2)"
    return (
        scanned.selectExpr(
            "*",
            f"count_if(end_states[0] > end_states[1]) OVER ({file_window}) AS n_flips",
        )
        .selectExpr("*", f"{quote_state} AS end_state")
        .selectExpr(
            "*", f"first_records[lag(end_state, 1, 0) OVER ({file_window})] AS start"
        )
        .selectExpr(
            "* EXCEPT (first_records, end_states, n_flips, end_state)",
            f"coalesce(min(start) OVER ({later_ranges}), text_bytes) AS end",
            f"first(end_state) OVER ({file_window} DESC) = 1 AS ends_quoted",
        )
    )


def _add_range_offsets(ranges: DataFrame) -> DataFrame:
    """Add each range's file number, snapshot validity, and record offsets in its file and snapshot.

    The windows operate on one row per range, not per record.
    """
    by_snapshot = f"PARTITION BY {comma_separated(SNAPSHOT_KEY)}"
    records_before = "sum(n_records) OVER ({} ROWS UNBOUNDED PRECEDING) - n_records"
    return ranges.selectExpr(
        "*",
        f"dense_rank() OVER ({by_snapshot} ORDER BY file_uri) AS file_number",
        f"every(file_status = 'ok') OVER ({by_snapshot}) AS is_snapshot_whole",
        records_before.format(f"{by_snapshot} ORDER BY file_uri, offset")
        + " AS snapshot_offset",
        records_before.format(f"{by_snapshot}, file_uri ORDER BY offset")
        + " AS file_offset",
    )


def _decompress_if_large(folder: str, range_bytes: int, file: File) -> File:
    if not file["is_archive"]:
        return {}
    try:
        with open_file(file["text_uri"]) as source, delimited.open_member(source) as (
            member,
            size,
        ):
            if size <= range_bytes:
                return {"text_bytes": size}
            name = write_unique_file(member, folder)
    except delimited.BadArchiveError:
        # Treat the archive as a single range so that validation reopens it and reports the error.
        return {"text_bytes": 0}
    return {"text_uri": f"{folder}/{name}", "text_bytes": size, "is_archive": False}


def _scan_range(range_bytes: int, piece: File) -> File:
    """Find the first record offset and final quote state of the lines that start in a range.

    Both are computed for each possible initial state: outside quotes and inside quotes.
    """
    offset = piece["offset"]
    size = piece["text_bytes"]
    if size <= range_bytes:
        return {"first_records": [0, None], "end_states": [0, 0]}
    with open_file(piece["text_uri"]) as file:
        range_end = min(offset + range_bytes, size)
        start = _find_line_start(file, offset, range_end)
        end = start if start == range_end else _find_line_start(file, range_end, size)
        lines = file.read_at(end - start, start)
    if not lines:
        return {"first_records": [None, None], "end_states": [0, 1]}
    lines = lines if offset else lines.removeprefix(codecs.BOM_UTF8)
    partial_record_bytes = delimited.find_quoted_record_end(lines, piece["delimiter"])
    cases = (lines, b'"' + lines)
    return {
        "first_records": [start, partial_record_bytes and start + partial_record_bytes],
        "end_states": [
            int(delimited.ends_inside_quotes(case, piece["delimiter"]))
            for case in cases
        ],
    }


def _find_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the first line start at or after `offset`, or `limit` if there is none before it."""
    if not offset:
        return 0
    for position in range(offset - 1, limit, LOOKAHEAD_BYTES):
        if line_break := delimited.LINE_BREAK.search(
            file.read_at(LOOKAHEAD_BYTES, position)
        ):
            return min(position + line_break.end(), limit)
    return limit


def _check_range(header_names: Mapping[str, str] | None, piece: File) -> File:
    def iter_tables() -> Iterator[pa.Table]:
        if piece["ends_quoted"]:
            raise delimited.BadCsvError("A quote is not closed.")
        yield from _read_range(
            piece | {"header": _read_header(piece) if piece["start"] else None}
        )

    return delimited.validate_file(iter_tables(), header_names)


def _read_header(piece: File) -> list[str]:
    with open_file(piece["text_uri"]) as file:
        return delimited.read_header(file, piece["delimiter"], LOOKAHEAD_BYTES)


def _read_range(piece: File) -> Iterator[pa.Table]:
    start = piece["start"]
    is_zip = piece["is_archive"]
    if start is None:
        return
    with open_file(piece["text_uri"]) as file:
        stream = file if is_zip else file.get_stream(start, piece["end"] - start)
        header = piece["header"] if start else None
        yield from delimited.read_file(stream, is_zip, piece["delimiter"], header)
