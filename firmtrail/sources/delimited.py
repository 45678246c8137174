"""Strict CSV parser for Spark tasks: reads a byte stream in blocks into string-typed Arrow tables.

Spark's CSV reader cannot open zip archives, and it repairs input that must be rejected here:
unclosed quotes and invalid UTF-8. A valid file has a header of unique, non-empty names; an optional
byte-order mark; double-quoted fields that escape quotes by doubling them and may span lines; CRLF,
LF or CR line endings; and as many fields per record as the header. Blank lines are skipped, and
empty fields are null whether quoted or not. There is no size limit: memory use scales with the
longest record, not with the file size.
"""

from __future__ import annotations

import codecs
import lzma
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import csv as arrow_csv

BLOCK_BYTES = 4 * 1024 * 1024
LINE_BREAK = re.compile(rb"[\r\n]")

# Standard library exceptions for a corrupt archive, and the message of bzip2's `OSError`.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    RuntimeError,
    ValueError,
)
BZIP2_ERROR_MESSAGE = "Invalid data stream"


class BadArchiveError(Exception):
    """Raised when the input is not a valid zip archive containing exactly one file."""


class BadCsvError(Exception):
    """Raised when the input is malformed CSV."""


class _CsvPatterns(NamedTuple):
    """Regexes for correctly quoted text, an unclosed quoted field, one record and one field."""

    closed: re.Pattern
    open_field: re.Pattern
    record: re.Pattern
    field: re.Pattern


@contextmanager
def open_member(file: BinaryIO) -> Iterator[tuple[BinaryIO, int]]:
    """Yield a stream of the archive's only non-directory member and its uncompressed size.

    Corruption raises `BadArchiveError`. Storage errors propagate so that Spark can retry the task.
    """
    try:
        archive = zipfile.ZipFile(file)
        [member] = [
            member for member in archive.infolist() if not member.filename.endswith("/")
        ]
        if member.header_offset < 0:
            raise BadArchiveError("The archive has lost its start.")
        yield archive.open(member), member.file_size
    except CORRUPT_ARCHIVE_ERRORS as error:
        raise BadArchiveError(str(error)) from error
    except OSError as error:
        if error.args != (BZIP2_ERROR_MESSAGE,):
            raise
        raise BadArchiveError(BZIP2_ERROR_MESSAGE) from error


@contextmanager
def open_text(file: BinaryIO, is_archive: bool) -> Iterator[BinaryIO]:
    """Yield the CSV byte stream of a plain or zipped file."""
    if not is_archive:
        yield file
        return
    with open_member(file) as (stream, _):
        try:
            yield stream
        except BadCsvError:
            # A corrupt archive may look like bad CSV. Read to the end to verify its checksum.
            while stream.read(BLOCK_BYTES):
                pass
            raise


def read_file(
    file: BinaryIO,
    is_archive: bool,
    delimiter: str,
    header: Sequence[str] | None = None,
) -> Iterator[pa.Table]:
    """Read a plain or zipped file with `read_tables`."""
    with open_text(file, is_archive) as stream:
        yield from read_tables(stream, delimiter, header)


def validate_file(
    tables: Iterable[pa.Table], header_names: Mapping[str, str] | None = None
) -> dict[str, Any]:
    """Read a whole file and return its `file_status`, plus `header` and `n_records` if 'ok'.

    Column names must remain unique after the `header_names` mapping is applied.
    """
    header, n_records = None, 0
    try:
        for table in tables:
            header, n_records = table.column_names, n_records + table.num_rows
    except BadArchiveError:
        return {"file_status": "bad_archive"}
    except BadCsvError:
        return {"file_status": "bad_csv"}
    if (
        header
        and header_names
        and len(set(map(header_names.get, header, header))) < len(header)
    ):
        return {"file_status": "bad_csv"}
    return {"file_status": "ok", "header": header, "n_records": n_records}


def read_tables(
    stream: BinaryIO,
    delimiter: str,
    header: Sequence[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.Table]:
    """Yield Arrow tables of data records in file order. Pass `header` when starting mid-file."""
    for block in _iter_blocks(stream, delimiter, block_bytes, is_start=not header):
        if header:
            yield parse_block(block, delimiter, header)
        elif header := _parse_header(block, delimiter):
            yield parse_block(block, delimiter, header).slice(1)
    if not header:
        raise BadCsvError("There is no header.")


def read_header(
    stream: BinaryIO, delimiter: str, block_bytes: int = BLOCK_BYTES
) -> list[str]:
    """Return the column names from the first record."""
    for block in _iter_blocks(stream, delimiter, block_bytes, is_start=True):
        if header := _parse_header(block, delimiter):
            return header
    raise BadCsvError("There is no header.")


def parse_block(block: bytes, delimiter: str, header: Sequence[str]) -> pa.Table:
    """Parse a block of complete records into string columns."""
    # Prepend a line break so Arrow does not treat a leading U+FEFF as a byte-order mark.
    data = b"\n" + block
    try:
        return arrow_csv.read_csv(
            pa.BufferReader(data),
            arrow_csv.ReadOptions(
                column_names=header, use_threads=False, block_size=len(data)
            ),
            arrow_csv.ParseOptions(delimiter=delimiter, newlines_in_values=True),
            arrow_csv.ConvertOptions(
                column_types=dict.fromkeys(header, pa.string()),
                null_values=[""],
                strings_can_be_null=True,
            ),
        )
    except pa.ArrowInvalid as error:
        raise BadCsvError("A record has the wrong width or is not UTF-8.") from error


def ends_inside_quotes(lines: bytes, delimiter: str) -> bool:
    """Check if `lines`, read from a record boundary, end inside quotes with no earlier error."""
    patterns = _compile_patterns(delimiter)
    return bool(
        patterns.open_field.fullmatch(lines, patterns.closed.match(lines).end())
    )


def find_quoted_record_end(lines: bytes, delimiter: str) -> int | None:
    """Return the record's end offset, assuming `lines` start inside quotes, or None if no match."""
    match = _compile_patterns(delimiter).record.match(b'"' + lines)
    return match and match.end() - 1


def _compile_patterns(delimiter: str) -> _CsvPatterns:
    field_char = rf"[^{re.escape(delimiter)}\r\n]"
    quoted_text = '[^"]*+(?:""[^"]*+)*+'
    valid_quotes = (
        rf'(?<!{field_char})"{quoted_text}"(?!{field_char})|(?<={field_char})"'
    )
    patterns = (
        rf'(?:[^"]++|{valid_quotes})*+',
        f'"{quoted_text}',
        rf'(?:[^"\r\n]++|{valid_quotes})*+[\r\n]',
        rf'(?s)(?:"({quoted_text})"|({field_char}*+))(.)',
    )
    return _CsvPatterns(*(re.compile(pattern.encode()) for pattern in patterns))


def _parse_header(block: bytes, delimiter: str) -> list[str]:
    """Parse the header from a block of complete records. Return [] if all lines are blank."""
    fields = []
    for match in _compile_patterns(delimiter).field.finditer(block.lstrip(b"\r\n")):
        quoted, unquoted, separator = match.groups()
        fields.append(unquoted if quoted is None else quoted.replace(b'""', b'"'))
        if LINE_BREAK.match(separator):
            break
    if b"" in fields or len(set(fields)) < len(fields):
        raise BadCsvError("Header names must be distinct and not empty.")
    try:
        return [field.decode() for field in fields]
    except UnicodeDecodeError as error:
        raise BadCsvError("The header is not UTF-8.") from error


def _complete_records_prefix(data: bytes, delimiter: str) -> bytes:
    """Return the longest prefix of `data` that ends in a line break with all quotes closed."""
    patterns = _compile_patterns(delimiter)
    valid_end = len(data)
    while True:
        end = data.rfind(b"\n", 0, valid_end) + 1
        end = max(end, data.rfind(b"\r", end, valid_end) + 1)
        valid_end = patterns.closed.match(data, 0, end).end()
        if valid_end == end:
            return data[:end]
        if not patterns.open_field.fullmatch(data, valid_end, end):
            raise BadCsvError("Text follows a closing quote.")


def _iter_blocks(
    stream: BinaryIO, delimiter: str, block_bytes: int, is_start: bool
) -> Iterator[bytes]:
    """Split the stream at record boundaries, carrying partial records over to the next block."""
    buffer = (
        stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
        if is_start
        else b""
    )
    while chunk := stream.read(max(block_bytes, len(buffer))):
        buffer += chunk
        if block := _complete_records_prefix(buffer, delimiter):
            yield block
            buffer = buffer[len(block) :]
    if buffer:
        last_line = buffer + b"\n"
        if _complete_records_prefix(last_line, delimiter) != last_line:
            raise BadCsvError("A quote is not closed.")
        yield last_line
