"""Read files from a downloader's landing folder as download records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmtrail.functions.calendar import timestamp_literal, utc_now
from firmtrail.functions.parsing import COUNT
from firmtrail.functions.text import extract_group, literal
from firmtrail.sources.files import CUTOFF_IN_NAME, FILE_NAME, list_folder, open_file
from firmtrail.sources.records import File, describe_files
from firmtrail.storage.folder import Folder
from firmtrail.storage.scratch import materialize

HEADERS_SUFFIX = ".headers"
DECLARABLE_COLUMNS = (
    "download_id",
    "source_name",
    "url",
    "retrieved_at",
    "last_modified_at",
    "cutoff_date",
    "content_length",
)


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a download record with a `file_uri` for each file at `<folder>/<source_name>/<file>`.

    An optional `<file>.headers` sidecar holds the HTTP response headers in `curl --dump-header`
    format. It provides the content length, which is required to detect truncation, and the
    publisher's modification time. `retrieved_at` is the file's own modification time, and the cutoff
    date is parsed from its name. Files can be any size but must not change while the job runs.
    """
    return materialize(_as_downloads(list_folder(spark, folder)))


def read_declared_files(folder: str, declarations: DataFrame) -> DataFrame:
    """Like `read_landed_files`, for a downloader that declares its delivered files in a table.

    `declarations` has one row per `landed_path` under the folder, and any of `DECLARABLE_COLUMNS`.
    Declared values override those from the file and its headers. Undeclared files are included too.
    A declared file that never landed becomes a download without content, which the store marks
    as incomplete.
    """
    spark = declarations.sparkSession
    declared_columns = [
        column for column in DECLARABLE_COLUMNS if column in declarations.columns
    ]
    declared = declarations.selectExpr(
        f"concat_ws('/', {literal(Folder(spark, folder).location)}, landed_path) AS file_uri",
        *(f"{column} AS declared_{column}" for column in declared_columns),
    )
    listing = list_folder(spark, folder).join(declared, "file_uri", "full")
    modified_at = (
        f"coalesce(modified_at, {timestamp_literal(utc_now())}) AS modified_at"
    )
    downloads = _as_downloads(listing.selectExpr("file_uri", "file_bytes", modified_at))
    columns = (
        (
            f"coalesce(declared_{column}, {column}) AS {column}"
            if column in declared_columns
            else column
        )
        for column in downloads.columns
    )
    return materialize(
        downloads.join(declared, "file_uri", "left").selectExpr(*columns)
    )


def _as_downloads(listing: DataFrame) -> DataFrame:
    is_sidecar = f"endswith(file_uri, '{HEADERS_SUFFIX}')"
    responses = describe_files(
        listing.filter(is_sidecar), _read_text, ["file_uri"], "text string"
    )
    # With redirects, the sidecar holds several responses. Only the last one describes the file.
    last_responses = responses.selectExpr(
        f"left(file_uri, length(file_uri) - {len(HEADERS_SUFFIX)}) AS file_uri",
        f"element_at(split(text, {literal('(?m)^HTTP/')}), -1) AS response",
    )
    last_modified = _extract_header("last-modified", r"\w+, (.*) GMT")
    downloads = listing.filter(f"NOT {is_sidecar}").join(
        last_responses, "file_uri", "left"
    )
    return downloads.selectExpr(
        "shiftrightunsigned(xxhash64(file_uri), 1) AS download_id",
        "split_part(file_uri, '/', -2) AS source_name",
        "file_uri AS url",
        f"{FILE_NAME} AS file_name",
        "modified_at AS retrieved_at",
        f"from_csv({last_modified}, 'at timestamp_ntz',"
        " map('timestampNTZFormat', 'd MMM yyyy HH:mm:ss')).at AS last_modified_at",
        f"{CUTOFF_IN_NAME} AS cutoff_date",
        f"{COUNT.parse(_extract_header('content-length', '([0-9]+)'))} AS content_length",
        "file_uri",
        "file_bytes",
    )


def _extract_header(name: str, value_pattern: str) -> str:
    return extract_group("response", rf"(?im)^{name}:[ \t]*{value_pattern}[ \t]*$")


def _read_text(file: File) -> File:
    with open_file(file["file_uri"]) as stream:
        return {"text": stream.read().decode("latin-1")}
