"""Builders for test input rows and files. All companies, figures and addresses are synthetic."""

import csv
import hashlib
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from firmtrail.sources.families import TAX, Family
from firmtrail.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}
SECTIONS = [
    {"section_code": "C", "activity_name": "MAKING THINGS", "section_name": "Making"},
    {"section_code": "F", "activity_name": "BUILDING", "section_name": "Building"},
    {
        "section_code": "G",
        "activity_name": "SELLING; MENDING",
        "section_name": "Selling",
    },
    {"section_code": "H", "activity_name": "CARRYING", "section_name": None},
]


class Stopped(Exception):
    """Raised to simulate a killed process."""


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the given input table's schema; missing columns are null."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all input tables and return the folder. All but `sections` default to empty."""
    folder.mkdir(exist_ok=True)
    tables = {"sections": SECTIONS, **tables}
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_tables(data_dir: str, *table_names: str) -> list[list[dict]]:
    return [
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist() for name in table_names
    ]


def make_snapshot_rows(
    source_name: str,
    snapshot_id: str,
    records: Iterable[Mapping],
    retrieved_at: datetime | None = None,
) -> list[dict]:
    """Add lineage columns to the records as if they were parsed from a single file."""
    lineage = {
        "source_name": source_name,
        "snapshot_id": snapshot_id,
        "file_sha256": sha256(f"{source_name}/{snapshot_id}".encode()),
        "retrieved_at": retrieved_at
        or datetime.fromisoformat(snapshot_id.removesuffix("Z")),
    }
    return [
        {**record, **lineage, "source_row": row_number}
        for row_number, record in enumerate(records, 1)
    ]


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def to_csv_bytes(lines: Iterable[Sequence], delimiter: str = ";", **dialect) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter, **dialect).writerows(lines)
    return buffer.getvalue().encode()


def to_zip_bytes(*members: bytes, folder: str = "") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        if folder:
            archive.mkdir(folder)
        for index, content in enumerate(members):
            archive.writestr(
                zipfile.ZipInfo(f"{folder}{index}.csv"), content, zipfile.ZIP_DEFLATED
            )
    return buffer.getvalue()


def make_source_file(
    family: Family, records: Iterable[Mapping], header: Sequence[str] | None = None
) -> bytes:
    """Serialize records in the publisher's format: CSV for tax, otherwise zipped CSV with a BOM."""
    header = header or family.fields
    lines = [header, *([record.get(name) for name in header] for record in records)]
    csv_bytes = to_csv_bytes(lines, family.delimiter)
    return csv_bytes if family is TAX else to_zip_bytes(b"\xef\xbb\xbf" + csv_bytes)


def file_name(source_name: str) -> str:
    return "data.csv" if source_name.startswith("tax_") else "data.zip"


def make_download_row(
    download_id: int, source_name: str, retrieved_at: str, content: bytes, **overrides
) -> dict:
    return {
        "download_id": download_id,
        "source_name": source_name,
        "url": f"https://open.example/{source_name}",
        "file_name": file_name(source_name),
        "retrieved_at": datetime.fromisoformat(retrieved_at),
        "content_length": len(content),
        "content": content,
        **overrides,
    }


def make_stored_file_row(
    source_name: str, snapshot_id: str, content: bytes, **overrides
) -> dict:
    """Build a row for a registered file, usable in both `manifest` and `stored_files`."""
    return {
        "local_path": f"raw/{source_name}/{snapshot_id}/{file_name(source_name)}",
        "source_name": source_name,
        "url": f"https://open.example/{source_name}",
        "retrieved_at_utc": f"{snapshot_id[:10]}T10:00:00Z",
        "size_bytes": str(len(content)),
        "sha256": sha256(content),
        "content": content,
        **overrides,
    }
