"""Input table schemas and readers. Identifiers are strings to preserve leading zeros."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmtrail.functions.text import comma_separated
from firmtrail.sources.families import FAMILIES

LINEAGE_TYPES = {
    "source_name": "string",
    "snapshot_id": "string",
    "file_sha256": "string",
    "retrieved_at": "timestamp_ntz",
    "cutoff_date": "date",
    "source_row": "bigint",
}
LINEAGE = tuple(LINEAGE_TYPES)
FILE_LINEAGE = tuple(column for column in LINEAGE if column != "source_row")
SNAPSHOT_KEY = ("source_name", "snapshot_id")
ROW_KEY = (*SNAPSHOT_KEY, "source_row")


def string_schema(*names: str) -> str:
    """Build a DDL schema in which every column is a string."""
    return comma_separated(f"{name} string" for name in names)


_LINEAGE_SCHEMA = comma_separated(
    f"{name} {data_type}" for name, data_type in LINEAGE_TYPES.items()
)

SCHEMAS = {
    **{
        family.table: f"{string_schema(*family.fields)}, {_LINEAGE_SCHEMA}"
        for family in FAMILIES
    },
    "sections": string_schema("section_code", "activity_name", "section_name"),
    "downloads": (
        "download_id bigint, source_name string, url string, file_name string,"
        " retrieved_at timestamp_ntz, last_modified_at timestamp_ntz, cutoff_date date,"
        " content_length bigint, content binary"
    ),
    "stored_files": "local_path string, content binary",
    "manifest": string_schema(
        "local_path",
        "source_name",
        "url",
        "retrieved_at_utc",
        "last_modified_utc",
        "cutoff_date",
        "size_bytes",
        "content_length",
        "sha256",
    ),
    "conversion_log": string_schema(
        "source_name",
        "snapshot_id",
        "sha256",
        "converter_version",
        "rows_total",
        "rows_kept",
        "rows_dropped",
        "parquet_path",
        "converted_at_utc",
    ),
    "check_log": string_schema(
        "checked_at_utc",
        "source_name",
        "url",
        "check_result",
        "sha256",
        "size_bytes",
        "local_path",
    ),
    "publisher_pages": (
        "page_id bigint, page_kind string, page_url string, fetched_at timestamp_ntz, html string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a folder of files."""
    return read_table_at(spark, f"{data_dir}/{name}.parquet", name)


def read_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the named table from Parquet or, if the path ends in '.csv', from CSV with a header.

    CSV is intended for all-string tables maintained by hand or by other tools, such as the sector
    list.
    """
    if not path.lower().endswith(".csv"):
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    df = spark.read.csv(path, header=True, escape='"', multiLine=True, mode="FAILFAST")
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    return df.selectExpr(
        *(f"cast({column} AS {data_type}) AS {column}" for column, data_type in fields)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}
