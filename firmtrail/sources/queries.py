"""Ingestion entry points. Each takes a SparkSession and the folder containing the input tables.

Any output is written to a new scratch folder; inputs are never modified.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from firmtrail.functions.calendar import utc_now
from firmtrail.reporting import build_report
from firmtrail.sources import discovery, freshness, manifest, raw_files
from firmtrail.sources.drift import schema_drift
from firmtrail.sources.families import (
    ELEMENTS,
    FAMILIES,
    REGISTER,
    REPORTS,
    TAX,
    Family,
)
from firmtrail.sources.lake import Lake
from firmtrail.sources.snapshots import SnapshotStore
from firmtrail.sources.tables import LINEAGE, SNAPSHOT_KEY, read_table, read_tables
from firmtrail.storage.scratch import create_scratch_folder


def discover_download_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current download links on each publisher page and report missing required links."""
    links = discovery.discover_links(read_table(spark, data_dir, "publisher_pages"))
    return build_report(
        links, "Required links that publisher pages lack", "is_missing"
    ).rows


def failed_publisher_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publisher pages that lack required links, along with the missing links."""
    pages = read_table(spark, data_dir, "publisher_pages")
    return discovery.get_failed_pages(discovery.discover_links(pages))


def register_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each new file version once and return the outcome of every download."""
    existing_tables = read_tables(spark, data_dir, "manifest")
    store = SnapshotStore(
        spark, create_scratch_folder(spark, "snapshots"), existing_tables
    )
    attempts = store.register(read_table(spark, data_dir, "downloads")).rows
    return attempts.select(
        "download_id", "source_name", "outcome", "sha256", "size_bytes", "local_path"
    )


def verify_snapshot_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing files, size or hash mismatches and duplicate manifest entries."""
    problems = raw_files.verify_store(
        **read_tables(spark, data_dir, "manifest", "stored_files")
    )
    return build_report(problems, "Problems in the snapshot store").rows


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each stored snapshot can be converted and, if not, why."""
    entries = raw_files.manifest_entries(read_table(spark, data_dir, "manifest"))
    validation_results = raw_files.check_contents(
        entries, read_table(spark, data_dir, "stored_files")
    )
    return raw_files.audit_files(entries, validation_results).selectExpr(
        "local_path",
        *SNAPSHOT_KEY,
        "family",
        "file_status",
        "array_size(header) AS n_columns",
    )


def convert_pending_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the snapshots not covered by the existing conversion log; return the upserted log."""
    existing_log = read_table(spark, data_dir, "conversion_log")
    lake = Lake(spark, create_scratch_folder(spark, "lake"), existing_log)
    lake.convert(**read_tables(spark, data_dir, "manifest", "stored_files"))
    return lake.conversion_log().selectExpr(
        *SNAPSHOT_KEY,
        "sha256",
        "converter_version",
        *manifest.row_count_exprs(),
        "merge_action",
    )


def read_register_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored register files as string columns with lineage, excluding natural persons."""
    return _convert_family(spark, data_dir, REGISTER)


def read_tax_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of the stored tax files, without self-employed persons and non-residents."""
    return _convert_family(spark, data_dir, TAX)


def read_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored annual-report files as string columns with lineage."""
    return _convert_family(spark, data_dir, REPORTS)


def read_element_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored element files for all fiscal years as string columns with lineage."""
    return _convert_family(spark, data_dir, ELEMENTS)


def lake_schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all stored files and return the schema drift: columns publishers added or dropped."""
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    lake.convert(**read_tables(spark, data_dir, "manifest", "stored_files"))
    return schema_drift(lake)


def privacy_filtered_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed records to a lake and count the rows the privacy filter drops per snapshot."""
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    lake.load(
        {family: read_table(spark, data_dir, family.table) for family in FAMILIES}
    )
    log = lake.conversion_log()
    return log.selectExpr("table_name", *SNAPSHOT_KEY, *manifest.row_count_exprs())


def source_freshness(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Return the time since each source's last check and last change; report freshness errors."""
    tables = read_tables(spark, data_dir, "manifest", "check_log")
    source_ages = freshness.source_freshness(**tables, now=now or utc_now())
    return build_report(
        source_ages, "Sources that have gone stale", "freshness = 'error'"
    ).rows


def lake_freshness(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Check whether each lake feed has received rows within its freshness threshold."""
    lake_rows = {
        family: read_table(spark, data_dir, family.table) for family in FAMILIES
    }
    return freshness.lake_freshness(lake_rows, now or utc_now())


def _convert_family(spark: SparkSession, data_dir: str, family: Family) -> DataFrame:
    """Convert one source family, counting dropped records and reporting unreadable files."""
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    lake.convert(
        **read_tables(spark, data_dir, "manifest", "stored_files"), families=[family]
    )
    return lake.rows(family).selectExpr(*family.fields, *LINEAGE)
