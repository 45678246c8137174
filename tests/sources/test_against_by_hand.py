"""Test ingestion queries against a row-by-row reference implementation, as SQL cannot express them."""

from collections import defaultdict

import pytest

from firmtrail.analysis.queries import content_reversions
from firmtrail.session import run_concurrently
from firmtrail.sources import queries
from firmtrail.sources.families import ELEMENTS, FAMILIES, REGISTER, REPORTS, TAX
from firmtrail.sources.manifest import ROW_COUNTS
from tests.support import by_hand
from tests.support.compare import assert_same_rows
from tests.support.made_up import read_tables

READERS = {
    REGISTER: queries.read_register_files,
    TAX: queries.read_tax_files,
    REPORTS: queries.read_report_files,
    ELEMENTS: queries.read_element_files,
}
QUERIES = [
    queries.discover_download_links,
    queries.failed_publisher_pages,
    queries.register_snapshots,
    queries.raw_file_audit,
    *READERS.values(),
    queries.convert_pending_snapshots,
    queries.lake_schema_merge,
    content_reversions,
]


@pytest.fixture(scope="module")
def audited(data_dir):
    return by_hand.audit(*read_tables(data_dir, "manifest", "stored_files"))


@pytest.fixture(scope="module")
def links(data_dir):
    [pages] = read_tables(data_dir, "publisher_pages")
    return [link for page in pages for link in by_hand.discover_links(page)]


def test_discover_download_links(result_of, links):
    assert_same_rows(result_of(queries.discover_download_links), links)


def test_failed_publisher_pages(result_of, links):
    missing_by_page = defaultdict(list)
    for link in links:
        if link["is_missing"]:
            missing_by_page[link["page_id"]].append(link["link_kind"])
    assert missing_by_page
    assert_same_rows(
        result_of(queries.failed_publisher_pages),
        [
            {"page_id": page, "missing_kinds": ", ".join(sorted(kinds))}
            for page, kinds in missing_by_page.items()
        ],
    )


def test_register_snapshots(result_of, data_dir):
    attempts = by_hand.register(*read_tables(data_dir, "downloads", "manifest"))
    result = result_of(queries.register_snapshots)
    assert_same_rows(
        result, [{name: row[name] for name in result.columns} for row in attempts]
    )


def test_raw_file_audit(result_of, audited):
    expected = [
        {
            "local_path": entry["local_path"],
            "source_name": entry["source_name"],
            "snapshot_id": by_hand.snapshot_id(entry),
            "family": getattr(
                by_hand.get_source_family(entry["source_name"]), "name", None
            ),
            "file_status": file.status,
            "n_columns": len(file.header) or None,
        }
        for entry, file in audited
    ]
    assert_same_rows(result_of(queries.raw_file_audit), expected)


@pytest.mark.parametrize("family", FAMILIES, ids=lambda family: family.name)
def test_read_files(result_of, audited, family):
    expected = by_hand.build_lake_rows(audited, family)
    assert expected
    assert_same_rows(result_of(READERS[family]), expected)


def test_convert_pending_snapshots(result_of, data_dir, audited):
    [existing_rows] = read_tables(data_dir, "conversion_log")
    expected_log = {
        (row["source_name"], row["snapshot_id"]): {
            "sha256": row["sha256"],
            "converter_version": row["converter_version"],
            **{
                name: int(row[name]) if row[name].isdigit() else None
                for name in ROW_COUNTS
            },
            "merge_action": "unchanged",
        }
        for row in existing_rows
    }
    for entry, file in audited:
        key = entry["source_name"], by_hand.snapshot_id(entry)
        fingerprint = {"sha256": entry["sha256"], "converter_version": "1"}
        if (
            file.status == "ok"
            and not fingerprint.items() <= expected_log.get(key, {}).items()
        ):
            action = "replaced" if key in expected_log else "inserted"
            expected_log[key] = fingerprint | file.counts() | {"merge_action": action}
    assert_same_rows(
        result_of(queries.convert_pending_snapshots),
        [
            {"source_name": key[0], "snapshot_id": key[1], **row}
            for key, row in expected_log.items()
        ],
    )


def test_lake_schema_merge(result_of, audited):
    expected = []
    for family in FAMILIES:
        files = [
            (by_hand.snapshot_id(entry), file)
            for entry, file in audited
            if file.family is family
        ]
        records = [record for _, file in files for _, record in file.kept()]
        for column in {name for _, file in files for name in file.header}:
            snapshots_with_column = [
                snapshot_id for snapshot_id, file in files if column in file.header
            ]
            expected.append(
                {
                    "family": family.name,
                    "column_name": column,
                    "n_snapshots": len(snapshots_with_column),
                    "n_snapshots_without": len(files) - len(snapshots_with_column),
                    "first_snapshot_id": min(snapshots_with_column),
                    "last_snapshot_id": max(snapshots_with_column),
                    "n_rows": len(records),
                    "n_filled": sum(
                        record.get(column) is not None for record in records
                    ),
                }
            )
    assert_same_rows(result_of(queries.lake_schema_merge), expected)


def test_content_reversions(result_of, data_dir):
    downloads, manifest, check_log = read_tables(
        data_dir, "downloads", "manifest", "check_log"
    )
    for attempt in by_hand.register(downloads, manifest):
        if attempt["outcome"] == "new":
            manifest.append(attempt)
        if attempt["outcome"] != "incomplete":
            check_log.append(attempt | {"checked_at_utc": attempt["retrieved_at_utc"]})

    reversion_times = defaultdict(set)
    for check in check_log:
        checked_at = by_hand.parse_datetime_strict(check["checked_at_utc"])
        entries_as_of_check = [
            (retrieved_at, entry["local_path"], entry["sha256"])
            for entry in manifest
            if checked_at and entry["source_name"] == check["source_name"]
            if (
                retrieved_at := by_hand.parse_datetime_strict(entry["retrieved_at_utc"])
            )
            if retrieved_at <= checked_at
        ]
        _, latest_path, latest_sha256 = max(
            entries_as_of_check, default=(None, None, check["sha256"])
        )
        if latest_sha256 != check["sha256"]:
            reversion_times[check["source_name"], check["local_path"], latest_path].add(
                checked_at
            )

    assert reversion_times
    result = result_of(content_reversions)
    expected = [
        (*key, len(times), min(times), max(times))
        for key, times in reversion_times.items()
    ]
    assert_same_rows(
        result, [dict(zip(result.columns, row, strict=True)) for row in expected]
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    results = run_concurrently(
        spark, lambda query: query(spark, empty_dir).collect(), QUERIES
    )
    assert results == [[]] * len(QUERIES)
