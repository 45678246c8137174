"""Tests that the snapshot store deduplicates content, preserves bytes and logs every attempt."""

import os
from datetime import UTC, date, datetime

import pytest

from firmtrail.sources.landing import read_landed_files
from firmtrail.sources.manifest import find_malformed_values
from firmtrail.sources.raw_files import verify_store
from firmtrail.sources.snapshots import SnapshotStore
from firmtrail.sources.tables import read_table_at
from tests.support.compare import collect_sorted_values
from tests.support.made_up import (
    Stopped,
    make_download_row,
    make_df,
    make_stored_file_row,
)

DOWNLOADS = [
    make_download_row(1, "tax_a", "2026-09-24 06:00", b"A"),
    make_download_row(2, "tax_a", "2026-09-24 09:00", b"A"),
    make_download_row(3, "tax_a", "2026-09-24 12:00", b"B", content_length=2),
    make_download_row(4, "tax_a", "2026-09-24 15:00", b"B"),
    make_download_row(5, "tax_a", "2026-09-24 15:00", b"C", content_length=None),
    make_download_row(6, "tax_a", "2026-09-25 06:00", b"A"),
    make_download_row(7, "tax_b", "2026-09-25 06:00", b"A"),
]
EXPECTED_OUTCOMES = [
    (1, "new", "raw/tax_a/2026-09-24/data.csv"),
    (2, "unchanged", "raw/tax_a/2026-09-24/data.csv"),
    (3, "incomplete", None),
    (4, "new", "raw/tax_a/2026-09-24T150000Z/data.csv"),
    (5, "new", "raw/tax_a/2026-09-24T150000Z-5/data.csv"),
    (6, "unchanged", "raw/tax_a/2026-09-24/data.csv"),
    (7, "new", "raw/tax_b/2026-09-25/data.csv"),
]


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path))


def register(spark, store, downloads):
    attempts_df = store.register(make_df(spark, "downloads", downloads)).rows
    return collect_sorted_values(attempts_df, "download_id", "outcome", "local_path")


def assert_store_deduplicated(store):
    assert collect_sorted_values(store.stored_files(), "string(content)") == [
        ("A",),
        ("A",),
        ("B",),
        ("C",),
    ]
    assert store.manifest().count() == 4
    assert collect_sorted_values(store.check_log().groupBy("check_result").count()) == [
        ("new", 4),
        ("unchanged", 2),
    ]
    assert verify_store(store.manifest(), store.stored_files()).collect() == []


def test_registration_is_idempotent(spark, store):
    assert register(spark, store, DOWNLOADS) == EXPECTED_OUTCOMES
    assert register(spark, store, DOWNLOADS) == EXPECTED_OUTCOMES
    assert_store_deduplicated(store)


def test_incremental_registration_recovers_from_interrupted_commit(
    spark, store, stop_at_commit
):
    assert register(spark, store, DOWNLOADS[:4]) == EXPECTED_OUTCOMES[:4]
    stop_at_commit()
    with pytest.raises(Stopped):
        register(spark, store, DOWNLOADS[2:])
    assert register(spark, store, DOWNLOADS[2:]) == EXPECTED_OUTCOMES[2:]
    assert_store_deduplicated(store)


def test_orphan_file_is_not_mistaken_for_new_snapshot(spark, tmp_path):
    orphans_df = make_df(
        spark, "stored_files", [make_stored_file_row("tax_a", "2026-09-24", b"stray")]
    )
    store = SnapshotStore(spark, str(tmp_path), {"stored_files": orphans_df})
    assert register(spark, store, DOWNLOADS) == EXPECTED_OUTCOMES
    assert_store_deduplicated(store)


def test_landed_files_are_read_as_downloads(spark, tmp_path):
    path = tmp_path / "reports_a" / "1.reports_until_31082026_0.zip"
    path.parent.mkdir()
    path.write_bytes(b"\x00\xff")
    os.utime(path, (0, datetime(2026, 9, 3, 11, tzinfo=UTC).timestamp()))
    landed_df = read_landed_files(spark, str(tmp_path))
    assert (
        landed_df.dtypes[:-2] == make_df(spark, "downloads", []).drop("content").dtypes
    )
    columns = [
        "source_name",
        "file_name",
        "retrieved_at",
        "cutoff_date",
        "file_uri",
        "file_bytes",
    ]
    assert collect_sorted_values(landed_df, *columns) == [
        (
            "reports_a",
            path.name,
            datetime(2026, 9, 3, 11),
            date(2026, 8, 31),
            f"file:{path}",
            2,
        )
    ]


def test_rejects_truncated_landed_files_and_copies_complete_ones(
    spark, tmp_path, caplog
):
    # Synthetic HTTP responses; the first is a redirect.
    headers = (
        "HTTP/1.1 302 Found\r\nContent-Length: 0\r\n\r\n"
        "HTTP/2 200\r\ncontent-length: 8\r\nLast-Modified: Thu, 03 Sep 2026 10:15:00 GMT\r\n\r\n"
    )
    folder = tmp_path / "landed" / "tax_a"
    folder.mkdir(parents=True)
    for name, content in {"whole": "a\n123456", "short": "a\n123", "empty": ""}.items():
        (folder / name).write_text(content)
        (folder / f"{name}.headers").write_text(headers)
    (folder / "undeclared").write_text("a\n1")

    store = SnapshotStore(spark, str(tmp_path / "store"))
    report = store.register(read_landed_files(spark, str(folder.parent)))
    modified_at = datetime(2026, 9, 3, 10, 15)
    assert collect_sorted_values(
        report.rows, "file_name", "outcome", "last_modified_at"
    ) == [
        ("empty", "incomplete", modified_at),
        ("short", "incomplete", modified_at),
        ("undeclared", "new", None),
        ("whole", "new", modified_at),
    ]
    assert "without a declared length, which may be cut short: 1" in caplog.text

    copies = {path.read_text(): path for path in tmp_path.glob("store/*/copies/*")}
    assert sorted(copies) == ["a\n1", "a\n123456"]
    assert store.tables.unused_folders(1) == []
    copies["a\n1"].write_text("a\n2")
    problems_df = verify_store(store.manifest(), store.stored_files())
    assert collect_sorted_values(problems_df, "problem") == [("hash_mismatch",)]


def test_csv_table_is_read_by_column_name_without_type_inference(spark, tmp_path):
    path = tmp_path / "sections.csv"
    path.write_text('section_name,section_code,activity_name\n,01,"FISH, ""FRESH"""\n')
    assert collect_sorted_values(read_table_at(spark, str(path), "sections")) == [
        ("01", 'FISH, "FRESH"', None)
    ]


def test_malformed_metadata_values_are_reported(spark):
    entry = make_stored_file_row(
        "tax_a", "2026-09-24", b"A", size_bytes="1 kB", cutoff_date=""
    )
    malformed_df = find_malformed_values(
        make_df(spark, "manifest", [entry]), make_df(spark, "conversion_log", [])
    )
    assert collect_sorted_values(malformed_df) == [
        ("manifest", "tax_a", entry["local_path"], "size_bytes", "1 kB", "malformed")
    ]
