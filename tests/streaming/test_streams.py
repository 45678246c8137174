"""Tests that streams match the batch result regardless of micro-batch boundaries and restarts."""

import random
from itertools import groupby
from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from firmtrail.operators.scd2 import check_history_integrity
from firmtrail.sources import tables
from firmtrail.sources.families import FAMILIES, NATURAL_PERSON_FORM, REGISTER
from firmtrail.streaming.checks import CheckActivityStream
from firmtrail.streaming.elements import ElementValuesStream
from firmtrail.streaming.ingest import DownloadStream
from firmtrail.streaming.register import CompanyHistoryStream
from firmtrail.streaming.tax import LatestQuartersStream, RevisionsStream
from tests.support import by_hand
from tests.support.compare import (
    assert_matches_definition,
    assert_same_rows,
    get_sql_definition_rows,
    collect_sorted_values,
)
from tests.support.made_up import (
    make_arrow_table,
    make_download_row,
    make_source_file,
    read_tables,
    make_snapshot_rows,
)


@pytest.fixture
def deliver(tmp_path):
    """Write any given rows to the landing folder, then run a stream from its checkpoint until caught up."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_run(stream, rows=None):
        if rows is not None:
            file_name = f"{len(list(landing_dir.iterdir()))}.parquet"
            pq.write_table(
                make_arrow_table(stream.input_table, rows), landing_dir / file_name
            )
        stream.catch_up(str(landing_dir))

    return write_and_run


@pytest.fixture
def deliver_with_stops(deliver, stop_at_commit, messy_dir, monkeypatch):
    """Run three randomized batches, interrupting one before its commit and one after.

    The first two are compacted together, and the third is merged with them on read.
    """
    monkeypatch.setattr("firmtrail.storage.tables.FOLD_EVERY", 2)

    def run(stream):
        [rows] = read_tables(messy_dir, stream.input_table)
        random.Random(4).shuffle(rows)
        deliver(stream, rows[0::3])
        for offset, after_commit in ((1, False), (2, True)):
            stop_at_commit(after=after_commit)
            with pytest.raises(StreamingQueryException, match="Stopped"):
                deliver(stream, rows[offset::3])
            deliver(stream)
        deliver(stream)

    return run


@pytest.mark.parametrize(
    ("kind", "definition"),
    [
        (LatestQuartersStream, "tax_quarters_latest"),
        (RevisionsStream, "tax_revisions"),
        (ElementValuesStream, "resolved_figures"),
        (CheckActivityStream, "weekly_check_activity"),
    ],
)
def test_matches_batch_result_with_out_of_order_rows_and_restarts(
    spark, messy_dir, tmp_path, deliver_with_stops, kind, definition
):
    stream = kind(spark, str(tmp_path))
    deliver_with_stops(stream)
    assert_matches_definition(stream.result(), messy_dir, definition)
    assert stream.tables.current().number == 3

    rejected_keys = {
        itemgetter(*tables.ROW_KEY)(row)
        for row in get_sql_definition_rows(messy_dir, "rejected_values")
        if row["table_name"] == stream.input_table
    }
    if rejected_keys:
        quarantine_df = stream.tables.current().read("quarantine")
        assert collect_sorted_values(quarantine_df, *tables.ROW_KEY) == sorted(
            rejected_keys
        )


def test_batch_does_not_rewrite_existing_files(spark, tmp_path, deliver):
    def make_element_rows(year, snapshot_id, report_id, code):
        record = {"statement_name": "Results", "element_code": code, "value_text": "1"}
        return make_snapshot_rows(
            f"elements_a_{year}", snapshot_id, [record | {"report_id": report_id}]
        )

    stream = ElementValuesStream(spark, str(tmp_path))
    deliver(
        stream,
        make_element_rows(2023, "2026-05-04", "1", "Cash")
        + make_element_rows(2024, "2026-05-04", "2", "Cash"),
    )
    previous_version = stream.tables.current()
    deliver(stream, make_element_rows(2025, "2026-06-04", "2", "Revenue"))

    assert collect_sorted_values(
        stream.result(), "element_report_id", "element_code"
    ) == [
        ("1", "Cash"),
        ("2", "Revenue"),
    ]
    assert stream.tables.current().folders("figures")[:-1] == previous_version.folders(
        "figures"
    )


@pytest.mark.parametrize("kind", [LatestQuartersStream, RevisionsStream])
def test_single_key_batch_writes_at_most_one_row_per_table(
    spark, tmp_path, deliver, kind
):
    record = {"taxpayer_type": "Company", "tax_year": "2025", "data_date": "10.04.2026"}
    records = [record | {"registry_code": str(code)} for code in range(50)]
    stream = kind(spark, str(tmp_path))
    deliver(stream, make_snapshot_rows("tax_a", "2026-04-10", records))
    deliver(stream, make_snapshot_rows("tax_a", "2026-04-11", records[:1]))
    written_folders = tmp_path.glob("streams/*/tables/v00000002-*/*")
    assert max(pq.read_table(folder).num_rows for folder in written_folders) == 1


def test_rejects_state_with_outdated_layout(spark, tmp_path, deliver):
    stream = RevisionsStream(spark, str(tmp_path))
    stream.tables.change().commit(batch_id=-1)
    with pytest.raises(StreamingQueryException, match="older layout"):
        deliver(stream, [])


def test_stream_maps_headers_before_privacy_filter(spark, tmp_path, deliver):
    # The personal data is synthetic.
    records = [{"Kood": "01"}, {"Nimi": "Mari Näidis", "Vorm": NATURAL_PERSON_FORM}]
    content = make_source_file(REGISTER, records, ["Kood", "Nimi", "Vorm"])
    header_names = {"Kood": "registry_code", "Vorm": "legal_form"}
    stream = DownloadStream(spark, str(tmp_path), header_names=header_names)
    deliver(stream, [make_download_row(1, "register_a", "2026-09-24", content)])

    assert collect_sorted_values(stream.lake.rows(REGISTER), "registry_code") == [
        ("01",)
    ]
    for path in tmp_path.glob("lake/**/*.parquet"):
        assert "Mari" not in str(pq.ParquetFile(path).read().to_pylist())


def test_content_is_stored_and_converted_exactly_once(
    spark, messy_dir, tmp_path, deliver_with_stops
):
    stream = DownloadStream(
        spark, str(tmp_path), tables.read_tables(spark, messy_dir, "manifest")
    )
    deliver_with_stops(stream)

    downloads, manifest = read_tables(messy_dir, "downloads", "manifest")
    expected = by_hand.ingested_contents(downloads, manifest)
    assert_same_rows(stream.result(), expected)
    assert stream.snapshots.stored_files().count() == len(expected)
    complete_downloads = [
        row for row in by_hand.register(downloads, manifest) if row["local_path"]
    ]
    assert stream.snapshots.check_log().count() == len(complete_downloads)
    n_lake_rows = sum(stream.lake.rows(family).count() for family in FAMILIES)
    assert n_lake_rows == sum(row["rows_kept"] or 0 for row in expected)


def test_scd2_history_is_valid_after_every_batch(spark, messy_dir, tmp_path, deliver):
    stream = CompanyHistoryStream(spark, str(tmp_path))
    [rows] = read_tables(messy_dir, "register_rows")

    def get_batch_number(row):
        # The second boundary separates two same-day snapshots; the last batch has only rejected rows.
        return sum(
            row["snapshot_id"] > boundary
            for boundary in ("2025-12-30", "2026-03-31", "2027")
        )

    for _, batch in groupby(sorted(rows, key=get_batch_number), get_batch_number):
        deliver(stream, batch)
        assert (
            check_history_integrity(stream.result(), ["registry_code"])
            .filter("NOT is_sound")
            .isEmpty()
        )
    assert_matches_definition(stream.result(), messy_dir, "company_history")


def test_later_same_day_snapshot_supersedes_earlier_one(spark, tmp_path, deliver):
    def make_register_rows(snapshot_id, *codes):
        return make_snapshot_rows(
            "register_a", snapshot_id, [{"registry_code": code} for code in codes]
        )

    stream = CompanyHistoryStream(spark, str(tmp_path))
    deliver(stream, [])
    deliver(
        stream,
        make_register_rows("2026-06-29", "1") + make_register_rows("2026-06-30", "2"),
    )
    assert stream.result().count() == 3
    deliver(stream, make_register_rows("2026-06-30T150000Z", "1"))
    assert collect_sorted_values(
        stream.result(), "registry_code", "n_snapshots_observed"
    ) == [("1", 2)]
    with pytest.raises(StreamingQueryException, match="LateSnapshotError"):
        deliver(stream, make_register_rows("2026-06-28", "1"))
