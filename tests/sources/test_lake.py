"""Tests that conversion is incremental, atomic and idempotent, and never writes dropped records."""

import pyarrow.parquet as pq
import pytest

from firmtrail.sources.families import ELEMENTS, NATURAL_PERSON_FORM, REGISTER, TAX
from firmtrail.sources.lake import Lake
from tests.support.compare import collect_sorted_values
from tests.support.made_up import (
    Stopped,
    make_df,
    make_source_file,
    sha256,
    make_snapshot_rows,
    make_stored_file_row,
)

# Synthetic personal data: this name must never be written to a lake file.
PERSON_RECORD = {
    "taxpayer_name": "Mari Näidis",
    "taxpayer_type": "Self-employed person",
}


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def make_company_record(code, **fields):
    return {"registry_code": code, "taxpayer_type": "Company", **fields}


def convert(spark, lake, files, **options):
    return lake.convert(
        make_df(spark, "manifest", files),
        make_df(spark, "stored_files", files),
        **options,
    )


def collect_registry_codes(lake):
    return collect_sorted_values(
        lake.rows(TAX), "source_name", "source_row", "registry_code"
    )


def read_parquet_as_text(folder):
    return str(
        [pq.ParquetFile(path).read().to_pylist() for path in folder.rglob("*.parquet")]
    )


FILES = [
    make_stored_file_row(
        "tax_a",
        "2026-04-10",
        make_source_file(TAX, [PERSON_RECORD, make_company_record("01")]),
    ),
    make_stored_file_row(
        "tax_b", "2026-04-10", make_source_file(TAX, [make_company_record("02")])
    ),
]
EXPECTED_CODES = [("tax_a", 2, "01"), ("tax_b", 1, "02")]


def test_only_pending_snapshots_are_converted(spark, lake, tmp_path):
    assert convert(spark, lake, FILES, sources=["tax_a"]) == 1
    assert convert(spark, lake, FILES) == 1
    assert convert(spark, lake, FILES) == 0
    assert collect_registry_codes(lake) == EXPECTED_CODES
    assert PERSON_RECORD["taxpayer_name"] not in read_parquet_as_text(tmp_path)


def test_forced_or_changed_snapshot_overwrites_only_its_own_rows(spark, lake):
    convert(spark, lake, FILES)
    assert convert(spark, lake, FILES, sources=["tax_a"], force=True) == 1
    assert collect_registry_codes(lake) == EXPECTED_CODES

    person_only_file = make_stored_file_row(
        "tax_a", "2026-04-10", make_source_file(TAX, [PERSON_RECORD])
    )
    assert convert(spark, lake, [person_only_file, FILES[1]]) == 1
    assert collect_registry_codes(lake) == EXPECTED_CODES[1:]
    assert collect_sorted_values(
        lake.conversion_log(), "source_name", "rows_kept", "merge_action"
    ) == [
        ("tax_a", "0", "replaced"),
        ("tax_b", "1", "unchanged"),
    ]


def test_full_refresh_discards_existing_rows_and_log(spark, lake):
    convert(spark, lake, FILES)
    convert(spark, lake, FILES[1:], start_over=True)
    assert collect_registry_codes(lake) == EXPECTED_CODES[1:]
    assert lake.conversion_log().count() == 1


def test_interrupted_conversion_commits_nothing_and_can_be_retried(
    spark, lake, stop_at_commit
):
    stop_at_commit()
    with pytest.raises(Stopped):
        convert(spark, lake, FILES)
    assert collect_registry_codes(lake) == []
    assert convert(spark, lake, FILES) == 2
    assert collect_registry_codes(lake) == EXPECTED_CODES


def test_large_stored_file_is_repartitioned_and_preserves_row_numbers(
    spark, lake, tmp_path
):
    n_records = 250_000
    records = [
        {"report_id": n, "element_label": sha256(b"%d" % n)}
        for n in range(1, n_records + 1)
    ]
    files = [
        make_stored_file_row(
            "elements_large_2025", "2026-05-04", make_source_file(ELEMENTS, records)
        ),
        make_stored_file_row(
            "elements_small_2025", "2026-05-04", make_source_file(ELEMENTS, records[:2])
        ),
    ]
    convert(spark, lake, files)
    elements_df = lake.rows(ELEMENTS)
    assert collect_sorted_values(
        elements_df, "count(*)", "count(DISTINCT source_row)"
    ) == [(n_records + 2, n_records)]
    assert elements_df.filter("report_id <> string(source_row)").isEmpty()
    assert len(list(tmp_path.glob("*/element_rows/*.parquet"))) > 3


def test_extra_columns_can_be_read_by_name(spark, lake):
    header = ["Note", "taxpayer_type", "registry_code", "note"]
    extra_columns_file = make_stored_file_row(
        "tax_c",
        "2026-07-10",
        make_source_file(TAX, [make_company_record("03", Note="A", note="b")], header),
    )
    convert(spark, lake, [FILES[1], extra_columns_file])
    tax_df = lake.rows(TAX, extra_columns=["Note"])
    assert collect_sorted_values(
        tax_df, "registry_code", "Note", "extra_fields['note']"
    ) == [
        ("02", None, None),
        ("03", "A", "b"),
    ]


def test_source_headers_are_mapped_before_privacy_filter(spark, tmp_path):
    records = [
        {"Kood": "01", "Vorm": "Osaühing"},
        {"Vorm": "Füüsilisest isikust ettevõtja"},
    ]
    file = make_stored_file_row(
        "register_a",
        "2026-04-10",
        make_source_file(REGISTER, records, ["Kood", "Vorm"]),
    )
    lake = Lake(
        spark,
        str(tmp_path),
        header_names={"Kood": "registry_code", "Vorm": "legal_form"},
    )
    convert(spark, lake, [file])
    assert collect_sorted_values(
        lake.rows(REGISTER), "registry_code", "legal_form"
    ) == [("01", "Osaühing")]


def test_changed_header_mapping_triggers_reconversion_and_is_persisted(
    spark, lake, tmp_path
):
    records = [
        {"Kood": "01"},
        {"Nimi": PERSON_RECORD["taxpayer_name"], "Vorm": NATURAL_PERSON_FORM},
    ]
    files = [
        make_stored_file_row(
            "register_a",
            "2026-04-10",
            make_source_file(REGISTER, records, ["Kood", "Nimi", "Vorm"]),
        ),
        make_stored_file_row(
            "register_b",
            "2026-04-10",
            make_source_file(REGISTER, [], ["Vorm", "legal_form"]),
        ),
    ]
    convert(spark, lake, files[:1])
    header_names = {"Kood": "registry_code", "Vorm": "legal_form"}
    mapped_lake = Lake(spark, str(tmp_path), header_names=header_names)
    assert convert(spark, mapped_lake, files[:1]) == 1
    assert collect_sorted_values(lake.rows(REGISTER), "registry_code") == [("01",)]
    [unmapped_folder] = lake.tables.unused_folders(keep_versions=1)
    for folder in tmp_path.glob("v*"):
        assert (PERSON_RECORD["taxpayer_name"] in read_parquet_as_text(folder)) == (
            str(folder) == unmapped_folder
        )

    # With the persisted mapping, two headers in the second file resolve to the same field.
    assert convert(spark, lake, files) == 0
    assert collect_sorted_values(lake.file_audit(), "source_name", "file_status") == [
        ("register_b", "bad_csv")
    ]


def test_load_writes_sorted_snapshot_partitions_and_overwrites_by_partition(
    spark, lake, tmp_path
):
    april_rows = make_snapshot_rows(
        "0596",
        "2026-04-10",
        [make_company_record(f"{n:03d}") for n in range(200)] + [PERSON_RECORD],
    )
    july_rows = make_snapshot_rows(
        "0596", "2026-07-10", [make_company_record("01"), make_company_record("02")]
    )
    lake.load(
        {
            TAX: make_df(
                spark, "tax_rows", reversed(april_rows + july_rows)
            ).repartition(2)
        }
    )

    files = list(tmp_path.glob("*/tax_rows/source=0596/snapshot=2026-04-10/*.parquet"))
    assert len(files) == 2
    for file in map(pq.ParquetFile, files):
        row_numbers = file.read()["source_row"].to_pylist()
        assert row_numbers == sorted(row_numbers)
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"
    assert PERSON_RECORD["taxpayer_name"] not in read_parquet_as_text(tmp_path)

    lake.load({TAX: make_df(spark, "tax_rows", july_rows[:1])})
    assert collect_sorted_values(
        lake.rows(TAX).groupBy("source_name", "snapshot_id").count()
    ) == [
        ("0596", "2026-04-10", 200),
        ("0596", "2026-07-10", 1),
    ]
