"""Tests that byte-range reads return the same records and row numbers as a sequential read."""

import random
from datetime import date, datetime

import pytest

from firmtrail.sources import large_files
from firmtrail.sources.families import ELEMENTS, TAX
from firmtrail.sources.lake import Lake
from tests.support import by_hand
from tests.support.compare import collect_sorted_values
from tests.support.made_up import to_csv_bytes, make_source_file, sha256, to_zip_bytes

RANGE_BYTES = 700


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def place(tmp_path):
    def write_files(files):
        for name, content in files.items():
            path = tmp_path / "some files" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content)
        return str(tmp_path / "some files")

    return write_files


def make_element_csv(labels):
    lines = [
        [f"0{index}", "Results", label, "", "1.0"] for index, label in enumerate(labels)
    ]
    return b"\xef\xbb\xbf" + to_csv_bytes([ELEMENTS.fields, *lines])


def make_typical_labels():
    return random.Random(2).choices(
        ["Müük", 'say "hi"', "two\r\nlines", "", "a;b", "x" * 900], k=150
    )


# Synthetic edge case: a quoted multiline field whose lines look exactly like records.
RECORD_LIKE_LABELS = ["plain"] * 20 + ["\n1;2;3;4;5" * 400] + ["plain"] * 20


@pytest.mark.parametrize("name", ["data.csv", "data.ZIP"])
@pytest.mark.parametrize(
    "labels", [make_typical_labels(), RECORD_LIKE_LABELS], ids=["ordinary", "decoy"]
)
def test_range_reads_preserve_values_and_row_numbers(lake, place, labels, name):
    content = make_element_csv(labels)
    folder = place(
        {
            f"elements_a_2025/2026-05-04/{name}": (
                content if name == "data.csv" else to_zip_bytes(content)
            )
        }
    )
    audit_df = lake.convert_folder(folder, ELEMENTS, range_bytes=RANGE_BYTES)

    expected = by_hand.parse_file("elements_a", "data.csv", content).kept()
    assert collect_sorted_values(lake.rows(ELEMENTS), "file_row", *ELEMENTS.fields) == [
        (row_number, *record.values()) for row_number, record in expected
    ]
    assert collect_sorted_values(audit_df, "file_status", "n_records") == [
        ("ok", len(labels))
    ]


def test_typical_ambiguous_and_malformed_files_are_split_into_many_ranges(
    spark, place, tmp_path
):
    plain_csv = make_element_csv(["plain"] * 400)
    contents = {
        "ordinary": make_element_csv(make_typical_labels()),
        "decoy": make_element_csv(RECORD_LIKE_LABELS * 12),
        "ragged": plain_csv + b"1;2\r\n" + b"1;2;3;4;5\r\n" * 200,
        "lone-cr": plain_csv.replace(b"\r\n", b"\r"),
        # Each line has one quote, so a range's final quote state depends on its initial state.
        "flips": to_csv_bytes([["report_id"], *[["\n"]] * 2000], lineterminator="\n"),
    }
    folder = place(
        {
            f"elements_a_2025/{name}/data.csv": content
            for name, content in contents.items()
        }
    )
    files = large_files.list_files(spark, folder)
    checked_files = large_files.check_files(
        files, ELEMENTS, str(tmp_path), RANGE_BYTES + 2
    )

    range_counts_df = (
        checked_files.ranges.filter("n_records > 0").groupBy("snapshot_id").count()
    )
    assert collect_sorted_values(range_counts_df, "snapshot_id", "count > 10") == [
        (name, True) for name in sorted(contents)
    ]
    assert collect_sorted_values(
        checked_files.verdicts(), "snapshot_id", "file_status", "n_records"
    ) == [
        ("decoy", "ok", 12 * len(RECORD_LIKE_LABELS)),
        ("flips", "ok", 2000),
        ("lone-cr", "ok", 400),
        ("ordinary", "ok", 150),
        ("ragged", "bad_csv", None),
    ]


def test_tiny_ranges_match_sequential_read_on_random_input(lake, place, monkeypatch):
    monkeypatch.setattr(large_files, "tasks_for", lambda *_, **__: 4)
    # Randomly generated files; about half of them are malformed CSV.
    rng = random.Random(3)
    fragments = [
        '1;"\n"\n',
        '"";2\r',
        '3";\r\n',
        '"\n4;""\n";"5"\n',
        "\n",
        "õ;\n",
    ] * 5 + ['"', ";"]
    contents = {
        f"{n:03d}": (
            "report_id;value_text\n" + "".join(rng.choices(fragments, k=9))
        ).encode()
        for n in range(150)
    }
    folder = place(
        {f"elements_a/{name}/data.csv": content for name, content in contents.items()}
    )
    audit_df = lake.convert_folder(folder, ELEMENTS, range_bytes=5)

    parsed_files = {
        name: by_hand.parse_file("elements_a", "data.csv", content)
        for name, content in contents.items()
    }
    expected_statuses = [(name, file.status) for name, file in parsed_files.items()]
    assert (
        collect_sorted_values(audit_df, "snapshot_id", "file_status")
        == expected_statuses
    )
    assert collect_sorted_values(
        lake.rows(ELEMENTS), "snapshot_id", "file_row", "report_id", "value_text"
    ) == [
        (name, row_number, *record.values())
        for name, file in parsed_files.items()
        if file.status == "ok"
        for row_number, record in enumerate(file.records, 1)
    ]


def test_changed_file_and_late_arriving_part_are_converted(lake, place):
    def make_part(value):
        return make_source_file(ELEMENTS, [{"value_text": value}])

    first_path, second_path = (
        f"elements_a_2025/2026-05-04/{n}_until_30042026.zip" for n in (1, 2)
    )
    lake.convert_folder(place({first_path: make_part(5)}), ELEMENTS)
    expected = [("5", sha256(make_part(5)), date(2026, 4, 30))]
    assert (
        collect_sorted_values(
            lake.rows(ELEMENTS), "value_text", "file_sha256", "cutoff_date"
        )
        == expected
    )

    lake.convert_folder(place({first_path: make_part(777)}), ELEMENTS)
    assert collect_sorted_values(lake.rows(ELEMENTS), "value_text") == [("777",)]
    lake.convert_folder(place({second_path: make_part(8)}), ELEMENTS)
    assert collect_sorted_values(lake.rows(ELEMENTS), "source_row", "value_text") == [
        (1, "777"),
        (2, "8"),
    ]


def test_row_numbers_continue_across_parts_and_dropped_records_are_counted(lake, place):
    def make_part(*taxpayer_types):
        return make_source_file(
            TAX, [{"taxpayer_type": taxpayer_type} for taxpayer_type in taxpayer_types]
        )

    snapshot_dir = "source_name=tax_a%2Fb+c/snapshot_id=2026-04-10T120000Z"
    folder = place(
        {
            f"{snapshot_dir}/1.csv": make_part("Non-resident", "Company", None),
            f"{snapshot_dir}/2.csv": make_part(),
            f"{snapshot_dir}/3.csv": make_part("Foundation"),
        }
    )
    audit_df = lake.convert_folder(folder, TAX)
    assert collect_sorted_values(
        audit_df, "file_number", "n_records", "rows_kept", "rows_dropped"
    ) == [
        (1, 3, 1, 2),
        (2, 0, 0, 0),
        (3, 1, 1, 0),
    ]
    lineage_columns = [
        "source_name",
        "retrieved_at",
        "file_number",
        "file_row",
        "source_row",
    ]
    expected = [
        ("tax_a/b+c", datetime(2026, 4, 10, 12), *row) for row in [(1, 2, 2), (3, 1, 4)]
    ]
    assert collect_sorted_values(lake.rows(TAX), *lineage_columns) == expected
    assert collect_sorted_values(
        lake.conversion_log(), "rows_total", "rows_dropped"
    ) == [("4", "2")]

    rerun_audit_df = lake.convert_folder(folder, TAX)
    assert (rerun_audit_df.dtypes, rerun_audit_df.count()) == (audit_df.dtypes, 0)
    assert lake.convert_folder(folder, TAX, force=True).count() == 3
    assert collect_sorted_values(lake.rows(TAX), *lineage_columns) == expected


def test_malformed_file_fails_only_its_own_snapshot(lake, place):
    # The malformed files are synthetic.
    valid_csv = make_element_csv(make_typical_labels())
    folder = place(
        {
            "elements_a/sound/1.zip": to_zip_bytes(valid_csv),
            "elements_a/ragged/1.csv": valid_csv + b"1;2\r\n" + b"1;2;3;4;5\r\n" * 200,
            "elements_a/ragged/2.csv": valid_csv,
            "elements_a/open-quote/1.zip": to_zip_bytes(valid_csv + b'1;2;3;4;"5\r\n'),
            "elements_a/two-members/1.zip": to_zip_bytes(valid_csv, valid_csv),
            "elements_a/no-archive/1.zip": b"<html>",
            "elements_a/empty-part/1.zip": to_zip_bytes(valid_csv),
            "elements_a/empty-part/2.csv": b"",
        }
    )
    audit_df = lake.convert_folder(folder, ELEMENTS, range_bytes=RANGE_BYTES)
    assert collect_sorted_values(
        audit_df, "snapshot_id", "file_number", "file_status"
    ) == [
        ("empty-part", 1, "ok"),
        ("empty-part", 2, "bad_csv"),
        ("no-archive", 1, "bad_archive"),
        ("open-quote", 1, "bad_csv"),
        ("ragged", 1, "bad_csv"),
        ("ragged", 2, "ok"),
        ("sound", 1, "ok"),
        ("two-members", 1, "bad_archive"),
    ]
    assert collect_sorted_values(
        lake.rows(ELEMENTS).groupBy("snapshot_id").count()
    ) == [("sound", 150)]
    assert collect_sorted_values(lake.conversion_log(), "snapshot_id") == [("sound",)]
