"""Test CSV parsing and validation. The malformed files and archives are synthetic."""

import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmtrail.sources import delimited
from tests.support import by_hand
from tests.support.made_up import to_csv_bytes, to_zip_bytes

FIELDS = st.text(alphabet='a;"\r\n õ🌲\ufeff\0', max_size=5)


def records(content, block_bytes=delimited.BLOCK_BYTES):
    tables = delimited.read_tables(io.BytesIO(content), ";", block_bytes=block_bytes)
    return [record for table in tables for record in table.to_pylist()]


def status(content, is_archive=False):
    tables = delimited.read_file(io.BytesIO(content), is_archive, ";")
    return delimited.validate_file(tables)["file_status"]


def test_preserves_text_and_reads_empty_fields_as_null():
    content = '\ufeffa;b\r\n007; x \r\n\r\n"";\n"l1\r\nl2";"say ""hi"""\n5" nail;NULL'
    assert records(content.encode()) == [
        {"a": "007", "b": " x "},
        {"a": None, "b": None},
        {"a": "l1\r\nl2", "b": 'say "hi"'},
        {"a": '5" nail', "b": "NULL"},
    ]


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"\n\n",
        b"a;a\n",
        b"a;\n",
        b"a;b\n1\n",
        b"a;b\n1;2;3",
        b'a;b\n1;"2\n',
        b'a\n"1"x',
        b"a\n\xff",
    ],
)
def test_rejects_malformed_csv(content):
    assert status(content) == "bad_csv"
    assert status(to_zip_bytes(content), is_archive=True) == "bad_csv"


def test_archive_must_contain_exactly_one_intact_file():
    valid_zip = to_zip_bytes(b"a;b\n" + b"1;2\n" * 50, folder="inner/")
    assert status(valid_zip, is_archive=True) == "ok"
    offset = valid_zip.index(b"0.csv") + 10
    corrupt_zip = (
        valid_zip[:offset] + bytes([valid_zip[offset] ^ 4]) + valid_zip[offset + 1 :]
    )
    for content in (
        to_zip_bytes(),
        to_zip_bytes(b"a\n", b"a\n"),
        valid_zip[:-9],
        corrupt_zip,
        b"",
        b"<html>",
    ):
        assert status(content, is_archive=True) == "bad_archive"


def test_validation_does_not_raise_on_single_byte_corruption():
    valid_zip = to_zip_bytes(b"a;b\n1;2\n")
    for offset in range(len(valid_zip)):
        for value in (0, 1, 12, 14, 0x80, 0xFF):
            corrupt_zip = valid_zip[:offset] + bytes([value]) + valid_zip[offset + 1 :]
            assert status(corrupt_zip, is_archive=True) in ("ok", "bad_archive")


def test_reads_field_larger_than_block_size():
    long_field = "line\n" * 100_000
    assert records(to_csv_bytes([["a"], [long_field], ["end"]]), 1024) == [
        {"a": long_field},
        {"a": "end"},
    ]


def test_reads_header_larger_than_block_size():
    long_name = 'x"' * 100_000
    assert records(to_csv_bytes([[long_name, "b"], ["1", "2"]]), 1024) == [
        {long_name: "1", "b": "2"}
    ]


def test_splits_blocks_on_cr_only_line_endings():
    tables = list(
        delimited.read_tables(io.BytesIO(b"a;b\r" + b"1;2\r" * 999), ";", None, 100)
    )
    assert sum(map(len, tables)) == 999
    assert max(map(len, tables)) <= 26


def test_fails_fast_on_text_after_closing_quote():
    stream = io.BytesIO(b'a\n"1"x\n' + b"2\n" * 9_999)
    tables = delimited.read_tables(stream, ";", None, 100)
    assert delimited.validate_file(tables)["file_status"] == "bad_csv"
    assert stream.tell() < 200


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(FIELDS, FIELDS), max_size=8), st.integers(1, 40))
def test_records_round_trip_for_any_block_size(rows, block_bytes):
    expected = [{"a": a or None, "b": b or None} for a, b in rows]
    assert records(to_csv_bytes([("a", "b"), *rows]), block_bytes) == expected


@settings(deadline=None, derandomize=True, database=None, max_examples=1500)
@given(st.text(alphabet='a;;""\r\n\n', max_size=14), st.integers(1, 20))
def test_parsing_matches_standard_library(body, block_bytes):
    content = f"a;b\n{body}".encode()
    expected = by_hand.parse_file("reports_a", "data.csv", content)
    assert status(content) == expected.status
    if expected.status == "ok":
        assert records(content, block_bytes) == expected.records
