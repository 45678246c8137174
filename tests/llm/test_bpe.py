"""Test pre-tokenization against the split regex, token IDs against tiktoken, and round trips."""

import base64
import hashlib
import os
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from firmtrail.llm import queries
from firmtrail.llm.batches import from_byte_buffer, to_byte_buffer
from firmtrail.llm.bpe import Encoder, decode_documents, encode_documents
from firmtrail.llm.merges import read_vocabulary
from firmtrail.llm.pretokenize import PreTokenizer
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    read_sample_rows,
)
from tests.support.compare import assert_same_rows, collect_sorted_values

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRE_TOKENIZER = PreTokenizer()
EDGE_CASE_TEXTS = [
    "",
    "it's we'll 'tis I'M ''s 're'd x'",
    "a  b \n\n c\t d   ",
    "<|endoftext|> ½ ٣ Ⅷ 🌲🌲 e\u0301 \x1c\x85",
    "a" * 5001,
    " " * 3000 + "x",
    "漢字" * 400,
    generate_prose(1, 2000).replace(" ", ""),
    "".join(map(chr, [*range(0xD800), *range(0xE000, 0x32000, 7)])),
]


def load_tiktoken_encoding(path):
    lines = map(
        bytes.split, Path(os.environ["TOKENIZER_DIR"], path).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_named_vocabulary(queries.ENCODING_VOCABULARY)


@pytest.fixture(scope="module")
def library():
    return load_tiktoken_encoding(queries.ENCODING_VOCABULARY)


@settings(deadline=None, derandomize=True, database=None, max_examples=1000)
@given(
    st.lists(st.text(alphabet="''  \n\u00a0stlrevdmõ7½.🌲", max_size=12), max_size=4)
)
def test_pretokenizer_matches_reference_regex(texts):
    data, offsets = to_byte_buffer(pa.array(texts, pa.string()))
    pieces = from_byte_buffer(
        data, PRE_TOKENIZER.piece_offsets(data, offsets)
    ).to_pylist()
    assert pieces == [
        piece.encode() for text in texts for piece in regex.findall(PATTERN, text)
    ]


@pytest.mark.parametrize(
    "name", [queries.ENCODING_VOCABULARY, "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_when_cache_overflows(name):
    encoder = Encoder(queries.load_named_vocabulary(name), 20)
    reference = load_tiktoken_encoding(name)
    for texts in (
        EDGE_CASE_TEXTS,
        [generate_prose(2), ""],
        [generate_prose(2), generate_prose(3)],
        [""],
    ):
        assert encode_texts(encoder, texts) == list(
            map(reference.encode_ordinary, texts)
        )


def test_token_unreachable_by_merges_matches_whole_piece(tmp_path):
    tokens = [bytes([byte]) for byte in range(256)] + [b"abc"]
    path = tmp_path / "made-up.tiktoken"
    path.write_bytes(
        b"\n".join(
            b"%s %d" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    encoder = Encoder(read_vocabulary(path), cached_pieces=1)
    assert encode_texts(encoder, ["x x x abc"]) == [list(b"x x x abc")]
    assert (
        encode_texts(encoder, ["abc"])
        == [load_tiktoken_encoding(path).encode_ordinary("abc")]
        == [[256]]
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        queries.load_named_vocabulary("word_bpe_49k.json")


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    def make_expected_row(doc_id, text):
        ids = library.encode_ordinary(text)
        offsets = accumulate(map(len, library.decode_tokens_bytes(ids)), initial=0)
        return {
            "doc_id": doc_id,
            "ids": ids,
            "offsets": [*offsets][:-1],
            "decoded": text.encode(),
        }

    decoded_df = decode_documents(
        encode_documents(make_documents_df(spark, EDGE_CASE_ROWS), vocabulary),
        vocabulary,
    )
    assert_same_rows(
        decoded_df,
        [make_expected_row(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
    )
    assert encode_documents(make_documents_df(spark, []), vocabulary).collect() == []


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = enumerate([[64, 65], None, [64, None], [-1], [10**6], []])
    ids_df = spark.createDataFrame(list(rows), "decoded int, ids array<int>").coalesce(
        1
    )
    actual = collect_sorted_values(decode_documents(ids_df, vocabulary), "decoded")
    assert actual == [(b"",), (b"ab",), *[(None,)] * 4]


def test_token_digests_match_tiktoken_on_sample_data(spark, sample_dir, library):
    def make_expected_row(row):
        ids = library.encode_ordinary(row["text"])
        return {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(row["text"].encode()).hexdigest(),
        }

    result_df = queries.token_digests(spark, sample_dir)
    assert_same_rows(result_df, map(make_expected_row, read_sample_rows(sample_dir)))
