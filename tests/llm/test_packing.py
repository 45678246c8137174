"""Tests that sequence packing places every token exactly once and wastes little capacity."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from firmtrail.llm import queries
from firmtrail.llm.packing import (
    SEQUENCE_CAPACITY,
    assemble_sequences,
    pack_pieces,
    plan_patterns,
    tokenize_and_split,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, read_sample_rows
from tests.support.compare import collect_sorted_values

CHUNK_FIELDS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_named_vocabulary(queries.PACKING_VOCABULARY)


def reference_chunks(rows):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.PACKING_VOCABULARY}"
    )
    tokenizer.encode_special_tokens = True
    chunks = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), SEQUENCE_CAPACITY):
            chunk = ids[start : start + SEQUENCE_CAPACITY]
            chunks[doc_id, start, len(chunk), zlib.crc32(chunk), len(ids)] += 1
    return chunks


def assert_valid_packing(packed, rows):
    """Assert that chunks match the reference and have no gaps. Return the capacity utilization."""
    assert Counter(
        tuple(chunk[name] for name in CHUNK_FIELDS) for chunk in packed
    ) == reference_chunks(rows)
    return np.mean(sequence_sizes(packed)) / SEQUENCE_CAPACITY


def sequence_sizes(packed):
    sizes = defaultdict(int)
    for chunk in sorted(packed, key=lambda chunk: chunk.offset):
        assert chunk.offset == sizes[chunk.sequence_id]
        sizes[chunk.sequence_id] += chunk.length
    assert sorted(sizes) == list(range(len(sizes)))
    assert max(sizes.values()) <= SEQUENCE_CAPACITY
    return sorted(sizes.values())


def reference_sequence_sizes(lengths, capacity):
    """Return the sorted sequence sizes produced by worst-fit decreasing bin packing."""
    sizes = []
    for length in sorted(lengths, reverse=True):
        if sizes and min(sizes) + length <= capacity:
            sizes[sizes.index(min(sizes))] += length
        else:
            sizes.append(length)
    return sorted(sizes)


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 12)))
def test_patterns_match_worst_fit_decreasing(histogram):
    patterns = plan_patterns(histogram, 20)
    expected = reference_sequence_sizes(Counter(histogram).elements(), 20)
    assert sorted(p.used for p in patterns for _ in range(p.n_sequences)) == expected
    assert len(patterns) <= 3 * len(histogram)


def test_query_packs_sample_with_high_utilization(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
    assert (
        assert_valid_packing(queries.packed_pieces(spark, sample_dir).collect(), rows)
        > 0.99
    )


def test_edge_case_rows(spark, vocabulary):
    rows = [
        *EDGE_CASE_ROWS,
        (20, " a" * 2047),
        (21, " a" * 2048),
        (22, "it's <|endoftext|>  "),
    ]
    chunks_df = tokenize_and_split(make_documents_df(spark, rows), vocabulary, 1)
    input_df = chunks_df.selectExpr(
        "*", "crc32(ids) AS ids_crc32", "-1 AS offset", "-1 AS rank"
    )
    assert_valid_packing(pack_pieces(input_df).collect(), rows)
    assert (
        pack_pieces(
            tokenize_and_split(make_documents_df(spark, []), vocabulary, 1)
        ).collect()
        == []
    )


def test_packing_handles_skewed_lengths_and_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (n, 0, 300 if n % 2 else rng.randint(1, SEQUENCE_CAPACITY)) for n in range(3000)
    ]
    chunks_df = spark.createDataFrame(
        rows, "doc_id bigint, start bigint, length bigint"
    )
    packed = pack_pieces(chunks_df, bucket_pieces=50).collect()
    assert sequence_sizes(packed) == reference_sequence_sizes(
        [row[2] for row in rows], SEQUENCE_CAPACITY
    )
    assert sorted(packed) == sorted(
        pack_pieces(chunks_df.repartition(3), bucket_pieces=50).collect()
    )
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(chunks_df, capacity=100)


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark, vocabulary):
    docs = make_documents_df(
        spark, [(1, " a" * 6), (2, ""), (3, " a" * 10), (4, " a" * 9)]
    )
    packed_df = pack_pieces(
        tokenize_and_split(docs, vocabulary, 1, capacity=12), capacity=12
    )
    sequences = collect_sorted_values(
        assemble_sequences(packed_df, 0, capacity=12), "lengths", "ids"
    )
    assert [
        (lengths, np.frombuffer(ids, "<u4").tolist()) for lengths, ids in sequences
    ] == [
        ([7, 1], [257] * 6 + [1, 1]),
        ([10], [257] * 9 + [1, 0, 0]),
        ([11], [257] * 10 + [1, 0]),
    ]
