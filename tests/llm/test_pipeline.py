"""Tests that each stage's output feeds the next. The documents and email address are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from firmtrail.llm import queries
from firmtrail.llm.corpus import stored
from firmtrail.session import run_concurrently
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_table,
    make_documents_df,
    generate_low_quality_text,
    generate_prose,
)
from tests.llm.test_packing import assert_valid_packing

LABELLED_ROWS = [
    (n, generate_prose(n) if n % 2 else generate_low_quality_text(n))
    for n in range(100, 280)
]
LONG_TEXT = generate_prose(1, 3000)
INJECTED_ROWS = [
    (20, generate_prose(101)),
    (21, LONG_TEXT),
    (22, f"{LONG_TEXT} more"),
    (23, f"{generate_prose(23)} ann@mail.example {generate_prose(24)}"),
]


def write_corpus(corpus_dir, rows, labelled_rows):
    pq.write_table(make_documents_table(rows), corpus_dir / "documents.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    labels = [{"doc_id": n, "quality": n % 2} for n, _ in labelled_rows]
    pq.write_table(pa.Table.from_pylist(labels, schema), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rows = LABELLED_ROWS + INJECTED_ROWS + EDGE_CASE_ROWS
    corpus_dir = write_corpus(tmp_path, rows, LABELLED_ROWS)
    docs = make_documents_df(spark, rows)
    outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, corpus_dir), name)
        outputs[name] = docs.collect()

    def get_retained_ids(stage_name):
        return {row.doc_id for row in outputs[stage_name] if (row.doc_id or 0) >= 20}

    assert get_retained_ids("quality") == {20, 21, 22, 23, *range(101, 280, 2)}
    assert get_retained_ids("quality") - get_retained_ids("exact_dedup") == {20}
    assert get_retained_ids("exact_dedup") - get_retained_ids("simhash_dedup") == {22}
    [redacted_row] = [
        row
        for row in outputs["pii"]
        if row.text and row not in outputs["simhash_dedup"]
    ]
    assert redacted_row.text == f"{generate_prose(23)} [EMAIL] {generate_prose(24)}"
    assert redacted_row.n_chars == len(redacted_row.text)
    assert len(outputs["pii"]) == len(outputs["simhash_dedup"])
    assert_valid_packing(
        outputs["packing"], [(row.doc_id, row.text) for row in outputs["pii"]]
    )


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []


def test_all_null_texts_yield_one_row_per_document(spark, tmp_path):
    rows = [(2, None), (3, None), (None, None)]
    corpus_dir = write_corpus(tmp_path, rows, rows[:2])
    python_queries = [
        queries.document_quality,
        queries.near_copy_components,
        queries.pseudo_likelihoods,
        queries.packed_pieces,
        queries.token_digests,
    ]
    results = run_concurrently(
        spark, lambda query: query(spark, corpus_dir).collect(), python_queries
    )
    assert list(map(len, results)) == [len(rows)] * len(python_queries)
