"""Queries that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from firmtrail.llm import packing, pii, secret_scan
from firmtrail.llm.bpe import encode_documents
from firmtrail.llm.corpus import in_fold, read_corpus_table
from firmtrail.llm.exact_dedup import mark_duplicates
from firmtrail.llm.language_id import fit_languages, identify_language
from firmtrail.llm.masked_lm import fit_masked_model, score_documents
from firmtrail.llm.merges import Vocabulary, read_vocabulary
from firmtrail.llm.pii_examples import generate_example_sentences
from firmtrail.llm.quality import fit_quality, score_quality
from firmtrail.llm.simhash import cluster_near_duplicates
from firmtrail.llm.spans import kind_index, sort_spans
from firmtrail.llm.top_k import top_k

QUANTIZATION_SCALE = 256
QUERY_STRIDE = 50
N_NEAREST = 5
# (holdout fold, number of folds)
LANGUAGE_FOLD = (2, 4)
QUALITY_FOLD = (1, 3)
PACKING_VOCABULARY = "byte_bpe_50k.json"
ENCODING_VOCABULARY = "byte_bpe_50k.tiktoken"
END_ID = 1

# DuckDB SQL equivalents of `nearest_vectors` and `exact_copies`.
NEAREST_VECTORS_SQL = """
with vectors as (
    select vec_id, list_transform(embedding, lambda x: floor(256 * x::double)) as weights
    from embeddings
    where len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0
), scored as (
    select q.vec_id as query_id, v.vec_id, list_dot_product(q.weights, v.weights)::bigint as score
    from vectors q join vectors v on q.vec_id <> v.vec_id
    where q.vec_id % 50 = 0
)
select query_id,
    (row_number() over (partition by query_id order by score desc, vec_id))::int as rank,
    vec_id, score
from scored
qualify rank <= 5
"""
EXACT_COPIES_SQL = """
select doc_id, max(doc_id) over copies as keep_id, count(*) over copies as group_size,
    doc_id is not distinct from max(doc_id) over copies as kept,
    sha256(coalesce(text, '')) as text_sha256
from documents
window copies as (partition by coalesce(text, ''))
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other vectors by quantized inner product for every 50th embedding."""
    is_finite = "forall(embedding, x -> abs(x) < double('infinity'))"
    quantize_expr = (
        f"transform(embedding, x -> floor({QUANTIZATION_SCALE} * double(x))) AS weights"
    )
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.filter(is_finite).selectExpr("vec_id", quantize_expr)
    return top_k(
        vectors.filter(f"vec_id % {QUERY_STRIDE} = 0"),
        vectors,
        N_NEAREST,
        skip_own=True,
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the largest id and the size of its exact-duplicate group."""
    docs = _read_documents(spark, data_dir).selectExpr(
        "doc_id", "text", "sha2(coalesce(text, ''), 256) AS text_sha256"
    )
    marked = mark_duplicates(docs, keep="largest")
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training for evaluation."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", in_fold(*LANGUAGE_FOLD)
    )
    model = fit_languages(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding a third out of training for evaluation."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", in_fold(*QUALITY_FOLD)
    )
    model = fit_quality(
        docs.filter("NOT held_out"), read_corpus_table(spark, data_dir, "labels")
    )
    return score_quality(docs, model).select("doc_id", "held_out", "score", "predicted")


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate cluster."""
    return cluster_near_duplicates(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, sorted by kind and then by start offset."""
    spans_df = pii.find_pii(
        _read_documents(spark, data_dir), pii.fit_pii(generate_example_sentences(spark))
    )
    return _build_span_report(
        spans_df, pii.BASE_KINDS, kind_index("span.kind", pii.KINDS), "span.start"
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret spans in each document, sorted by start offset and then by kind."""
    spans_df = secret_scan.find_secrets(_read_documents(spark, data_dir))
    kind_sort_key = kind_index("span.kind", secret_scan.KINDS)
    return _build_span_report(
        spans_df, secret_scan.BASE_KINDS, "span.start", kind_sort_key
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model of the full corpus."""
    docs = _read_documents(spark, data_dir)
    return score_documents(docs, fit_masked_model(docs))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    vocabulary = load_named_vocabulary(PACKING_VOCABULARY, tokenizer_dir)
    pieces = packing.tokenize_and_split(
        _read_documents(spark, data_dir), vocabulary, END_ID
    )
    return packing.pack_pieces(
        pieces.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = load_named_vocabulary(ENCODING_VOCABULARY, tokenizer_dir)
    return encode_documents(
        _read_documents(spark, data_dir), vocabulary, decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def load_named_vocabulary(
    file_name: str, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load a vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return read_vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _build_span_report(
    spans_df: DataFrame, base_kinds: Sequence[str], *order: str
) -> DataFrame:
    """Return per-kind counts and a digest of the base spans, plus all spans as `kind:start:stop`."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')"

    sorted_spans_df = spans_df.selectExpr(
        "doc_id", f"{sort_spans('spans', *order)} AS ordered"
    )
    return sorted_spans_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(ordered, s -> s.is_base AND s.kind = '{kind}'))) AS n_{kind}"
            for kind in base_kinds
        ),
        f"sha2({format_spans('filter(ordered, s -> s.is_base)')}, 256) AS base_sha256",
        f"{format_spans('ordered')} AS spans",
    )
