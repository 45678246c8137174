"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table directory. All stages
but the last preserve their input columns, so extra columns pass through regardless of their names.
See each operator's docstring for how it handles nulls, ties and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtrail.llm.corpus import in_fold, read_corpus_table, stored
from firmtrail.llm.exact_dedup import drop_exact_duplicates
from firmtrail.llm.packing import pack_pieces, tokenize_and_split
from firmtrail.llm.pii import fit_pii, redact_pii
from firmtrail.llm.pii_examples import generate_example_sentences
from firmtrail.llm.quality import drop_low_quality, fit_quality
from firmtrail.llm.queries import (
    END_ID,
    PACKING_VOCABULARY,
    QUALITY_FOLD,
    load_named_vocabulary,
)
from firmtrail.llm.simhash import drop_near_duplicates


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no labels."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~in_fold(*QUALITY_FOLD))
    return drop_low_quality(docs, fit_quality(docs, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest id in each connected component."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute `n_chars`. No documents are dropped."""
    redacted = redact_pii(docs, fit_pii(generate_example_sentences(spark)))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, checksum and sequence position."""
    pieces = tokenize_and_split(docs, load_named_vocabulary(PACKING_VOCABULARY), END_ID)
    return pack_pieces(pieces).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_dedup", remove_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
