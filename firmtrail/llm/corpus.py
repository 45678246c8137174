"""Corpus table schemas and DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtrail.storage.scratch import create_scratch_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}
# Sanitized text for the operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD.
TEXT_EXPR = "coalesce(make_valid_utf8(text), '')"
ROW_GROUP_BYTES = 16 * 1024 * 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of the `doc_id` string modulo `n_folds` is `fold`; false for nulls."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame as Parquet in the shared scratch folder and read it back.

    Unlike a checkpoint, this allows column pruning in downstream steps.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        path, compression="zstd"
    )
    return spark.read.schema(df.schema).parquet(path)
