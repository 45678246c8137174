"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group.

The first pass shuffles only hashes. Texts are compared only for duplicate hashes, by including them
in the grouping key, so map-side aggregation collapses each task's duplicates before the shuffle.
When rows are shuffled to join with the duplicate hashes, hot keys are salted by document id.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmtrail.llm.hot_groups import find_hot_keys, salted_left_join
from firmtrail.operators.frames import collect_aggregates
from firmtrail.operators.joins import broadcast_if_small
from firmtrail.storage.scratch import materialize

KeepPolicy = Literal["smallest", "largest"]
HashFunction = Callable[[Column], Column]


class DuplicateHashes(NamedTuple):
    """Each duplicate `hash` with its `count`, and the subset that are hot keys."""

    counts: DataFrame
    hot: DataFrame


def md5_bytes(content: Column) -> Column:
    """Return the 16-byte MD5 digest. Crafted collisions are harmless, as bytes are also compared."""
    return F.unhex(F.md5(content))


def mark_duplicates(
    docs: DataFrame, keep: KeepPolicy = "smallest", hash_fn: HashFunction = md5_bytes
) -> DataFrame:
    """Add `keep_id` (the id retained among rows with the same text), `group_size` and `kept`.

    Null text is treated as empty. Every row is counted, and rows with the same id and text get the
    same result. A null id is retained only if all ids in its group are null. Existing columns with
    the three output names are replaced, and all others pass through. Empty input gives empty output.
    """
    hashed = _hash_documents(docs, hash_fn)
    duplicate_hashes = _summarize_duplicate_hashes(hashed)
    groups = materialize(
        flag_duplicate_hashes(hashed, duplicate_hashes)
        .filter("is_repeated")
        .groupBy("hash", _content_bytes("row.text"))
        .agg(
            {"smallest": F.min, "largest": F.max}[keep]("row.doc_id").alias("keep_id"),
            F.count("*").alias("group_size"),
        )
    )
    # The hash alone is a sufficient join key, unless different texts collide on it.
    collisions = broadcast_if_small(
        _count_duplicate_hashes(groups).selectExpr("hash", "true AS is_collided")
    )

    def with_collision_key(df: DataFrame) -> DataFrame:
        collision_key = F.when(F.col("is_collided"), F.col("content")).otherwise(
            F.lit(b"")
        )
        flagged = df.join(collisions, "hash", "left")
        return flagged.withColumn("content", collision_key).drop("is_collided")

    keyed_docs = with_collision_key(hashed.select("*", _content_bytes("row.text")))
    joined = salted_left_join(
        keyed_docs,
        with_collision_key(groups),
        ["hash", "content"],
        duplicate_hashes.hot,
        "row.doc_id",
    )
    keep_id = F.coalesce("keep_id", "row.doc_id")
    dedup_cols = {
        "keep_id": keep_id,
        "group_size": F.coalesce("group_size", F.lit(1)),
        "kept": keep_id.eqNullSafe(F.col("row.doc_id")),
    }
    passthrough_cols = {
        name: F.col("row")[name]
        for name in docs.columns
        if name.lower() not in dedup_cols
    }
    return joined.select(
        [column.alias(name) for name, column in (passthrough_cols | dedup_cols).items()]
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepPolicy = "smallest", hash_fn: HashFunction = md5_bytes
) -> DataFrame:
    """Return one unmodified row per distinct text: the one that `mark_duplicates` keeps.

    Rows with the same id and text are also reduced to one.
    """
    flagged = flag_duplicate_hashes(_hash_documents(docs, hash_fn))
    doc_id = F.col("row.doc_id")
    retained_row = {
        "smallest": F.min_by("row", F.struct(doc_id.isNull(), doc_id)),
        "largest": F.max_by("row", F.struct(doc_id)),
    }[keep]
    duplicate_groups = flagged.filter("is_repeated").groupBy(
        "hash", _content_bytes("row.text")
    )
    unique_docs = flagged.filter("NOT is_repeated")
    return unique_docs.select("row.*").union(
        duplicate_groups.agg(retained_row.alias("row")).select("row.*")
    )


def flag_duplicate_hashes(
    df: DataFrame, duplicate_hashes: DuplicateHashes | None = None
) -> DataFrame:
    """Add `is_repeated`, which is true if another row has the same `hash`.

    Hot keys are salted to avoid skew. They are already known to be duplicates, so their rows need
    no join match and can go to any partition.
    """
    counts, hot_keys = duplicate_hashes or _summarize_duplicate_hashes(df)
    salted = df.join(hot_keys, "hash", "left").selectExpr(
        "*", "if(count IS NULL, 0, xxhash64(row.doc_id)) AS salt"
    )
    duplicate_keys = broadcast_if_small(
        counts.selectExpr("hash", "0L AS salt", "true AS is_listed")
    )
    return salted.join(duplicate_keys, ["hash", "salt"], "left").selectExpr(
        *df.columns, "count IS NOT NULL OR is_listed IS TRUE AS is_repeated"
    )


def _summarize_duplicate_hashes(df: DataFrame) -> DuplicateHashes:
    counts = materialize(_count_duplicate_hashes(df))
    return DuplicateHashes(
        counts,
        find_hot_keys(
            counts, collect_aggregates(counts, n="coalesce(sum(count), 0)").n
        ),
    )


def _hash_documents(docs: DataFrame, hash_fn: HashFunction) -> DataFrame:
    return docs.select(
        hash_fn(_content_bytes("text")).alias("hash"), F.struct("*").alias("row")
    )


def _content_bytes(text: str) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary").alias("content")


def _count_duplicate_hashes(df: DataFrame) -> DataFrame:
    return df.groupBy("hash").count().filter("count > 1")
