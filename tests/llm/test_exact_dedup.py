"""Test that only byte-identical texts count as duplicates, even when hashes collide."""

from functools import partial

import duckdb
import pytest
from pyspark.sql import functions as F

from firmtrail.llm import exact_dedup, queries
from firmtrail.llm.exact_dedup import drop_exact_duplicates, mark_duplicates, md5_bytes
from firmtrail.operators.joins import broadcast_if_small
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df
from tests.support.compare import assert_same_rows, collect_sorted_values

ROWS = [
    *EDGE_CASE_ROWS,
    (20, "One"),
    (21, "one "),
    (22, "two"),
    *((n, "hot") for n in range(30, 60)),
]


def mostly_colliding(content):
    return F.length(content) % 2


@pytest.mark.parametrize(
    ("keep", "choose", "content_hash"),
    [("smallest", min, md5_bytes), ("largest", max, mostly_colliding)],
)
def test_groups_duplicates_by_exact_text(spark, keep, choose, content_hash):
    ids_by_text = {}
    for doc_id, text in ROWS:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    keep_ids = {
        text: choose(set(ids) - {None}, default=None)
        for text, ids in ids_by_text.items()
    }
    docs_df = make_documents_df(spark, ROWS)

    marked_df = mark_duplicates(docs_df, keep, content_hash)
    assert marked_df.columns[:-3] == [
        name for name in docs_df.columns if name not in ("keep_id", "kept")
    ]
    assert_same_rows(
        marked_df.select("doc_id", "keep_id", "group_size", "kept"),
        (
            dict(
                doc_id=n,
                keep_id=keep_ids[text],
                group_size=len(ids),
                kept=n == keep_ids[text],
            )
            for text, ids in ids_by_text.items()
            for n in ids
        ),
    )
    deduplicated_df = drop_exact_duplicates(docs_df, keep, content_hash)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_values(
        deduplicated_df, "coalesce(text, '')", "doc_id"
    ) == sorted(keep_ids.items())


def test_empty_input(spark):
    assert mark_duplicates(make_documents_df(spark, [])).collect() == []
    assert drop_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    table = duckdb.connect().read_parquet(f"{sample_dir}/documents.parquet")
    expected = table.query("documents", queries.EXACT_COPIES_SQL).to_arrow_table()
    assert_same_rows(queries.exact_copies(spark, sample_dir), expected.to_pylist())


def test_hot_key_is_spread_across_partitions_when_too_large_to_broadcast(
    spark, settings, monkeypatch
):
    never_broadcast = partial(broadcast_if_small, limit_bytes=0)
    monkeypatch.setattr(exact_dedup, "broadcast_if_small", never_broadcast)
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    # A third of the rows share one text, a third are duplicate pairs, and the rest are unique.
    text_expr = "CASE WHEN id < 3000 THEN 'hot' WHEN id < 6000 THEN string(id div 2) ELSE string(id) END"
    docs_df = spark.range(9000, numPartitions=1).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )

    flagged_df = exact_dedup.flag_duplicate_hashes(
        docs_df.selectExpr("md5(text) AS hash", "struct(*) AS row")
    )
    partition_counts_df = flagged_df.groupBy(F.spark_partition_id()).agg(
        F.expr("count_if(row.text = 'hot') AS n")
    )
    assert max(row.n for row in partition_counts_df.collect()) < 500

    keep_ids = [2999, *range(3001, 6000, 2), *range(6000, 9000)]
    assert (
        sorted(
            row.doc_id for row in drop_exact_duplicates(docs_df, "largest").collect()
        )
        == keep_ids
    )
    marked_rows = sorted(mark_duplicates(docs_df, "largest").collect())
    assert [row.doc_id for row in marked_rows if row.kept] == keep_ids
    assert [row.group_size for row in marked_rows] == [3000] * 3000 + [2] * 3000 + [
        1
    ] * 3000
