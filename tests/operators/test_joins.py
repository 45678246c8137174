"""Test the Bloom filter that removes non-matching rows before an exact join."""

import pytest

from firmtrail.operators import joins


@pytest.mark.parametrize(("n_words", "most"), [(2**19, 1_010), (1, 10_000)])
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, n_words, most
):
    monkeypatch.setattr(joins, "FILTER_WORDS", n_words)
    df = spark.range(10_000).selectExpr(
        "string(id DIV 10) AS key", "id % 10 AS release"
    )
    lookup_df = df.filter("release = 9")
    filtered_rows = joins.bloom_prefilter(
        df, lookup_df.union(lookup_df), df.columns
    ).collect()
    assert set(lookup_df.collect()) <= set(filtered_rows)
    assert len(set(filtered_rows)) == len(filtered_rows) <= most
