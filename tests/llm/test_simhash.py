"""Tests for SimHash fingerprints, edges and connected components against brute-force references."""

import random
import re
from itertools import combinations, pairwise

import pytest
import xxhash

from firmtrail.llm import queries
from firmtrail.llm.components import EDGE_SCHEMA, connected_components
from firmtrail.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    read_sample_rows,
)
from tests.support.compare import assert_same_rows, collect_sorted_values


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, 1)) if words]
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    majority = "".join(
        str(int(2 * column.count("1") > len(bits))) for column in zip(*bits)
    )
    return int(majority or "0", 2)


def find_component_roots(edges):
    """Map each node in the edge list to the smallest node in its connected component."""
    components = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance=3):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def brute_force_components(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = {value: value for value in fingerprints} | find_component_roots(
        find_near_duplicate_pairs(fingerprints)
    )
    doc_ids_by_root = {}
    for (doc_id, _), value in zip(rows, fingerprints):
        doc_ids_by_root.setdefault(roots[value], set()).add(doc_id)
    return [
        {
            "doc_id": doc_id,
            "fingerprint": f"{value:016x}",
            "component_id": min(doc_ids_by_root[roots[value]] - {None}, default=None),
        }
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
    assert_same_rows(
        queries.near_copy_components(spark, sample_dir), brute_force_components(rows)
    )


def test_edge_case_rows_and_near_duplicates(spark):
    text = generate_prose(1, 3000)
    rows = [
        *EDGE_CASE_ROWS,
        (20, text),
        (21, text.upper()),
        (22, f"{text} more"),
        (None, text),
    ]
    docs = make_documents_df(spark, rows)
    expected = brute_force_components(rows)
    hex_expr = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    assert_same_rows(
        cluster_near_duplicates(docs).selectExpr("doc_id", hex_expr, "component_id"),
        expected,
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert [
        doc_id for (doc_id,) in collect_sorted_values(deduplicated_df, "doc_id")
    ] == [-8, 1, 4, 5, 5, 9, 20, None]


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_edges_preserve_connectivity_with_skewed_segment_values(spark, distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(40)]
    centres += [rng.getrandbits(32) << 32 | 7 for _ in range(40)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 6)) for n in range(6 * 80)
    ]
    fingerprints = [
        (centres[n // 6] ^ mask) - 2**63 for n, mask in enumerate(flip_masks)
    ]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = collect_sorted_values(
        build_fingerprint_edges(fingerprints_df, distance, cell_size=8)
    )
    assert find_component_roots(edges) == find_component_roots(
        find_near_duplicate_pairs(fingerprints, distance)
    )


def test_chain_and_star_components_merge_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((n, 2000) for n in range(1000, 1200)),
        (5000, 5000),
        (7, 7),
    ]
    result_df = connected_components(spark.createDataFrame(edges, EDGE_SCHEMA))
    assert collect_sorted_values(result_df) == sorted(
        (n, root) for n, root in find_component_roots(edges).items() if n != root
    )


def test_high_degree_node_is_relabelled_when_updates_exceed_broadcast_limit(
    spark, monkeypatch, settings
):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr("firmtrail.llm.components.MAX_BROADCAST_MOVES", 0)
    edges = [(5, 3), (3, 1), *((n, 5) for n in range(10, 3000))]
    result_df = connected_components(spark.createDataFrame(edges, EDGE_SCHEMA))
    assert collect_sorted_values(result_df) == [
        (n, 1) for n in (3, 5, *range(10, 3000))
    ]


def test_clustering_retains_all_documents_with_skewed_fingerprints(spark):
    rows = [
        (n, [None, "one hot text", f"text number {n // 60}"][n % 3])
        for n in range(3600)
    ]
    docs = make_documents_df(spark, rows)
    expected = brute_force_components(rows)
    components = [(row["doc_id"], row["component_id"]) for row in expected]
    assert (
        collect_sorted_values(cluster_near_duplicates(docs), "doc_id", "component_id")
        == components
    )
    assert collect_sorted_values(drop_near_duplicates(docs), "doc_id") == sorted(
        {(n,) for _, n in components}
    )


def test_empty_input(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
