"""Tests for base rules and randomness statistics against references. All credentials are fake."""

import hashlib
import random
import re
from itertools import pairwise, permutations

import numpy as np
import pyarrow.parquet as pq
import pytest

from firmtrail.llm import queries
from firmtrail.llm.secret_scan import (
    ALPHABETS,
    filter_significant_spans,
    find_secrets,
    randomness_tests,
    redact_secrets,
    step_up_cutoffs,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_table,
    make_documents_df,
    read_sample_rows,
)
from tests.support.compare import (
    assert_same_rows,
    get_final_plan,
    collect_sorted_values,
)

# Secret kind -> (regex, capture group to check, minimum length of that group).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FRAGMENTS = (
    *(
        "Token",
        "API_KEY",
        "passwd",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "🌲",
        "x",
        "abc",
    ),
    *("AKIA", "EXAMPLE0", "0123456789ab", "cdef01234567"),
)
NON_SECRET_TOKENS = [
    "AbstractSingletonProxyFactoryBean",
    "getElementsByTagNameNS",
    "XMLHttpRequestUpload",
    "internationalization2024",
    "src/main/java/org/Example2",
    "MAX_RETRY_COUNT_EXCEEDED",
    "release-2024-03-12-final",
    "Donaudampfschifffahrtsgesellschaft",
    "abcdefghijklmnop0123456789",
    "A1A1A1A1A1A1A1A1A1A1",
    "12345678901234567890",
    "convertUtf8ToUtf16String",
]


def reference_report(doc_id, text):
    matches = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    serialized = ",".join(span for *_, span in matches)
    counts = {f"n_{kind}": serialized.count(kind) for kind in REFERENCE_RULES}
    return {
        "doc_id": doc_id,
        **counts,
        "base_sha256": hashlib.sha256(serialized.encode()).hexdigest(),
    }


def random_tokens(alphabet, length, n_tokens):
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(n_tokens)]


def test_base_spans_match_reference_rules(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)
    ] + EDGE_CASE_ROWS
    rows += [(-n, "".join(rng.choices(FRAGMENTS, k=16))) for n in range(100, 2000)]
    pq.write_table(make_documents_table(rows), tmp_path / "documents.parquet")
    result_df = queries.leaked_secrets(spark, str(tmp_path))
    assert_same_rows(
        result_df.drop("spans"), [reference_report(n, text or "") for n, text in rows]
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_final_plan(result_df))
    assert not [
        row
        for row in result_df.collect()
        if (row.doc_id or 0) >= 0 and "random" in row.spans
    ]


def test_statistics_match_reference_and_null_distribution_for_random_tokens(spark):
    alphabet = ALPHABETS["base36"]
    tokens_df = spark.createDataFrame(random_tokens(alphabet, 60, 1000), "string").toDF(
        "token"
    )
    rows = tokens_df.selectExpr(
        "token", f"{randomness_tests('token')} AS tests"
    ).collect()
    for token, tests in rows[:20]:
        expected = np.bincount([code * 5 // 36 for code in range(36)]) * 60 / 36
        observed = np.bincount(
            [alphabet.index(char) * 5 // 36 for char in token], minlength=5
        )
        lag_product_sum = sum(
            (int(a, 36) - 17.5) * (int(b, 36) - 17.5) for a, b in pairwise(token)
        )
        assert tests.encoding == "base36"
        assert tests.chi_squared == pytest.approx(
            ((observed - expected) ** 2 / expected).sum()
        )
        assert tests.serial == pytest.approx(
            lag_product_sum / np.arange(36).var() / 59**0.5
        )
    statistics = np.array([tests[1:] for _, tests in rows])
    assert statistics.mean(axis=0) == pytest.approx([4, 0, 0], abs=0.25)
    assert statistics[:, 1:].std(axis=0) == pytest.approx([1, 1], abs=0.1)


def test_recall_increases_with_token_length_and_identifiers_are_not_flagged(spark):
    groups = {
        length: [
            t
            for alphabet in ALPHABETS.values()
            for t in random_tokens(alphabet, length, 40)
        ]
        for length in (16, 40)
    }
    groups[0] = NON_SECRET_TOKENS
    rows = [
        (n, f"see {token} here") for n, tokens in groups.items() for token in tokens
    ]
    flagged = [
        row
        for row in find_secrets(make_documents_df(spark, rows)).collect()
        if row.spans
    ]
    detection_rate = {
        n: sum(row.doc_id == n for row in flagged) / len(groups[n]) for n in groups
    }
    assert [row.text for row in flagged if row.doc_id == 0] == []
    assert 0.5 < detection_rate[16] < detection_rate[40] and detection_rate[40] > 0.95


def count_accepted(spark, cases):
    """Count significant p-values per case, using one length bucket per case and one row per token."""
    rows = [
        (n, (0, 24 << n, False, 1 - p)) for n, case in enumerate(cases) for p in case
    ]
    span_schema = "struct<start: int, stop: int, is_base: boolean, confidence: double>"
    tokens_df = spark.createDataFrame(rows, f"n int, span {span_schema}")
    accepted_expr = filter_significant_spans(
        "array(span)", step_up_cutoffs(tokens_df, 0.05)
    )
    accepted_rows = collect_sorted_values(
        tokens_df.where(f"size({accepted_expr}) = 1"), "n"
    )
    return [accepted_rows.count((n,)) for n in range(len(cases))]


def test_benjamini_hochberg_step_up(spark):
    cases = [
        [0.04, 0.03, 0.001],
        [0.001, 0.04, 0.9],
        [0.04, 0.04],
        [0.03, 0.9],
        [],
        [0.0, 1.0],
    ]
    assert count_accepted(spark, cases) == [3, 1, 2, 0, 0, 1]


def test_histogram_cutoffs_match_sort_based_reference(spark):
    rng = np.random.default_rng(1)
    cases = [(rng.random(800) ** power).tolist() for power in (1, 2, 4)]
    rounded = [np.sort(2 ** (np.ceil(64 * np.log2(case)) / 64)) for case in cases]
    ranks = np.arange(1, 801)
    expected = [ranks[case <= 0.05 * ranks / 800].max(initial=0) for case in rounded]
    assert count_accepted(spark, cases) == expected
    assert expected[0] < expected[1] < expected[2] < 800


def test_identifiers_tighten_cutoff_only_for_their_length_bucket(spark):
    rows = [
        (n, token)
        for n in (16, 70)
        for token in random_tokens(ALPHABETS["base62"], n, 200)
    ]
    words = "Element Tag Name Node Item Text Line Note Title State Site Tree Rest Last".split()
    identifiers = [
        (0, "get{}sBy{}{}NS".format(*parts)) for parts in permutations(words, 3)
    ][:2000]

    def get_flagged_ids(corpus):
        scanned_df = find_secrets(make_documents_df(spark, corpus, clashing=False))
        return [row.doc_id for row in scanned_df.collect() if row.spans]

    baseline = get_flagged_ids(rows)
    with_identifiers = get_flagged_ids(rows + identifiers)
    assert with_identifiers.count(16) < 30 and baseline.count(16) > 80
    assert with_identifiers.count(70) == baseline.count(70) > 0.95 * 200


def test_repeated_url_does_not_suppress_keys_of_similar_length(spark):
    # The URL and keys are synthetic test data.
    line = "see https://example.org/docs/release-notes/version2/installation"
    keys = [
        (n, key) for n in (32, 40) for key in random_tokens(ALPHABETS["base62"], n, 25)
    ]
    non_secret_rows = [(0, line)] * 4000 + [(0, "plain words")] * 7950

    def get_flagged_rows(docs):
        return sorted(
            (row.doc_id, row.text) for row in find_secrets(docs).collect() if row.spans
        )

    docs = make_documents_df(spark, keys + non_secret_rows, clashing=False)
    flagged = get_flagged_rows(docs)
    assert flagged == get_flagged_rows(make_documents_df(spark, keys)) and len(
        flagged
    ) > 0.9 * len(keys)
    expected = non_secret_rows + [
        (n, "[RANDOM]" if (n, key) in flagged else key) for n, key in keys
    ]
    assert collect_sorted_values(redact_secrets(docs), "doc_id", "text") == sorted(
        expected
    )


def test_redaction_of_edge_case_rows(spark):
    [key], [blob] = (
        random_tokens(ALPHABETS["base62"], length, 1) for length in (32, 100_000)
    )
    expected = {
        f'🌲 token = "{"ab12" * 8}" ends': '🌲 [ASSIGN]" ends',
        f"use key_live_{key}.": "use [RANDOM].",
        f"{blob}==": "[RANDOM]",
        **{text: text for _, text in EDGE_CASE_ROWS},
    }
    docs = make_documents_df(spark, list(enumerate(expected)))
    redacted_df = redact_secrets(docs)
    assert redacted_df.dtypes == docs.dtypes
    actual = dict(
        zip(
            expected,
            (text for _, text in collect_sorted_values(redacted_df, "doc_id", "text")),
        )
    )
    assert [
        text[:80] for original, text in actual.items() if text != expected[original]
    ] == []
    assert find_secrets(make_documents_df(spark, [])).collect() == []
