"""Test code lengths against a reference PPM implementation, and accuracy on held-out documents."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from firmtrail.llm import queries
from firmtrail.llm.language_id import ORDER, fit_languages, identify_language
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    generate_prose,
    read_sample_rows,
)
from tests.support.compare import collect_rows, collect_sorted_values

TRAINING_ROWS = [
    (n, generate_prose(n, 60, lang), lang) for n, lang in enumerate([*SYLLABLES] * 4)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        make_documents_df(spark, [*TRAINING_ROWS, (50, None, "fi"), (51, "xyz", None)])
    )


def reference_code_length(training_texts, text):
    context_counts = defaultdict(Counter)
    for training_text in training_texts:
        for pos, byte in enumerate(training_text):
            for order in range(min(pos, ORDER) + 1):
                context_counts[training_text[pos - order : pos]][byte] += 1

    def compute_probability(context, byte):
        escape_prob, excluded = 1.0, set()
        for start in range(len(context) + 1):
            if counts := context_counts.get(context[start:]):
                total = sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                ) + len(counts)
                if byte in counts:
                    return escape_prob * counts[byte] / total
                escape_prob, excluded = escape_prob * len(
                    counts
                ) / total, excluded | set(counts)
        return escape_prob / (256 - len(excluded))

    return -sum(
        math.log2(compute_probability(text[:pos][-ORDER:], byte))
        for pos, byte in enumerate(text)
    )


def test_code_lengths_match_reference(model):
    texts = [
        "",
        "t",
        "th",
        generate_prose(99),
        generate_prose(98, lang="el"),
        "\0\0thing 漢 ßß qq",
        "keit",
    ]
    for lang, bits in zip(model.trees, model.code_lengths(pa.array(texts)).T):
        training_texts = [
            text.encode() for _, text, text_lang in TRAINING_ROWS if text_lang == lang
        ]
        assert bits == pytest.approx(
            [reference_code_length(training_texts, text.encode()) for text in texts]
        )


def test_code_lengths_match_reference_with_many_languages_and_large_alphabet(spark):
    # Synthetic text of random CJK ideographs.
    training_text = "".join(
        map(chr, random.Random(1).choices(range(0x4E00, 0xA000), k=6_000))
    )
    rows = [
        (0, training_text, "zh"),
        *((n, generate_prose(n, 5), f"l{n}") for n in range(1, 100)),
    ]
    model = fit_languages(make_documents_df(spark, rows))
    texts = [training_text[:300], training_text[:-300:-1]]
    bits = model.code_lengths(pa.array(texts))[:, list(model.trees).index("zh")]
    assert bits == pytest.approx(
        [reference_code_length([training_text.encode()], t.encode()) for t in texts]
    )


def test_edge_case_rows(spark, model):
    docs_df = make_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (20, "12 + 3"), (21, generate_prose(21, 5, "el"), "en")],
    )
    predictions = collect_rows(
        identify_language(docs_df, model).select("text", "lang_pred", "score", "draw")
    )
    assert list(model.trees) == ["de", "el", "en"]
    assert len(predictions) == len(EDGE_CASE_ROWS) + 2
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] != "und", 1 / 3 <= row["score"] <= 1) == (
            has_letter,
            has_letter,
        )
    lang_by_text = {row["text"]: row["lang_pred"] for row in predictions}
    assert (
        lang_by_text[generate_prose(21, 5, "el")],
        lang_by_text[EDGE_CASE_ROWS[-1][1]],
    ) == ("el", "en")


def test_pruned_model_predicts_first_language_on_tie(spark):
    docs_df = make_documents_df(
        spark, [(1, generate_prose(1), "nb"), (2, generate_prose(1), "da")]
    )
    predictions_df = identify_language(docs_df, fit_languages(docs_df, max_grams=100))
    assert (
        collect_sorted_values(predictions_df, "lang_pred", "score") == [("da", 0.5)] * 2
    )


def test_empty_input(spark, model):
    assert identify_language(make_documents_df(spark, []), model).collect() == []
    predictions_df = identify_language(
        make_documents_df(spark, [(1, "a")]),
        fit_languages(make_documents_df(spark, [])),
    )
    assert collect_sorted_values(predictions_df, "lang_pred", "score") == [("und", 0.0)]


def test_held_out_accuracy(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir)}
    predictions = queries.document_languages(spark, sample_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    assert len(predictions) == len(labels)
    assert {row.doc_id for row in held_out} == {
        n for n in labels if zlib.crc32(b"%d" % n) % 4 == 2
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )
