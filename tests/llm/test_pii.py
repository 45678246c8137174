"""Tests for PII base rules against Python regexes and for model detections. All PII is synthetic."""

import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from firmtrail.llm import boosting, queries
from firmtrail.llm.pii import find_pii, fit_pii, redact_pii
from firmtrail.llm.pii_examples import N_EXAMPLES, generate_example_sentences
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


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(digits):
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = (
    *(
        "a@b.c",
        "@",
        "_",
        ".",
        "+",
        " ",
        "-",
        "(",
        "🌲",
        "õ",
        "\n",
        "x",
        "0",
        "256",
        "0255",
    ),
    *("1.2.3.4", "4111 1111 1111 1111", "+372 5555", "1234"),
)


def reference_report(doc_id, text):
    spans_by_kind = {
        kind: [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text)
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    }
    serialized = ",".join(span for spans in spans_by_kind.values() for span in spans)
    counts = {f"n_{kind}": len(spans) for kind, spans in spans_by_kind.items()}
    return {
        "doc_id": doc_id,
        **counts,
        "base_sha256": hashlib.sha256(serialized.encode()).hexdigest(),
    }


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii(generate_example_sentences(spark))


def test_base_spans_match_reference_rules(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)
    ] + EDGE_CASE_ROWS
    rows += [(-n, "".join(rng.choices(FRAGMENTS, k=12))) for n in range(100, 1500)]
    pq.write_table(make_documents_table(rows), tmp_path / "documents.parquet")
    result_df = queries.personal_data(spark, str(tmp_path)).drop("spans")
    assert_same_rows(
        result_df, [reference_report(doc_id, text or "") for doc_id, text in rows]
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_final_plan(result_df))


def test_redaction(spark, model):
    non_pii_texts = [
        "Born 1984-03-12 at 10:30:15, version 10.0.19041.1234, pi 3.14159265.",
        "The total 12 345 678 EUR; ISBN 978-3-161-48410-0; order 4839201756.",
        *(text for _, text in EDGE_CASE_ROWS),
    ]
    expected = {
        "🌲 mari@näide.ee, ann@mail.example\ufeff!": "🌲 mari@näide.ee, [EMAIL]\ufeff!",
        "+1 (212) 555-0187 10.1.2.3": "[PHONE] [IP]",
        "or +1 (212) 555-0187 4242424242424242 and": "or [PHONE] [CARD] and",
        "Call (212) 555-0187 today": "Call [PHONE] today",
        "phone: 2125550187.": "phone: [PHONE].",
        "ann [at] mail [dot] org wrote": "[EMAIL] wrote",
        "from 2001:db8::8a2e:7334 came": "from [IP] came",
        "Amex 3787 344936 71000, thanks": "Amex [CARD], thanks",
        "pay to AT61 1904 3002 3457 3201.": "pay to [IBAN].",
        "SSN 078-05-1120": "SSN [SSN]",
        "a@b.co õ " * 20_000: "[EMAIL] õ " * 20_000,
        "7" * 200_000
        + " a"
        + "a" * 200_000
        + "@": "7" * 200_000
        + " a"
        + "a" * 200_000
        + "@",
        **{text: text for text in non_pii_texts},
    }
    docs = make_documents_df(spark, list(enumerate(expected)))
    redacted_df = redact_pii(docs, model)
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


def test_precision_and_recall_on_held_out_sentences(spark, model):
    held_out_df = generate_example_sentences(spark, N_EXAMPLES + 2_000).subtract(
        generate_example_sentences(spark)
    )
    results = find_pii(
        held_out_df.withColumnRenamed("spans", "marked"), model
    ).collect()
    model_spans = {
        (row.text, *span[:3])
        for row in results
        for span in row.spans
        if not span.is_base
    }
    detected_spans = {(row.text, *span[:3]) for row in results for span in row.spans}
    true_spans = {(row.text, *span) for row in results for span in row.marked}
    assert len(model_spans & true_spans) >= 0.97 * len(model_spans)
    assert len(detected_spans & true_spans) >= 0.95 * len(true_spans) > 1000


def test_empty_input_and_empty_training_set(spark):
    untrained_model = fit_pii(generate_example_sentences(spark, 0))
    assert find_pii(make_documents_df(spark, []), untrained_model).collect() == []
    redacted_df = redact_pii(
        make_documents_df(spark, [(1, "a@b.co (212) 555-0187")]), untrained_model
    )
    assert collect_sorted_values(redacted_df, "text") == [("[EMAIL] (212) 555-0187",)]


def test_sql_margins_match_fitted_trees_and_calibration_recovers_probabilities(spark):
    rng = np.random.default_rng(1)
    features = rng.integers(0, 4, (4000, 3)).astype(float)
    probabilities = np.where((features[:, 0] > 1) & (features[:, 1] < 3), 0.9, 0.2)
    labels = (rng.random(4000) < probabilities).astype(int)
    trees = boosting.fit_trees(features[:2000], labels[:2000], n_trees=3, depth=2)
    margins = boosting.predict_margins(trees, features)

    features_df = spark.createDataFrame(
        [(row,) for row in features[:50].tolist()], "f array<double>"
    )
    sql_margins = [
        row[0]
        for row in features_df.selectExpr(boosting.margin_sql(trees, "f")).collect()
    ]
    assert sql_margins == pytest.approx(margins[:50])
    slope, intercept = boosting.fit_calibration(margins[2000:], labels[2000:])
    assert (
        np.abs(boosting.sigmoid(slope * margins + intercept) - probabilities).mean()
        < 0.03
    )
