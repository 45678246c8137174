"""Small test corpora. All text defined here is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": ("th", "er", "ing", "an", "wh", "ou", "ly"),
    "de": ("sch", "ung", "keit", "ü", "ge", "pf", "ß"),
    "el": ("και", "το", "με", "πο", "λύ", "ση"),
}
# Column names that the operators use for output or intermediate columns.
COLLIDING_COLUMNS = (
    "score predicted lang_pred spans hash content row key root count kept keep_id fingerprint"
    " body hit span n start length offset ids draw label piece"
).split()


def generate_prose(seed, n_words=120, lang="en"):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", ",", ".\n"]) for word in words)


def generate_low_quality_text(seed):
    words = generate_prose(seed, 60).split()
    return [" ".join([words[0]] * 80), "!! ".join(words).upper(), "### ".join(words)][
        seed % 3
    ]


# Nulls, empty and very long texts, duplicate rows, and one ID with two different texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (4, "one"),
    (5, generate_prose(5)),
    (5, generate_prose(6)),
    (None, generate_prose(7)),
    (None, None),
    (-8, "🌲 õun\u00a0ÕUN \x00 \ufeff 漢字"),
    (9, generate_prose(9, 200_000)),
]


def make_documents_table(rows):
    """Build an Arrow table with the `documents` schema from (doc_id, text[, lang]) tuples."""
    records = [
        dict(zip(DOCUMENTS_SCHEMA.names, row)) | {"n_chars": len(row[1] or "")}
        for row in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def make_documents_df(spark, rows, clashing=True):
    docs_df = spark.createDataFrame(make_documents_table(rows)).repartition(2)
    return docs_df.selectExpr(
        "*", *(f"'given' AS `{name}`" for name in COLLIDING_COLUMNS if clashing)
    )


def read_sample_rows(data_dir, table_name="documents"):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
