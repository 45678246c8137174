"""Finding and redacting personal data, in SQL alone and without a shuffle.

Base rules find the plain forms of e-mail addresses, IPv4 addresses, card numbers and international
phone numbers, and their spans always stand. Loose generators then propose overlapping candidates:
disguised addresses, IPv6, other card formats, national phone numbers, bank accounts and social
security numbers. Boosted trees weigh each candidate's format and context, and it is chosen if its
calibrated probability reaches the threshold of its kind.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtrail.functions.text import comma_separated, literal
from firmtrail.llm import boosting
from firmtrail.llm.corpus import TEXT_EXPR
from firmtrail.llm.spans import (
    as_spans,
    concat_arrays,
    let,
    find_match_spans,
    redact_text,
    array_sum,
    drop_contained_spans,
)

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn")
MAX_CANDIDATES = 50_000
N_TREES = 20
MAX_TREE_DEPTH = 5
TARGET_PRECISION = 0.98

DIGITS_EXPR = "regexp_replace(hit.value, '[^0-9]', '')"
HAS_DIGIT = "has_digit"


def _luhn_check(digits: str) -> str:
    doubled = "int(translate(digit, '0123456789', '0246813579'))"
    term = f"(digit, place) -> if(place % 2 = 0, int(digit), {doubled})"
    return (
        array_sum(f"regexp_extract_all(reverse({digits}), '.', 0)", term) + " % 10 = 0"
    )


def _iban_check(account: str) -> str:
    rotated = f"regexp_replace(replace({account}, ' ', ''), '^(....)(.*)', '$2$1')"
    step = "(rest * if(mark <= '9', 10, 100) + int(conv(mark, 36, 10))) % 97"
    return f"aggregate(split({rotated}, ''), 0, (rest, mark) -> {step}) = 1"


# Per kind: the pattern, a cheap sign that it may match, and what a match must meet. Look-behinds
# and possessive repeats change no match; they keep long runs from costing quadratic time or stack.
BASE_RULES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains(body, '@')",
        "true",
    ),
    "ip": (
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        HAS_DIGIT,
        "forall(split(hit.value, '[.]'), part -> double(part) <= 255)",
    ),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        HAS_DIGIT,
        f"length({DIGITS_EXPR}) IN (16, 17, 18, 19) AND {_luhn_check(DIGITS_EXPR)}",
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        "contains(body, '+')",
        f"length({DIGITS_EXPR}) >= 8 AND length({DIGITS_EXPR}) <= 15",
    ),
}

# The kind, the pattern and a cheap sign that it may match. Cards and phone numbers have a loose
# pattern and a strict one, which still finds their ends when another number stands next to them.
CANDIDATE_RULES = (
    (
        "email",
        r"(?<![\w.%+-])[\w.%+-]{1,64}+(?: ?@ ?| ?[\[(](?:at|AT)[\])] ?| at )[A-Za-z0-9-]{1,63}+"
        r"(?:(?:\.| ?[\[(](?:dot|DOT)[\])] ?| dot )[A-Za-z0-9-]{1,63}+){1,8}+",
        "exists(array('@', '[', '('), mark -> contains(body, mark))"
        " OR contains(body, ' at ') AND body RLIKE ' at [A-Za-z0-9-]++([.]| dot )[A-Za-z0-9-]'",
    ),
    (
        "ip",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}+(?![\w:])",
        "contains(body, ':')",
    ),
    ("card", r"[0-9](?<!\w.)[0-9]{3}(?:[ .-]?[0-9]){9,15}(?!\w)", HAS_DIGIT),
    ("card", r"[0-9](?<!\w.)[0-9]{3}(?:[ .-]?[0-9]{4}){3}(?!\w)", HAS_DIGIT),
    ("phone", r"[(0-9](?<![\w+].)(?:[ ().-]{0,2}[0-9]){6,14}(?!\w)", HAS_DIGIT),
    (
        "phone",
        r"(?=[+(0-9])(?<![\w+])(?:\+[0-9]{1,3}[ .-]?|1-)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])"
        r"[0-9]{3}[ .-][0-9]{4}(?!\w)",
        HAS_DIGIT,
    ),
    (
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        HAS_DIGIT,
    ),
    ("ssn", r"[0-9](?<![\w-].)[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])", HAS_DIGIT),
)

# Words before a value that speak for its kind, and words before or after it that speak against.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|reach|courriel|correo",
    "ip": "ip|ipv6|host|address|client|server|from",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "t[eé]l|t[eé]l[eé](?:phone|fono?)|phone|call|mobile?|m[oó]vil|cell|fax|dial",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "ssn": "ssn|social security",
}
NON_PII_KEYWORDS = "order|invoice|isbn|version|serial|ticket|total|id|sku|ref|build|tracking|part|model"
UNITS = "eur|usd|gbp|km|kg|ms|bytes?|people|euros?|dollars?"


def _part_matches(part: str, pattern: str) -> str:
    return f"hit.{part} RLIKE {literal(pattern)}"


def _preceded_by(words: str) -> str:
    return _part_matches(
        "before", rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})[^0-9]{{0,16}}\z"
    )


def _count_matches(pattern: str) -> str:
    return f"size(regexp_extract_all(hit.value, {literal(pattern)}, 0))"


def _match_length(pattern: str) -> str:
    return f"length(regexp_extract(hit.value, {literal(pattern)}, 0))"


FEATURES = {
    **{f"is_{kind}": f"hit.kind = '{kind}'" for kind in KINDS},
    "n_digits": f"length({DIGITS_EXPR})",
    "n_groups": _count_matches(r"\w+"),
    "first_group": _match_length(r"\w+"),
    "last_group": _match_length(r"\w+\z"),
    "n_spaces": _count_matches(" "),
    "n_dots": _count_matches(r"\."),
    "n_hyphens": _count_matches("-"),
    "has_bracket": _part_matches("value", r"[\[(]"),
    "has_double_colon": _part_matches("value", "::"),
    "has_spelled_dot": _part_matches("value", r"(?i)\bdot\b"),
    "has_common_domain": _part_matches(
        "value", r"(?i)\b(?:com|org|net|edu|gov|[a-z]{2})\z"
    ),
    "has_leading_zero": _part_matches("value", r"\A\(?0"),
    "has_issuer_digit": _part_matches("value", r"\A[2-6]"),
    "has_year": _part_matches("value", r"\b(?:19|20)[0-9]{2}\b"),
    "passes_check": (
        f"CASE hit.kind WHEN 'card' THEN {_luhn_check(DIGITS_EXPR)}"
        f" WHEN 'iban' THEN {_iban_check('hit.value')} ELSE false END"
    ),
    "follows_cue": "CASE hit.kind "
    + " ".join(
        f"WHEN '{kind}' THEN {_preceded_by(words)}"
        for kind, words in CONTEXT_KEYWORDS.items()
    )
    + " END",
    "follows_thing": f"{_preceded_by(NON_PII_KEYWORDS)} OR "
    + _part_matches("before", r"[$€£#=] ?\z"),
    "follows_code": _part_matches("before", r"(?:[0-9]|[0-9] [A-Z]{4})[ .:-]?\z"),
    "precedes_number": _part_matches("after", r"\A[ .:-]?[0-9]"),
    "precedes_unit": _part_matches("after", rf"(?i)\A ?(?:[%€]|(?:{UNITS})\b)"),
}
FEATURE_ARRAY = (
    f"array({comma_separated(f'double({feature})' for feature in FEATURES.values())})"
)


@dataclass(frozen=True)
class PiiModel:
    """The trees, the line that calibrates their sum, and the probability that each kind needs."""

    trees: list[boosting.Tree]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]


def fit_pii(
    examples: DataFrame,
    precision: float = TARGET_PRECISION,
    max_candidates: int = MAX_CANDIDATES,
) -> PiiModel:
    """Learn from texts (`text`) whose personal data is marked (`spans` of `kind`, `start`, `stop`).

    Up to `max_candidates` candidates are drawn by hash. Three quarters of the texts fit the trees.
    The rest calibrate them, and set each kind's threshold: the lowest from 0.5 on that reaches
    `precision`. A kind without such examples is left to the base rules.
    """
    candidates = labelled_candidates(examples)
    drawn = candidates.orderBy("draw", "features").limit(max_candidates).collect()
    features = np.array([row.features for row in drawn], float).reshape(
        -1, len(FEATURES)
    )
    labels = np.array([row.label for row in drawn], int)
    kinds = np.array([row.kind for row in drawn], str)
    held = np.array([row.draw % 4 == 0 for row in drawn], bool)

    trees = boosting.fit_trees(features[~held], labels[~held], N_TREES, MAX_TREE_DEPTH)
    margins = boosting.predict_margins(trees, features)
    slope, intercept = boosting.fit_calibration(margins[held], labels[held])
    chances = boosting.sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _threshold_for_precision(
            chances[held & (kinds == kind)], labels[held & (kinds == kind)], precision
        )
        for kind in KINDS
    }
    return PiiModel(trees, slope, intercept, thresholds)


def labelled_candidates(examples: DataFrame) -> DataFrame:
    """Each candidate's `kind`, `features` and `label`, and a hash `draw` of its text."""
    is_marked = (
        "span.kind = hit.kind AND span.start = hit.start AND span.stop = hit.stop"
    )
    return examples.selectExpr(
        "xxhash64(text) AS draw",
        "spans",
        f"explode({_bind_text(_candidates_expr())}) AS hit",
    ).selectExpr(
        "draw",
        "hit.kind",
        f"{FEATURE_ARRAY} AS features",
        f"if(exists(spans, span -> {is_marked}), 1, 0) AS label",
    )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add `spans`: the personal data in each whole text, by start, as `spans.as_spans` describes.

    Spans of different kinds may overlap, but a candidate within another span is left out; of equal
    ones the likelier stays. A null or empty text has none. A column called `spans` is replaced; all
    other columns, and all rows, pass through.
    """
    return docs.withColumn("spans", F.expr(_pii_spans_expr(model)))


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace what `find_pii` finds in `text` by tags such as `[EMAIL]`. A null text stays null."""
    return docs.withColumn(
        "text", F.expr(redact_text("make_valid_utf8(text)", _pii_spans_expr(model)))
    )


def _pii_spans_expr(model: PiiModel) -> str:
    base = concat_arrays(
        f"filter({find_match_spans('body', kind, pattern, sign)}, hit -> {test})"
        for kind, (pattern, sign, test) in BASE_RULES.items()
    )
    margin = let(boosting.margin_sql(model.trees, "features"), features=FEATURE_ARRAY)
    log_odds = f"{model.slope!r}D * margin + {model.intercept!r}D"
    chance = let(f"1 / (1 + exp(-({log_odds})))", margin=margin)
    needed = comma_separated(
        f"'{kind}', double('{value!r}')" for kind, value in model.thresholds.items()
    )
    weighed = as_spans(_candidates_expr(), False, chance)
    chosen = f"filter({weighed}, span -> span.confidence >= map({needed})[span.kind])"
    return drop_contained_spans(
        _bind_text(concat_arrays([as_spans(base, True), chosen]))
    )


def _candidates_expr() -> str:
    return concat_arrays(
        find_match_spans("body", *generator) for generator in CANDIDATE_RULES
    )


def _bind_text(expression: str) -> str:
    return let(expression, body=TEXT_EXPR, **{HAS_DIGIT: "body RLIKE '[0-9]'"})


def _threshold_for_precision(
    chances: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.unique(np.append(chances[chances > 0.5], 0.5)):
        chosen = labels[chances >= threshold]
        if len(chosen) and chosen.mean() >= precision:
            return float(threshold) - 1e-9
    return float("inf")
