"""Finding and redacting secrets, in SQL alone and without shuffling any text.

Base rules find assigned passwords and tokens, cloud access keys and long hex strings, and their
spans always stand. Other long tokens are secrets if they look like random draws from an encoding.

A token's encoding is the smallest alphabet that holds it. Three tests then compare it with uniform
draws: chi-squared over five parts of the alphabet, the number of runs of digits, capitals and other
characters, and the correlation of neighbours. For a random token their statistics add up to about
chi-squared with six degrees of freedom. For names, paths and words it is inflated in proportion
to the length. That gives each token a p-value, the chance that ordinary text of its length looks
this random, so a short token needs a better fit than a long one. The procedure of Benjamini and
Hochberg (1995) then bounds the expected share of false finds in the whole corpus. It runs once for
each class of length, so that many sure long tokens do not let doubtful short ones through. A token
is one test however often it occurs, so that a much-copied passage does not decide for the others.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtrail.functions.text import comma_separated, literal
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
from firmtrail.operators.frames import aggregate

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")
FALSE_DISCOVERY_RATE = 0.05
MIN_TOKEN_LENGTH = 16
N_PARTS = 5
# A token is not random if a truly random one would fit worse less often than this.
REJECTION_THRESHOLD = 0.001
# What each character of ordinary text adds to the expected sum of the statistics.
EXCESS_PER_CHARACTER = 1.5

# Lengths count by their power of two, and p-values are rounded up by about 1 % at most. So the
# histogram of any corpus has at most 2,561 bins for each class.
N_LENGTH_BUCKETS = 32
LENGTH_BUCKET = "int(log2(span.stop - span.start))"
P_VALUE = "pow(2, ceil(64 * log2(greatest(1 - span.confidence, pow(2, -40)))) / 64)"

ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
)
# Per kind: the pattern, a cheap sign that it may match, and what a match must meet.
BASE_RULES = {
    "assign": (
        ASSIGNMENT_PATTERN + r"[A-Za-z0-9+/_.=-]++",
        "contains(body, '=') OR contains(body, ':')",
        f"length(regexp_replace(hit.value, {literal('^' + ASSIGNMENT_PATTERN)}, '')) >= 6",
    ),
    "access": (r"AKIA[A-Z0-9]{16,}+", "contains(body, 'AKIA')", "true"),
    "hex": (r"[0-9a-f]{24,}+", "true", "true"),
}
# A long run of encoding characters, unless it is a number or words joined by '-', '_' or '/'.
TOKEN_PATTERN = (
    rf"(?<![\w+/-])(?=[\w+/-]{{{MIN_TOKEN_LENGTH}}})"
    r"(?!(?:[A-Z]?[a-z_/-]++|[A-Z_/-]++|[0-9_+/-]++)(?![\w+/-]))[\w+/-]++={0,2}"
)

# The letters from commonest to rarest in English. In this order, words crowd an alphabet's start.
LETTERS = "etaoinshrdlcumwfgypbvkjxqz"
HEX_LETTERS = "".join(letter for letter in LETTERS if letter in string.hexdigits)
# The encodings' alphabets, smallest first.
ALPHABETS = {
    "hex": HEX_LETTERS + string.digits,
    "upper_hex": HEX_LETTERS.upper() + string.digits,
    "base32": LETTERS.upper() + "234567",
    "base36": LETTERS + string.digits,
    "upper_base36": LETTERS.upper() + string.digits,
    "base62": LETTERS + LETTERS.upper() + string.digits,
    "base64": LETTERS + LETTERS.upper() + string.digits + "+/",
    "base64url": LETTERS + LETTERS.upper() + string.digits + "-_",
}


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add `spans`: the secrets in each whole text, by start, as `spans.as_spans` describes.

    An 'assign' span covers the name as well as the value. Spans of different kinds may overlap, but
    a token within a base span is not tested. Tokens with equal class and p-value share a verdict,
    and a repeated one counts once. A null or empty text has no spans. A column called `spans` is
    replaced; all other columns, and all rows, pass through. The texts are read twice.
    """
    return docs.withColumn(
        "spans", F.expr(_secret_spans_expr(docs, false_discovery_rate))
    )


def redact_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Replace what `find_secrets` finds in `text` by tags such as `[HEX]`. Null stays null."""
    spans = _secret_spans_expr(docs, false_discovery_rate)
    return docs.withColumn("text", F.expr(redact_text("make_valid_utf8(text)", spans)))


def randomness_tests(token: str) -> str:
    """A token's `encoding`, its `chi_squared`, and the z-scores `runs` and `serial`.

    The token needs two characters or more. The result is null if no encoding holds it.
    """
    encodings = comma_separated(
        _encoding_stats(name, alphabet) for name, alphabet in ALPHABETS.items()
    )
    observed = f"size(filter(codes, code -> code * {N_PARTS} DIV coding.base = part))"
    changes = array_sum(
        "shapes", "(shape, place) -> int(shape <> shapes[greatest(place - 1, 0)])"
    )
    products = array_sum(
        "centred", "(own, place) -> if(place = 0, 0, own * centred[place - 1])"
    )
    results = {
        "encoding": "coding.name",
        "chi_squared": array_sum(
            "coding.shares",
            f"(share, part) -> pow({observed} - n * share, 2) / (n * share)",
        ),
        "runs": let(
            f"({changes} - (n - 1) * coding.change)"
            " / sqrt((n - 1) * coding.change * (1 - coding.change) + 2 * (n - 2) * coding.overlap)",
            shapes="transform(marks, mark -> if(mark RLIKE '[0-9]', 2, int(mark RLIKE '[A-Z]')))",
        ),
        "serial": let(
            f"{products} / ((coding.base * coding.base - 1) / 12) / sqrt(n - 1)",
            centred="transform(marks, mark -> instr(coding.sorted, mark) - (coding.base + 1) / 2)",
        ),
    }
    tested = let(
        f"struct({comma_separated(f'{value} AS {name}' for name, value in results.items())})",
        marks=f"split({token}, '')",
        n="size(marks)",
        codes="transform(marks, mark -> instr(coding.alphabet, mark) - 1)",
    )
    fitting = (
        f"filter(array({encodings}), coding -> btrim({token}, coding.alphabet) = '')"
    )
    return let(f"if(coding IS NULL, NULL, {tested})", coding=f"get({fitting}, 0)")


def step_up_cutoffs(tokens: DataFrame, rate: float) -> dict[int, float]:
    """For each class of length that has any, the greatest p-value that the procedure accepts.

    Each row is one test: a `span` whose p-value is 1 - `confidence`. Only a histogram is shuffled.
    """
    by = [f"{LENGTH_BUCKET} AS length_class", f"{P_VALUE} AS p_value"]
    rank = "sum(n) OVER (PARTITION BY length_class ORDER BY p_value) AS rank"
    n_tested = "sum(n) OVER (PARTITION BY length_class) AS n_tested"
    ranked = aggregate(tokens, by, "count(*) AS n").selectExpr("*", rank, n_tested)
    passing = ranked.filter(f"p_value <= {rate!r}D * rank / n_tested")
    return dict(aggregate(passing, ["length_class"], "max(p_value)").collect())


def filter_significant_spans(spans: str, cutoffs: Mapping[int, float]) -> str:
    """The base spans, and the others whose p-value is within the `step_up_cutoffs`."""
    by_class = comma_separated(
        f"{cutoffs.get(n, 0.0)!r}D" for n in range(N_LENGTH_BUCKETS)
    )
    cutoff = f"get(array({by_class}), {LENGTH_BUCKET})"
    return f"filter({spans}, span -> span.is_base OR {P_VALUE} <= {cutoff})"


def _secret_spans_expr(docs: DataFrame, rate: float) -> str:
    return filter_significant_spans(
        _candidates_expr(as_spans), step_up_cutoffs(_distinct_tokens(docs), rate)
    )


def _distinct_tokens(docs: DataFrame) -> DataFrame:
    """A `span` from 0 for each distinct tested token. Tasks fold their repeats before shuffling."""
    with_tokens = docs.filter(f"{TEXT_EXPR} RLIKE {literal(TOKEN_PATTERN)}")
    tokens = with_tokens.selectExpr(
        f"inline({_candidates_expr(_as_hashed_spans)})"
    ).filter("NOT is_base")
    distinct = tokens.selectExpr(
        "hash", "stop - start AS stop", "confidence"
    ).distinct()
    return distinct.selectExpr("struct(0 AS start, stop, confidence) AS span")


def _as_hashed_spans(found: str, is_base: bool, confidence: str = "1D") -> str:
    """Like `as_spans`, with the `hash` of each match in place of its kind."""
    return (
        f"transform({found}, hit -> named_struct('hash', unhex(sha2(hit.value, 256)),"
        f" 'start', hit.start, 'stop', hit.stop, 'is_base', {is_base}, 'confidence', {confidence}))"
    )


def _candidates_expr(spans_of: Callable[..., str]) -> str:
    """The base spans of `text`, and every other long token with the outcome of its tests."""
    base = concat_arrays(
        f"filter({find_match_spans('body', kind, pattern, sign)}, hit -> {test})"
        for kind, (pattern, sign, test) in BASE_RULES.items()
    )
    inflation = f"(1 + {EXCESS_PER_CHARACTER}D * length(token) / 6)"
    confidence = let(
        f"if({_chi_squared_survival('misfit')} >= {REJECTION_THRESHOLD}D, {_chi_squared_survival(f'misfit / {inflation}')}, 0D)",
        token=_strip_prefix_and_padding("hit.value"),
        tests=randomness_tests("token"),
        misfit="tests.chi_squared + pow(tests.runs, 2) + pow(tests.serial, 2)",
    )
    random = spans_of(
        find_match_spans("body", "random", TOKEN_PATTERN), False, confidence
    )
    return drop_contained_spans(
        let(concat_arrays([spans_of(base, True), random]), body=TEXT_EXPR)
    )


def _strip_prefix_and_padding(token: str) -> str:
    """The token without its padding and without a vendor's prefix, such as 'key_live_'."""
    trimmings = rf"\A(?:[a-z]{{2,8}}[_-]){{1,2}}(?=[\w+/-]{{{MIN_TOKEN_LENGTH}}})|=+\z"
    return f"regexp_replace({token}, {literal(trimmings)}, '')"


def _chi_squared_survival(statistic: str) -> str:
    """The chance that chi-squared with six degrees of freedom is larger."""
    return (
        f"exp(-({statistic}) / 2) * (1 + ({statistic}) / 2 + pow({statistic}, 2) / 8)"
    )


def _encoding_stats(name: str, alphabet: str) -> str:
    """An alphabet with what uniform draws from it lead the tests to expect.

    `change` is the chance that neighbours differ in shape, and `overlap` the covariance of two such
    events that share a character.
    """
    base = len(alphabet)
    parts = Counter(code * N_PARTS // base for code in range(base))
    shapes = [
        n / base for n in Counter((m.isdigit(), m.isupper()) for m in alphabet).values()
    ]
    same = sum(share**2 for share in shapes)
    fields = {
        "name": literal(name),
        "alphabet": literal(alphabet),
        "sorted": literal("".join(sorted(alphabet))),
        "base": base,
        "shares": f"array({comma_separated(f'{n / base!r}D' for n in parts.values())})",
        "change": f"{1 - same!r}D",
        "overlap": f"{sum(share**3 for share in shapes) - same**2!r}D",
    }
    return f"struct({comma_separated(f'{value} AS {field}' for field, value in fields.items())})"
