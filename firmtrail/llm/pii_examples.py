"""Synthetic annotated sentences for training the PII model when no labelled data is available.

All values are made up or are test numbers published by card issuers and banks. In a mask, '#'
stands for a digit, '%' for a digit from 2 to 9, '^' for a hex digit and '~' for a letter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmtrail.functions.text import comma_separated, literal

N_EXAMPLES = 12_000
WILDCARDS = {
    "#": "0123456789",
    "%": "23456789",
    "^": "0123456789abcdef",
    "~": "abcdefghijklmnopqrstuvwxyz",
}

# Context placed before a value.
NEUTRAL_PREFIXES = ("", "and then ", "It was ", "see ", "we got\n", "as in (")
EMAIL_PREFIXES = ("Email: ", "write to ", "contact ", "my mail is ")
IP_PREFIXES = ("IP ", "host ", "client address ", "logged in from ")
CARD_PREFIXES = ("card ", "Visa: ", "paid by credit card ", "Amex no. ")
PHONE_PREFIXES = (
    "Tel. ",
    "call me on ",
    "phone: ",
    "mobile ",
    "Fax ",
    "Telefon ",
    "teléfono ",
)
IBAN_PREFIXES = ("IBAN ", "account ", "bank transfer to ")
SSN_PREFIXES = ("SSN ", "social security number ", "ssn: ")
NON_PII_PREFIXES = (
    "order ",
    "invoice no. ",
    "ISBN ",
    "version ",
    "serial ",
    "ticket #",
    "total ",
    "id=",
    "$",
)
NUMERIC_PREFIXES = ("555-0100 ", "10.0.0.1 ")
# Context placed after a value.
NEUTRAL_SUFFIXES = ("", ".", " and so on", ", she said", "\nThanks", ") or not")
NUMERIC_SUFFIXES = (" 12 29", " 10.0.0.1", " 1234567890123456")
UNIT_SUFFIXES = (" EUR", " km", " bytes", " people", "%", " ms")

CARD_NUMBERS = (
    "378282246310005",
    "3714 496353 98431",
    "3056-930902-5904",
    "4111.1111.1111.1111",
    "5555 5555 5555 4444",
    "4012888888881881",
    "6011-1111-1111-1117",
)
IBANS = (
    "GB82 WEST 1234 5698 7654 32",
    "DE89370400440532013000",
    "FR14 2004 1010 0505 0001 3M02 606",
    "EE38 2200 2210 2014 5685",
    "NL91ABNA0417164300",
    "BE68 5390 0754 7034",
)
OBFUSCATED_EMAILS = (
    "~~~~ [at] ~~~~~ [dot] com",
    "~~~.~~~~~(at)~~~~~~.de",
    "~~~~##[at]~~~.~~",
    "~~~~~ at ~~~~~~~ dot org",
    "~.~~~~~~ at ~~~ dot ~~~~ dot edu",
)
UNAMBIGUOUS_PHONES = (
    "+1 (%##) %##-####",
    "+1-%##-%##-####",
    "(%##) %##-####",
    "(%##)%##-####",
    "%##-%##-####",
    "%##.%##.####",
    "1-%##-%##-####",
    "0% ## ## ## ##",
    "0%# #### ####",
    "(0%#) #######",
)
AMBIGUOUS_PHONES = (
    "%#########",
    "%######",
    "%##-####",
    "%## ### ###",
    "%### ####",
    "0%########",
)
IPV6_ADDRESSES = (
    "2001:db8:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^",
    "2001:db8:^^:^:^^^:^^^^:^^:^",
    "2001:db8::^^^^:^",
    "fe80::^^^:^^^^:^^^^:^^^^",
    "2a0#:^^^^::#",
)
HARD_NEGATIVES = (
    "20##-0%-1#",
    "1#.0%.19##",
    "0%-2#-20##",
    "20##-1#-0% 1#:##",
    "19##-20##",
    "1#:##:##",
    "^^:^^:^^:^^:^^:^^",
    "%.########",
    "%##.#######",
    "% ### ###",
    "%#.###.###",
    "1#.#.#####.####",
    "1##.1##.%#.1##",
    "%#.%#.%#.%",
    "978-#-###-#####-#",
    "1#########",
    "1############",
    "9##############",
    "# # # # # # # # #",
    "~~~~ at ~~~~~.~~~~~~",
    "~~~~~~ at ~~~~~~.com",
    "~~~~~~@%.#.#",
    "~~~ @ %#.##",
    "AB## #### #### ####",
)

# Each template is (kind, masks, prefixes, suffixes). An empty kind marks a negative example.
SENTENCE_TEMPLATES = (
    ("email", OBFUSCATED_EMAILS, NEUTRAL_PREFIXES + EMAIL_PREFIXES, NEUTRAL_SUFFIXES),
    (
        "email",
        ("~~~~~ at ~~~~~~.com", "~~~.~~~~ @ ~~~~.org", "~~~~@~~~~~.net"),
        EMAIL_PREFIXES,
        NEUTRAL_SUFFIXES,
    ),
    ("ip", IPV6_ADDRESSES, NEUTRAL_PREFIXES + IP_PREFIXES, NEUTRAL_SUFFIXES),
    (
        "card",
        CARD_NUMBERS,
        NEUTRAL_PREFIXES + CARD_PREFIXES + NUMERIC_PREFIXES,
        NEUTRAL_SUFFIXES + NUMERIC_SUFFIXES,
    ),
    (
        "phone",
        UNAMBIGUOUS_PHONES,
        NEUTRAL_PREFIXES + NUMERIC_PREFIXES,
        NEUTRAL_SUFFIXES + NUMERIC_SUFFIXES,
    ),
    ("phone", UNAMBIGUOUS_PHONES + AMBIGUOUS_PHONES, PHONE_PREFIXES, NEUTRAL_SUFFIXES),
    ("iban", IBANS, NEUTRAL_PREFIXES + IBAN_PREFIXES, NEUTRAL_SUFFIXES),
    ("ssn", ("###-##-####",), NEUTRAL_PREFIXES + SSN_PREFIXES, NEUTRAL_SUFFIXES),
    ("ssn", ("#########", "### ## ####"), SSN_PREFIXES, NEUTRAL_SUFFIXES),
    ("", HARD_NEGATIVES, NEUTRAL_PREFIXES, NEUTRAL_SUFFIXES),
    (
        "",
        HARD_NEGATIVES + AMBIGUOUS_PHONES,
        NEUTRAL_PREFIXES + NON_PII_PREFIXES,
        NEUTRAL_SUFFIXES + UNIT_SUFFIXES,
    ),
    (
        "",
        AMBIGUOUS_PHONES + ("#########",),
        NEUTRAL_PREFIXES + NON_PII_PREFIXES,
        NEUTRAL_SUFFIXES + UNIT_SUFFIXES,
    ),
    (
        "",
        ("%##-%##-####", "###-##-####", "%##############", "%###-####-####-####"),
        NON_PII_PREFIXES,
        NEUTRAL_SUFFIXES,
    ),
)


def generate_example_sentences(
    spark: SparkSession, n_examples: int = N_EXAMPLES
) -> DataFrame:
    """Generate deterministic examples: `text` and ground-truth `spans` (`kind`, `start`, `stop`)."""

    def array_expr(texts: tuple[str, ...]) -> str:
        return f"split({literal('|'.join(texts))}, '[|]')"

    def pick_by_hash(choices: str, *seed: str) -> str:
        return f"{choices}[int(pmod(xxhash64(id, {comma_separated(seed)}), size({choices})))]"

    templates = comma_separated(
        f"struct({literal(kind)} AS kind, {array_expr(masks)} AS masks,"
        f" {array_expr(prefixes)} AS leads, {array_expr(suffixes)} AS ends)"
        for kind, masks, prefixes, suffixes in SENTENCE_TEMPLATES
    )
    wildcard_cases = " ".join(
        f"WHEN {literal(wildcard)} THEN {pick_by_hash(array_expr(tuple(alphabet)), '4', 'place')}"
        for wildcard, alphabet in WILDCARDS.items()
    )
    mask_chars = f"split({pick_by_hash('scene.masks', '1')}, '')"
    value_chars = f"transform({mask_chars}, (mark, place) -> CASE mark {wildcard_cases} ELSE mark END)"
    span = "struct(kind, length(lead) AS start, length(lead || value) AS stop)"
    spans = f"if(kind = '', array(), array({span}))"
    return (
        spark.range(n_examples, numPartitions=4)
        .selectExpr(
            "id", f"array({templates})[int(id % {len(SENTENCE_TEMPLATES)})] AS scene"
        )
        .selectExpr(
            "scene.kind",
            f"{pick_by_hash('scene.leads', '2')} AS lead",
            f"array_join({value_chars}, '') AS value",
            f"{pick_by_hash('scene.ends', '3')} AS tail",
        )
        .selectExpr("lead || value || tail AS text", f"{spans} AS spans")
    )
