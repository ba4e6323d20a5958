"""Generate synthetic annotated passages to train the span classifier when a corpus has no annotations.

All values are randomly generated, not real personal data. Each passage contains a few PII values
or hard negatives, with or without a preceding cue word.
"""

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.pii_candidates import (
    CUES,
    NON_PII_CUES,
    KEY_PREFIXES,
    MONTHS,
    PASSWORD_CUES,
    PLAIN_STREET_WORDS,
    STREET_WORDS,
    WEB_TOKEN_PREFIX,
    Span,
    iban_remainder,
    luhn_remainder,
)
from shelfcast.llm.workers import prepare_workers

SPANS_SPARK_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

# Template placeholders: # digit, ! digit from 1 to 8, % hex digit, ^ uppercase letter or digit,
# ? letter or digit, * letter, & month, | symbol, ¤ dollar sign, ~ word, $ capitalised word.
ALPHABETS = {
    "#": string.digits,
    "!": "12345678",
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "?": string.ascii_letters + string.digits,
    "*": string.ascii_letters,
    "&": (*MONTHS, *(name[:3] for name in MONTHS)),
    "|": "!@#%*",
    "¤": "$",
}

KEY_BODY_TEMPLATES = (
    "^" * 16,
    "*" * 16,
    "#" + "?" * 31,
    "#" + "?" * 156,
    "~-#" + "?" * 90 + "_" + "?" * 200,
)
WEB_TOKEN_TEMPLATES = tuple(
    f"{WEB_TOKEN_PREFIX}{'?' * 33}.{WEB_TOKEN_PREFIX}{'?' * n_claims}.{'?' * 20}-{'?' * n_signature}"
    for n_claims in (30, 100, 250, 700)
    for n_signature in (22, 321)
)

# Lines from the body of a private key.
KEY_LINE_TEMPLATES = (
    "*" * 64,
    "?" * 63 + "#",
    f"{'*' * 20}+{'*' * 30}/{'*' * 18}",
    f"{'?' * 40}/#{'?' * 10}+{'?' * 11}",
)

# Formats that are PII even without a cue word.
UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~ [at] ~ [dot] com",
        "~.~(at)~.org",
        "~ at ~ dot net",
        "~é@~.fr",
        "~.## @ ~.com",
        "~@~.de",
    ),
    "ip": (
        "2001:db8::%%%%:%%",
        "2001:db8:%%%%:%%%:%%%%:%%%%:%%:%%%%",
        "fe80::%%%%:%%%:%%%%",
    ),
    "card": (
        "4###############",
        "5### #### #### ####",
        "4###.####.####.####",
        "37## ###### #####",
    ),
    "phone": (
        "(!##) ###-####",
        "(!##)###-####",
        "+1 (!##) ###-####",
        "+!# ## #### ####",
        "0! ## ## ## ##",
    ),
    "national_id": ("!!!-!#-###!",),
    "iban": (
        "DE00 #### #### #### #### ##",
        "GB00NWBK##############",
        "FR00#######################",
    ),
    "address": (
        *(
            f"{number} $ {word}"
            for word in STREET_WORDS
            for number in ("!", "!#", "!##", "!!!! $")
        ),
        *(f"20## $ {word}" for word in PLAIN_STREET_WORDS),
    ),
    "secret": (
        *(prefix + body for prefix in KEY_PREFIXES for body in KEY_BODY_TEMPLATES),
        *WEB_TOKEN_TEMPLATES,
        *KEY_LINE_TEMPLATES * 4,
    ),
}

# Formats that are PII unless preceded by a non-PII cue word.
LIKELY_PII_TEMPLATES = {"phone": ("!##-###-####", "!## ### ####", "!##.###.####")}

# Formats that are PII only when preceded by a PII cue word.
AMBIGUOUS_TEMPLATES = {
    "phone": ("!#########", "!##-####"),
    "national_id": ("!########", "!## ## ####", "C########", "AB######D"),
    "birth_date": (
        "0!/1!/19##",
        "2!.0!.19##",
        "19##-0!-1!",
        "!/!/##",
        "20!#-0!-2!",
        "1# & 19##",
        "& !, 19##",
        "!th & 20##",
    ),
    "secret": (
        *("%" * n + "#" for n in (15, 17, 23, 31, 39, 63, 255)),
        *("?" * n + "#" for n in (19, 31, 171, 511)),
    ),
}

# Values assigned to a name such as "token": secrets, plain words that are secret only as passwords, and code.
PASSWORD_TEMPLATES = (
    "~##~",
    "$$#",
    "???#????",
    "#???????????",
    "~##",
    "$#$",
    *(f"{'?' * n}|#{'?' * n}-{'?' * n}" for n in (4, 40, 200)),
)
PLAIN_VALUE_TEMPLATES = ("~~", "~~", "~_~", "$~")
CODE_VALUE_TEMPLATES = (
    "~.~()",
    "~~(~)",
    "~.~[",
    "~~(#))",
    "~.~.~",
    "¤{^^^_^^^^}",
    "<~-~>",
    "{{~~}}",
    "~_~()",
)
URL_PREFIX_TEMPLATES = ("~://~:", "~_~=~://~:", 'url = "~+~://~#:', "~://:")

NON_PII_TEMPLATES = (
    "1#:2#:3#",
    "%%:%%:%%:%%",
    "~ at ~.com",
    "!# $ $",
    "19## $ $ $",
    "!.#.#",
    "!,###,###.##",
    "19##-20##",
    "978-#-###-#####-#",
    "!############",
    "!### #### #### ####",
    "!###############",
    "XX## ^^^^ ^^^^ ^^",
    "~-~-~-20##-~",
    "~/~/~#/~",
    "$: ~~",
    "~=~~",
    "https://~.org/~/###",
    "!## ### ###",
    "~_~_~_v#",
    "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
    "19## $ Court",
    "20## $ Court",
    "20## $ $ Drive",
    "$$$$$$$$",
    "~~~~~~~~",
    "~/~/~/~/~/~/$$",
    "http://~.org:####/~/~",
    "~_~: 1#########",
)

SEPARATORS = (" ", " ", " ", ". ", ", ", "\n", ".\n", "; ")
CUE_CONNECTORS = (
    " ",
    ": ",
    " is ",
    " number ",
    " number, ",
    "=",
    ' = "',
    " on ",
    " me on ",
)
ASSIGNMENTS = (": ", "=", " = ", ' = "', '="')

# (prefix, suffix) pairs for values that have no cue word.
CONTEXT_AFFIXES = (
    *[("", "")] * 6,
    ("so? ", ""),
    ("now! ", ""),
    ("it. ", ""),
    ("- ", ""),
    ("(", ")"),
    ("", "?"),
)


def generate_annotated_examples(
    spark: SparkSession, n_passages: int = 9000, seed: int = 0
) -> DataFrame:
    """Return a DataFrame of synthetic passages, with `text` and its labelled PII `spans`."""
    prepare_workers(spark)

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = [
                generate_passage(random.Random(f"{seed}:{n}"))
                for n in batch["id"].to_pylist()
            ]
            texts = pa.array([text for text, _ in passages], pa.string())
            yield pa.record_batch(
                {
                    "text": texts,
                    "spans": pa.array([s for _, s in passages], SPANS_ARROW_TYPE),
                }
            )

    return spark.range(n_passages).mapInArrow(
        generate_batches, f"text string, spans {SPANS_SPARK_TYPE}"
    )


def generate_passage(rng: random.Random) -> tuple[str, list[Span]]:
    """Generate a text and its PII spans: one to three values among random words, or occasionally a row of values."""
    text, spans, is_row = "", [], rng.random() < 0.15
    for _ in range(6 if is_row else rng.randint(1, 3)):
        text += (
            ""
            if is_row and text
            else _fill_template("~ " * rng.choice((0, 1, 3, 5, 8)), rng)
        )
        kind, prefix, value, suffix = _generate_item(rng, is_row)
        if not (prefix or is_row):
            prefix, suffix = rng.choice(CONTEXT_AFFIXES)
        if kind:
            spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
        text += (
            prefix
            + value
            + suffix
            + '"' * prefix.count('"')
            + (" " if is_row else rng.choice(SEPARATORS))
        )
    return text + _fill_template("~ " * rng.randint(0, 4), rng), spans


def _generate_item(
    rng: random.Random, in_row: bool
) -> tuple[str | None, str, str, str]:
    """Generate a ``(kind, prefix, value, suffix)`` tuple, where the kind is None for a non-PII value."""
    kind = rng.choice(list(UNAMBIGUOUS_TEMPLATES))
    roll = rng.random()
    non_pii_cue = rng.choice(NON_PII_CUES.split())
    non_pii_prefix = rng.choice(("", non_pii_cue + rng.choice(CUE_CONNECTORS)))
    if roll < (0.7 if in_row else 0.3):
        prefix = (
            rng.choice(CUES[kind].split()) + rng.choice(CUE_CONNECTORS)
            if roll < 0.1
            else ""
        )
        return (
            kind,
            prefix,
            _with_check_digits(
                kind, _fill_template(rng.choice(UNAMBIGUOUS_TEMPLATES[kind]), rng)
            ),
            "",
        )
    if roll < 0.54:
        return (
            None,
            non_pii_prefix,
            _fill_template(rng.choice(NON_PII_TEMPLATES), rng),
            "",
        )
    if roll < 0.7:
        return _generate_assignment(rng)
    templates = LIKELY_PII_TEMPLATES if rng.random() < 0.2 else AMBIGUOUS_TEMPLATES
    kind = rng.choice(list(templates))
    value = _fill_template(rng.choice(templates[kind]), rng)
    if roll < 0.84:
        return (
            kind,
            rng.choice(CUES[kind].split()) + rng.choice(CUE_CONNECTORS),
            value,
            "",
        )
    return (
        kind if templates is LIKELY_PII_TEMPLATES and not non_pii_prefix else None,
        non_pii_prefix,
        value,
        "",
    )


def _generate_assignment(rng: random.Random) -> tuple[str | None, str, str, str]:
    """Generate an assignment to a name such as "key" or "password", or a URL containing a password."""
    cue = rng.choice(CUES["secret"].split())
    templates = rng.choice(
        (PASSWORD_TEMPLATES, PLAIN_VALUE_TEMPLATES, CODE_VALUE_TEMPLATES)
    )
    value = _fill_template(rng.choice(templates), rng).ljust(6, "x")
    if templates is not CODE_VALUE_TEMPLATES and rng.random() < 0.2:
        return (
            "secret",
            _fill_template(rng.choice(URL_PREFIX_TEMPLATES), rng),
            value,
            _fill_template(rng.choice(("@~", "@~:####/~")), rng),
        )
    is_secret = templates is PASSWORD_TEMPLATES or (
        templates is PLAIN_VALUE_TEMPLATES and cue in PASSWORD_CUES
    )
    return "secret" if is_secret else None, cue + rng.choice(ASSIGNMENTS), value, ""


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_symbol(symbol: str) -> str:
        if symbol in "~$":
            word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
            return word.capitalize() if symbol == "$" else word
        return rng.choice(ALPHABETS.get(symbol, symbol))

    return "".join(map(expand_symbol, template))


def _with_check_digits(kind: str, value: str) -> str:
    compact = "".join(filter(str.isalnum, value))
    if kind == "card":
        return f"{value[:-1]}{-luhn_remainder(compact[:-1] + '0') % 10}"
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(compact):02}{value[4:]}"
    return value
