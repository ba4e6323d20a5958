"""Find definite and candidate PII spans and extract their features for the classifier."""

import math
import re
from collections import Counter
from collections.abc import Callable, Container, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "birth_date", "address", "secret")


class Span(NamedTuple):
    """A text range in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


# API key prefixes of well-known services.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")

# Any line that matches one of the patterns below also matches this prefilter.
PREFILTER_REGEX = r"[0-9@=:]|[\[(]at[\])]| dot |eyJ|[A-Za-z+/]{32}|" + "|".join(
    KEY_PREFIXES
)
PREFILTER_PATTERN = re.compile(
    PREFILTER_REGEX.replace("[A-Za-z+/]{32}", "(?<![A-Za-z+/])[A-Za-z+/]{32}")
)

MONTHS = "January February March April May June July August September October November December".split()
MONTH = f"(?:{'|'.join(f'{name[:3]}(?:{name[3:]})?' for name in MONTHS)})"

# Formats that are PII regardless of context. The lookbehinds do not affect the matches; they prevent
# a long non-matching run from being retried at every character.
BASE_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
    ),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9]+)+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Loose patterns of bounded length, tried at the start of every word. Most matches are false positives.
LOOSE_PATTERNS = (
    (
        "email",
        r"[\w.%+-]{1,64}(?: ?[\[(]at[\])] ?| ?@ ?| at )[\w-]{1,63}"
        r"(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]{2,63}){1,4}",
    ),
    ("ip", r"(?<!:)[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}"),
    (
        "card",
        r"[0-9]{12,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ .-][0-9]{6}[ .-][0-9]{5}",
    ),
    (
        "phone",
        r"(?:\+?[0-9]{1,3}[ .-])?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ ./-]?)[0-9]{3,4}[ .-]?[0-9]{3,4}",
    ),
    ("phone", r"0[0-9](?:[ .-][0-9]{2}){4}|[0-9]{3}-[0-9]{4}"),
    ("national_id", r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}|[A-Z]{1,2}[0-9]{6,8}[A-Z]?"),
    ("iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"),
    (
        "birth_date",
        r"[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{2,4}|[0-9]{4}-[0-9]{2}-[0-9]{2}",
    ),
    (
        "birth_date",
        rf"(?:[0-9]{{1,2}}(?:st|nd|rd|th)? {MONTH}|{MONTH} [0-9]{{1,2}}(?:st|nd|rd|th)?),? [0-9]{{4}}",
    ),
    ("address", r"[0-9]{1,5}(?: \p{Lu}\p{Ll}{1,20}){2,4}"),
)
CANDIDATE_PATTERNS = tuple(
    (kind, regex.compile(rf"(?<!\w)(?:{body})(?!\w)")) for kind, body in LOOSE_PATTERNS
)

# Secrets have no maximum length: a run of key characters with a digit or a known prefix, a longer run of
# letters, a JWT with all its segments, the password in a URL, or the value in an assignment.
WEB_TOKEN_PREFIX = "eyJ"
KEY_PATTERNS = (
    regex.compile(r"(?<![\w+/-])(?=[\w+/-]*?[0-9])[\w+/-]{16,}+"),
    regex.compile(rf"(?<![\w+/-])(?:{'|'.join(KEY_PREFIXES)})[\w+/-]{{16,}}+"),
    regex.compile(r"(?<![\w+/-])[A-Za-z+/]{32,}+(?![\w-])"),
    regex.compile(r"://[^\s:/@]*+:\K[^\s/@]++(?=@)"),
    regex.compile(rf"(?<![\w-]){WEB_TOKEN_PREFIX}[\w-]++(?:\.\.?[\w-]++)++"),
)
VALUE_START = regex.compile(r"""(?<!\w)(?<=\w ?[=:] ?["']?)[^\s"',;]""")
VALUE = regex.compile(r"""[^\s"',;]++""")
MIN_VALUE_LENGTH = 6

# Context keywords that indicate each PII kind, and keywords that indicate a similar-looking non-PII value.
CUES = {
    "email": "email mail contact write reach correo courriel",
    "ip": "ip ipv6 host client login",
    "card": "card visa mastercard amex credit debit tarjeta carte kreditkarte",
    "phone": "phone tel call mobile cell fax whatsapp telefon téléphone teléfono",
    "national_id": "ssn social passport taxpayer licence nino ausweis dni",
    "iban": "iban account bank transfer konto compte cuenta",
    "birth_date": "born birth birthday dob geboren né née nacimiento",
    "address": "address lives living resides home ship deliver",
    "secret": "password passwd pwd secret token key apikey bearer passwort contraseña",
}
NON_PII_CUES = (
    "order invoice isbn sku version build commit checksum sha md5 ticket serial total price page "
    "chapter released updated published tracking part file width color status title"
)
CUE_SETS = {kind: frozenset(words.split()) for kind, words in CUES.items()}
NON_PII_CUE_SET = frozenset(NON_PII_CUES.split())

# Even a plain word is a secret after these cues, unlike after "key" or "token".
PASSWORD_CUES = ("password", "passwd", "pwd", "passwort", "contraseña")

# Brackets that indicate a function call, an index expression or a placeholder.
CODE_BRACKETS = "([{<"

# English street suffixes. "Drive" and "Court" rarely indicate an address when the number is a year.
PLAIN_STREET_WORDS = (
    "Street",
    "St",
    "Avenue",
    "Ave",
    "Road",
    "Rd",
    "Lane",
    "Boulevard",
)
STREET_WORDS = (*PLAIN_STREET_WORDS, "Drive", "Court")

CONTEXT_CHARACTERS = 48
MAX_CUE_DISTANCE = 9
N_FEATURES = 22
YEAR = re.compile("(?:19|20)[0-9]{2} ")
WORD_PATTERN = re.compile(r"[^\W_]+")


def base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each base pattern, excluding those that fail validation."""
    return [
        Span(kind, offset + match.start(), offset + match.end())
        for offset, line in _prefilter_lines(text)
        for kind, pattern in BASE_PATTERNS.items()
        for match in pattern.finditer(line)
        if is_well_formed(kind, match[0])
    ]


def candidate_spans(text: str) -> list[Span]:
    """Return all distinct candidate spans, sorted by kind, end and then length. Spans may overlap."""
    candidates = {
        Span(kind, offset + start, offset + end)
        for offset, line in _prefilter_lines(text)
        for kind, start, end in _line_candidates(line)
    }
    return sorted(candidates, key=lambda span: (span.kind, span.end, -span.start))


def is_well_formed(kind: str, value: str) -> bool:
    """Return whether the value passes the checksum or format validation for its kind."""
    digits = re.sub("[^0-9]", "", value)
    match kind:
        case "email":
            return "@" in value or "dot" in value or " at " not in value
        case "ip" if ":" in value:
            return value.count("::") == 1 or value.count(":") == 7
        case "ip":
            return all(
                int(part.lstrip("0")[:4] or 0) <= 255 for part in value.split(".")
            )
        case "card":
            return 12 <= len(digits) <= 19 and luhn_remainder(digits) == 0
        case "phone":
            return 9 <= len(digits) <= 15
        case "national_id":
            return (
                re.fullmatch(
                    "(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}", value
                )
                is not None
            )
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "address":
            return not set(value.split()).isdisjoint(
                PLAIN_STREET_WORDS if YEAR.match(value) else STREET_WORDS
            )
        case "secret":
            return value.startswith((*KEY_PREFIXES, WEB_TOKEN_PREFIX))
    return True


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def span_features(text: str, spans: Iterable[Span]) -> Iterator[list[float]]:
    """Yield a vector of `N_FEATURES` format and context features for each span.

    In a string such as ``a=1&b=2`` every value ends at the same offset. Counts are updated incrementally
    from the previous span in `candidate_spans` order, so the cost stays linear in the string's length.
    """
    counter = _SpanCounter(0, 0)
    for span in spans:
        if (
            span.kind != "secret"
            or span.end != counter.end
            or span.start >= counter.start
        ):
            counter = _SpanCounter(span.end, span.end)
        prefix = text[span.start : counter.start]
        counter.prepend(prefix)
        yield _features(text, span, is_well_formed(span.kind, prefix), counter)


@dataclass
class _SpanCounter:
    """Running character and word counts for a span that is extended to the left."""

    start: int
    end: int
    first: str = ""
    characters: Counter[str] = field(default_factory=Counter)
    n_words: int = 0
    n_class_changes: int = 0

    def prepend(self, prefix: str) -> None:
        joined = prefix + self.first
        self.characters.update(prefix)
        self.n_words += len(WORD_PATTERN.findall(joined)) - len(
            WORD_PATTERN.findall(self.first)
        )
        self.n_class_changes += sum(
            left != right for left, right in pairwise(map(_character_class, joined))
        )
        self.start, self.first = self.start - len(prefix), joined[0]

    def count(self, predicate: Callable[[str], bool]) -> int:
        return sum(
            n for character, n in self.characters.items() if predicate(character)
        )


def _features(
    text: str, span: Span, well_formed: bool, counter: _SpanCounter
) -> list[float]:
    kind, start, end = span
    length = end - start
    left_context = text[max(start - CONTEXT_CHARACTERS, 0) : start]
    preceding_words = WORD_PATTERN.findall(left_context.lower())[::-1]
    frequencies = (count / length for count in counter.characters.values())
    return [
        KINDS.index(kind),
        well_formed,
        length,
        counter.count(str.isdigit),
        counter.count(str.isalpha) / length,
        counter.count(str.isupper) / length,
        counter.n_words,
        counter.characters["-"] + counter.characters["."],
        "(" in counter.characters or counter.first == "+",
        counter.first == "0",
        counter.n_class_changes / length,
        -sum(frequency * math.log2(frequency) for frequency in frequencies),
        _character_class(left_context[-1:]),
        _character_class(left_context.rstrip(" \"'")[-1:]),
        _character_class(text[end : end + 1]),
        _character_class(text[end + 1 : end + 2]),
        _cue_distance(preceding_words, CUE_SETS[kind]),
        _cue_distance(preceding_words, NON_PII_CUE_SET),
        _cue_distance(preceding_words, PASSWORD_CUES),
        counter.count(CODE_BRACKETS.__contains__),
        text.startswith("@", end) and left_context.endswith(":"),
        YEAR.match(text, start) is not None,
    ]


def _line_candidates(line: str) -> Iterator[tuple[str, int, int]]:
    for kind, pattern in CANDIDATE_PATTERNS:
        yield from (
            (kind, *match.span()) for match in pattern.finditer(line, overlapped=True)
        )
    for pattern in KEY_PATTERNS:
        yield from (("secret", *match.span()) for match in pattern.finditer(line))
    match_end = end = 0
    for start in (match.start() for match in VALUE_START.finditer(line)):
        if start >= match_end:
            value_match = VALUE.match(line, start)
            match_end = value_match.end()
            end = start + len(value_match[0].rstrip("."))
        if end - start >= MIN_VALUE_LENGTH:
            yield "secret", start, end


def _prefilter_lines(text: str) -> Iterator[tuple[int, str]]:
    offset = 0
    for line in text.split("\n"):
        if PREFILTER_PATTERN.search(line):
            yield offset, line
        offset += len(line) + 1


def _character_class(character: str) -> int:
    conditions = (
        not character.strip(),
        character.isalpha(),
        character in "=:",
        not character.isdigit(),
        True,
    )
    return conditions.index(True)


def _cue_distance(preceding_words: list[str], cues: Container[str]) -> int:
    return next(
        (
            i
            for i, word in enumerate(preceding_words[:MAX_CUE_DISTANCE])
            if word in cues
        ),
        MAX_CUE_DISTANCE,
    )
