"""Text search and tokenisation helpers. All are sensitive to case, accents and whitespace."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_literal(text: str) -> str:
    """Quote and escape `text` as a Spark SQL string literal."""
    return "'" + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def contains_any(column: str, keywords: Iterable[str]) -> Column:
    """Check whether the column contains any of the literal keywords as a substring.

    One substring search per keyword is about four times as fast as a single regular expression.
    """
    predicates = [
        f"contains(`{column}`, {sql_literal(keyword)})" for keyword in keywords
    ]
    return F.expr(" OR ".join(predicates) or "false")


def find_keywords(text: Column, keywords: Sequence[str]) -> Column:
    """Return an array of the distinct literal keywords found in `text`."""
    candidates = F.lit(list(dict.fromkeys(keywords))).cast("array<string>")
    return F.filter(candidates, lambda keyword: text.contains(keyword))


def distinct_words(text: Column) -> Column:
    """Return an array of the distinct words in `text`, split on spaces, tabs and line breaks."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("[^ \t\r\n]+"), 0))


def extract_number(text: Column, pattern: str) -> Column:
    """Extract capture group 1 of the first match as a double, or null if there is no number."""
    return F.regexp_extract(text, pattern, 1).try_cast("double")


def find_matching_patterns(text: Column, patterns: Sequence[str]) -> Column:
    """Return an array of the distinct regex patterns that match anywhere in `text`."""
    matches = (
        F.when(text.rlike(pattern), pattern) for pattern in dict.fromkeys(patterns)
    )
    return F.array_compact(F.array(*matches).cast("array<string>"))


def natural_sort_key(column: str) -> Column:
    """Build a sort key that compares digit sequences numerically, so day9 sorts before day10."""
    padded = F.regexp_replace(column, "[0-9]+", "0" * 20 + "$0")
    return F.struct(F.regexp_replace(padded, "0*([0-9]{20,})", "$1"), column)
