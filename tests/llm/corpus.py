"""Small test corpora and pure Python reference implementations. All text and PII is synthetic."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import create_local_dataframe

WORD_PATTERN = re.compile("[^ \t-\r]+")

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "size count rank row key lot score label start length offset position component component_id set_id "
    "text_key root partner kept pii clauses evidence n_tokens token_ids target weights payload vector _slice"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random synthetic words from the given seed."""
    rng = random.Random(seed)
    syllables = (
        "an",
        "ble",
        "er",
        "ing",
        "ón",
        "ou",
        "re",
        "st",
        "th",
        "tion",
        "wh",
        "ü",
    )
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice(("",) * 12 + (",", ".", ".\n")) for word in words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00",
    "a\xa0b c \U0001f950",
    "y" * 50_000,
    generate_text(0, 60_000),
]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source]) rows and add columns with conflicting names."""
    padded_rows = [(*row, None)[:3] for row in rows]
    return add_conflicting_columns(
        create_local_dataframe(
            spark, padded_rows, "doc_id bigint, text string, source string"
        )
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that expose name collisions with an operator's intermediate or output columns."""
    return df.select(
        "*",
        *(
            F.lit("clash").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, "a.b")
            if name not in df.columns
        ),
    )


def find_connected_components(
    n_rows: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return each row's connected component as a set of row indices."""
    components = [{row} for row in range(n_rows)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for member in components[dst]:
                components[member] = components[src]
    return components


def min_non_null_id(ids: Iterable[Hashable]) -> Hashable:
    """Return the smallest non-null ID, or None if there is none."""
    return min((value for value in ids if value is not None), default=None)


def extract_shingles(text: str | None, n: int) -> frozenset[tuple[str, ...]]:
    """Return distinct word n-grams, lowercasing ASCII only. Non-empty text under `n` words is one shingle."""
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + n])
        for i in range(max(len(words) - n + 1, min(len(words), 1)))
    )
