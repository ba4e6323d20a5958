"""Text quality classifier: an additive model over document-level statistics.

The features measure structure and repetition rather than vocabulary, so one model works for many
languages. Its lookup tables can be inspected to see why a text was rejected.
"""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.additive_model import AdditiveModel
from shelfcast.llm.learning import labelled_sample
from shelfcast.llm.words import hash_ngrams, hash_words, sorted_distinct, split_words
from shelfcast.llm.workers import (
    dense_matrix,
    concat_bytes,
    list_array,
    map_texts,
    lengths_to_offsets,
)

MAX_TRAINING_DOCS = 40_000

# Each byte class yields one feature: the fraction of a text's bytes in that class.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "brackets_and_quotes": b"()[]{}<>\"'`",
    "symbols": b"#$%&*+-/=@\\^_|~",
    "line_breaks": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
}
BYTE_MEMBERSHIP = np.array(
    [[byte in members for members in BYTE_CLASSES.values()] for byte in range(256)]
)

WORD_FEATURES = (
    "log_words",
    "mean_word_length",
    "short_words",
    "long_words",
    "stuttered_words",
    "distinct_words",
    "distinct_trigrams",
)
LINE_FEATURES = ("distinct_lines", "finished_lines")
FEATURES = (*BYTE_CLASSES, *WORD_FEATURES, *LINE_FEATURES)


@dataclass(frozen=True)
class QualityClassifier:
    """Scores the `text` column from 0 to 1. Other columns, null or not, do not affect the score.

    Texts are never truncated. Null text is scored as an empty string, whose features are all 0.
    Identical texts get identical scores, duplicate rows are kept, and empty input gives empty output.
    """

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_docs: int = MAX_TRAINING_DOCS,
    ) -> "QualityClassifier":
        """Train on a uniform sample of at most `max_docs` documents labelled 0 or 1 in `labels`.

        Only the features are collected to the driver, once per id. Without labels, every score is 0.5.
        """
        features_col = map_texts(
            "text",
            lambda texts: list_array(list(text_statistics(texts)), np.float64),
            "array<double>",
        )
        features_df = labelled_sample(docs, labels, label, max_docs).withColumn(
            "statistics", features_col
        )
        deduplicated = features_df.groupBy("doc_id", "label").agg(
            F.min("statistics").alias("statistics")
        )
        sample = deduplicated.toArrow().sort_by("doc_id")
        features = dense_matrix(sample["statistics"], np.float64, len(FEATURES))
        return cls(AdditiveModel.fit(features, sample["label"].to_numpy()))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `score` column, without a shuffle."""
        return docs.withColumn("score", self._probability())

    def keep_good(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to the rows that score at least `min_score`, leaving their columns unchanged."""
        return docs.filter(self._probability() >= min_score)

    def explain(self, text: str) -> dict[str, float]:
        """Return the contribution of each feature and pairwise interaction to the log odds of `text`."""
        features = text_statistics(pa.array([text]))
        return {
            " & ".join(FEATURES[feature] for feature in term.features): term.look_up(
                features
            ).item()
            for term in self.model.terms
        }

    def _probability(self) -> Column:
        return map_texts(
            "text",
            lambda texts: pa.array(self.model.probabilities(text_statistics(texts))),
            "double",
        )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute the feature matrix, with one row per text and columns in `FEATURES` order."""
    content, offsets = concat_bytes(texts)
    encoded = [content[start:end] for start, end in pairwise(offsets.tolist())]
    byte_counts = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded
    ]
    class_counts = np.reshape(byte_counts, (-1, 256)) @ BYTE_MEMBERSHIP
    byte_ratios = class_counts / np.maximum(np.diff(offsets), 1)[:, None]
    line_ratios = np.reshape(
        [_line_statistics(text) for text in encoded], (-1, len(LINE_FEATURES))
    )
    return np.column_stack([byte_ratios, *_word_statistics(texts), line_ratios])


def _word_statistics(texts: pa.Array) -> list[np.ndarray]:
    words, offsets = split_words(texts)
    hashes = hash_words(words)
    lengths = pc.utf8_length(words).to_numpy()
    n_words = np.diff(offsets)
    repeats_previous = np.zeros(len(hashes) + 1, bool)
    repeats_previous[1:-1] = hashes[1:] == hashes[:-1]
    repeats_previous[offsets] = False
    per_word = (lengths, lengths <= 3, lengths >= 15, repeats_previous[:-1])
    totals = [np.diff(lengths_to_offsets(values)[offsets]) for values in per_word]
    for ngrams_by_text in (
        hash_ngrams(hashes, offsets, 1),
        hash_ngrams(hashes, offsets, 3),
    ):
        totals.append(
            np.array([len(sorted_distinct(ngrams)) for ngrams in ngrams_by_text])
        )
    return [np.log1p(n_words), *(total / np.maximum(n_words, 1) for total in totals)]


def _line_statistics(text: bytes) -> tuple[float, float]:
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    n_lines = max(len(lines), 1)
    return (
        len(set(lines)) / n_lines,
        sum(line[-1] in b'.!?"' for line in lines) / n_lines,
    )
