"""Finding and redacting personal data, with boosted trees that judge candidate spans.

Strict patterns give the base spans, which always count. Loose generators propose many more, and
gradient-boosted trees score each by its format and context. The scores are calibrated on texts
that the trees have not seen, and each kind gets its own threshold.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.learning import (
    SAMPLE_SEED,
    Binning,
    Calibration,
    Tree,
    logistic_residuals,
)
from shelfcast.llm.pii_candidates import (
    HINT,
    KINDS,
    N_FEATURES,
    Span,
    base_spans,
    candidate_spans,
    span_features,
)
from shelfcast.llm.pii_examples import SPANS, SPANS_TYPE
from shelfcast.llm.tables import store, whole_text
from shelfcast.llm.workers import dense_matrix, map_texts, prepare_workers
from shelfcast.operators.sampling import sample_exact
from shelfcast.workspace import scratch_scope

MAX_TRAINING_CANDIDATES = 100_000
N_TREES = 80
TREE_DEPTH = 5
LEARNING_RATE = 0.3
N_BINS = 64

# One text in so many is kept from the trees, for the calibration and the thresholds.
CALIBRATION_ONE_IN = 4

# A threshold is chosen as if a missed span cost this many needless redactions.
MISS_COST = 2
THRESHOLDS = sorted(
    np.linspace(0.2, 0.9, 15).tolist(), key=lambda threshold: abs(threshold - 0.5)
)

EXAMPLES = pa.list_(
    pa.struct([("features", pa.list_(pa.float64())), ("label", pa.float64())])
)


@dataclass(frozen=True)
class PiiDetector:
    """Finds personal data in the whole `text` of each row, without a shuffle.

    A null or empty text has no spans. No other column is read, repeated rows stay, and an empty
    table gives an empty result. Of overlapping candidates the likeliest is taken; ties go to the
    longer, then the earlier one. A secret may have any length, and goes before its own parts.
    """

    binning: Binning
    trees: Sequence[Tree]
    calibration: Calibration
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, annotated: DataFrame, max_candidates: int = MAX_TRAINING_CANDIDATES
    ) -> "PiiDetector":
        """Learn from rows of `text` and its personal `spans`, such as `annotated_examples`.

        The executors propose and describe the candidates. A uniform sample of at most
        `max_candidates` of them is collected to fit on.
        """
        with scratch_scope(annotated.sparkSession):
            candidates = store(_labelled_candidates(annotated))
            sample = (
                sample_exact(candidates, max_candidates, "key", SAMPLE_SEED)
                .toArrow()
                .sort_by("key")
            )
        features = dense_matrix(sample["features"], np.float64, N_FEATURES)
        labels = sample["label"].to_numpy()
        held_out = sample["held_out"].to_numpy()
        binning = Binning.fit(features[~held_out], N_BINS)
        bins = binning.bins(features)
        margins = np.zeros(len(labels))
        trees = []
        for _ in range(N_TREES):
            residuals = logistic_residuals(margins[~held_out], labels[~held_out])
            trees.append(Tree.grow(bins[~held_out], *residuals, TREE_DEPTH))
            margins += LEARNING_RATE * trees[-1].predict(bins)
        calibration = Calibration().refit(margins[held_out], labels[held_out])
        probabilities = calibration.probabilities(margins)
        thresholds = {}
        for number, kind in enumerate(KINDS):
            rows = held_out & (features[:, 0] == number)
            thresholds[kind] = _cheapest_threshold(probabilities[rows], labels[rows])
        return cls(binning, trees, calibration, thresholds)

    def find(self, docs: DataFrame) -> DataFrame:
        """Add `pii`, with the `base` spans and `all` spans, each by start and then kind.

        A column of that name is replaced.
        """

        def spans(texts: pa.Array) -> pa.Array:
            columns = [pa.array(found, SPANS) for found in self.spans_in(texts)]
            return pa.StructArray.from_arrays(columns, ["base", "all"])

        found = map_texts(
            "text", spans, f"struct<base: {SPANS_TYPE}, all: {SPANS_TYPE}>"
        )
        return docs.withColumn("pii", found)

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span of `text` by its kind, as in ``[EMAIL]``. A null text stays null."""

        def redacted(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(mask_spans, texts.to_pylist(), self.spans_in(texts)[1]), pa.string()
            )

        return docs.withColumn(
            "text", F.when(F.isnotnull("text"), map_texts("text", redacted, "string"))
        )

    def spans_in(self, texts: pa.Array) -> tuple[list[list[Span]], list[list[Span]]]:
        """The base spans of each text, and all its spans."""
        rows = pc.indices_nonzero(pc.match_substring_regex(texts, HINT))
        hinted = dict(zip(rows.to_pylist(), texts.take(rows).to_pylist(), strict=True))
        candidates = {row: candidate_spans(text) for row, text in hinted.items()}
        proposed = [(row, span) for row, spans in candidates.items() for span in spans]
        described = (
            features
            for row, spans in candidates.items()
            for features in span_features(hinted[row], spans)
        )
        probabilities = self._probabilities(
            np.fromiter(described, (np.float64, N_FEATURES), len(proposed))
        )
        accepted: dict[int, dict[Span, float]] = {row: {} for row in hinted}
        for (row, span), probability in zip(
            proposed, probabilities.tolist(), strict=True
        ):
            if probability >= self.thresholds[span.kind]:
                accepted[row][span] = probability
        base = [[]] * len(texts)
        everything = [[]] * len(texts)
        for row, text in hinted.items():
            base[row] = _in_order(base_spans(text))
            everything[row] = _in_order(
                base[row] + _additions(accepted[row], base[row], len(text))
            )
        return base, everything

    def _probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self.binning.bins(features)
        return self.calibration.probabilities(
            LEARNING_RATE * sum(tree.predict(bins) for tree in self.trees)
        )


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace spans, sorted by start, by their kinds. Overlapping ones share the first's marker."""
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _labelled_candidates(annotated: DataFrame) -> DataFrame:
    prepare_workers(annotated.sparkSession)

    def examples_of(
        text: str, truth: list[dict] | None
    ) -> list[tuple[list[float], float]]:
        spans = candidate_spans(text)
        return [
            (list(map(float, features)), float(span._asdict() in (truth or ())))
            for span, features in zip(spans, span_features(text, spans), strict=True)
        ]

    @F.arrow_udf("array<struct<features: array<double>, label: double>>")
    def examples(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(examples_of, texts.to_pylist(), spans.to_pylist()), EXAMPLES
        )

    found = F.posexplode(examples(whole_text("text"), "spans")).alias(
        "place", "example"
    )
    return annotated.select(F.xxhash64("text").alias("text_hash"), found).selectExpr(
        "xxhash64(text_hash, place) AS key",
        f"pmod(text_hash, {CALIBRATION_ONE_IN}) = 0 AS held_out",
        "example.*",
    )


def _cheapest_threshold(probabilities: np.ndarray, labels: np.ndarray) -> float:
    def cost(threshold: float) -> float:
        return np.where(
            probabilities >= threshold, 1 - labels, MISS_COST * labels
        ).sum()

    return min(THRESHOLDS, key=cost)


def _additions(
    accepted: dict[Span, float], base: list[Span], text_length: int
) -> list[Span]:
    """The likeliest candidates that reach beyond the base spans and do not overlap each other."""
    in_base = np.zeros(text_length, bool)
    taken = np.zeros(text_length, bool)
    chosen = []
    for _, start, end in base:
        in_base[start:end] = True
    parts = set(_parts_of_secrets(accepted))
    for span in sorted(
        accepted,
        key=lambda span: (
            span in parts,
            -accepted[span],
            span.start - span.end,
            span.start,
        ),
    ):
        if not taken[span.start : span.end].any():
            taken[span.start : span.end] = True
            if not in_base[span.start : span.end].all():
                chosen.append(span)
    return chosen


def _parts_of_secrets(spans: Iterable[Span]) -> Iterator[Span]:
    """The spans inside a longer secret. Taking one of them instead would leave the rest of it readable."""
    start = end = 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.end <= end and (span.start, span.end) != (start, end):
            yield span
        elif span.kind == "secret":
            _, start, end = span


def _in_order(spans: list[Span]) -> list[Span]:
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )
