"""Shared classifier utilities: bounded labelled sampling, binning, shallow trees and calibration."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.sampling import sample_exact

SAMPLE_SEED = 17

# L2 regularization added to each leaf's Hessian sum, which shrinks leaves with few rows towards zero.
LEAF_L2_PENALTY = 1.0


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for a uniform sample of at most `max_docs` labelled ids.

    An id is excluded if it is null, or if its labels are missing, not 0 or 1, or conflicting.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    matched_labels = consistent_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample = sample_exact(matched_labels, max_docs, "doc_id", SAMPLE_SEED)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def logistic_residuals(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the Hessian of the log loss for each row."""
    probabilities = sigmoid(margins)
    return labels - probabilities, probabilities * (1 - probabilities)


@dataclass(frozen=True)
class Binning:
    """Quantile binning: per-feature edges that put roughly the same number of training rows in each bin."""

    edges: Sequence[np.ndarray]

    @classmethod
    def fit(cls, features: np.ndarray, n_bins: int) -> "Binning":
        """Place edges at the midpoints between adjacent values, at up to ``n_bins - 1`` quantiles."""
        edges = []
        for values in features.T:
            distinct, counts = np.unique(values, return_counts=True)
            midpoints = (distinct[:-1] + distinct[1:]) / 2
            if len(midpoints) >= n_bins:
                quantile_indices = np.searchsorted(
                    counts.cumsum(), np.arange(1, n_bins) * len(values) / n_bins
                )
                midpoints = midpoints[
                    np.unique(np.minimum(quantile_indices, len(midpoints) - 1))
                ]
            edges.append(midpoints)
        return cls(edges)

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of each value."""
        columns = zip(self.edges, features.T, strict=True)
        return np.column_stack(
            [np.searchsorted(edges, values) for edges, values in columns]
        )


@dataclass(frozen=True)
class Tree:
    """A complete binary decision tree over binned features.

    Each level stores its nodes' split features and thresholds (the highest bin routed left).
    """

    levels: Sequence[tuple[np.ndarray, np.ndarray]]
    leaf_values: np.ndarray
    gain: float

    @classmethod
    def grow(
        cls, bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
    ) -> "Tree":
        """Fit a tree as one Newton step on the loss, choosing each level's splits from histograms."""
        (n_rows, n_features), n_bins = bins.shape, bins.max(initial=0) + 1
        nodes, levels, gain = np.zeros(n_rows, np.int64), [], 0.0
        for level in range(depth):
            shape = (2**level, n_features, n_bins)
            flat_indices = (
                (nodes[:, None] * n_features + np.arange(n_features)) * n_bins + bins
            ).ravel()
            grad_sum, hess_sum = (
                np.bincount(flat_indices, np.repeat(values, n_features), np.prod(shape))
                .reshape(shape)
                .cumsum(2)
                for values in (residuals, hessians)
            )
            scores = _leaf_score(grad_sum, hess_sum) + _leaf_score(
                grad_sum[..., -1:] - grad_sum, hess_sum[..., -1:] - hess_sum
            )
            gains = (scores - scores[..., -1:]).reshape(2**level, -1)
            levels.append(np.divmod(gains.argmax(1), n_bins))
            nodes, gain = (
                _route_to_children(nodes, bins, *levels[-1]),
                gain + gains.max(1).sum(),
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, values, 2**depth) for values in (residuals, hessians)
        )
        return cls(levels, grad_sum / (hess_sum + LEAF_L2_PENALTY), gain)

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        nodes = np.zeros(len(bins), np.int64)
        for features, thresholds in self.levels:
            nodes = _route_to_children(nodes, bins, features, thresholds)
        return self.leaf_values[nodes]


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a linear mapping from raw scores to log odds."""

    bias: float = 0.0
    scale: float = 1.0

    def refit(self, scores: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit to labelled scores with the current parameters as the prior. Empty input returns the prior."""
        design = np.column_stack([np.ones(len(scores)), scores])
        prior = params = np.array([self.bias, self.scale])

        def loss(candidate: np.ndarray) -> float:
            margins = design @ candidate
            return (np.logaddexp(0, margins) - labels * margins).sum() + (
                (candidate - prior) ** 2
            ).sum() / 2

        for _ in range(25):
            residuals, row_hessians = logistic_residuals(design @ params, labels)
            hessian = design.T * row_hessians @ design + np.eye(2)
            step = np.linalg.solve(hessian, design.T @ residuals + prior - params)
            params = min(
                (params + step_size * step for step_size in (1, 0.3, 0.1, 0.01, 0)),
                key=loss,
            )
        return Calibration(*params.tolist())

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the calibrated probability for each raw score."""
        return sigmoid(self.bias + self.scale * scores)


def _leaf_score(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
    return grad_sum**2 / (hess_sum + LEAF_L2_PENALTY)


def _route_to_children(
    nodes: np.ndarray, bins: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    return 2 * nodes + (bins[np.arange(len(bins)), features[nodes]] > thresholds[nodes])
