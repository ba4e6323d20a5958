"""A generalised additive model with pairwise interactions, trained by cyclic boosting.

The log odds are a sum of lookup tables, one per feature and one per selected feature pair (Lou et
al., "Accurate Intelligible Models with Pairwise Interactions", KDD 2013). Boosting updates the tables
round-robin, adding a shallow tree fitted only on that table's features, so trees need not be stored.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from shelfcast.llm.learning import Binning, Tree, logistic_residuals, sigmoid

FEATURE_BINS = 128
PAIR_BINS = 32
TREE_DEPTH = 2


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table over one or two features, with one axis per feature."""

    features: tuple[int, ...]
    binning: Binning
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], binning: Binning) -> "Term":
        """Create a zero-initialised term using the bins that `binning` defines for these features."""
        edges = [binning.edges[feature] for feature in features]
        return cls(
            features,
            Binning(edges),
            np.zeros([len(feature_edges) + 1 for feature_edges in edges]),
        )

    def cells(self, bins: np.ndarray) -> np.ndarray:
        """Convert each row of bin indices for this term's features to a flat table index."""
        return np.ravel_multi_index(tuple(bins.T), self.table.shape)

    def look_up(self, features: np.ndarray) -> np.ndarray:
        """Return this term's contribution to the log odds of each row."""
        return self.table[tuple(self.binning.bins(features[:, self.features]).T)]


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log odds are an intercept plus a sum of terms."""

    intercept: float
    terms: Sequence[Term]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_pairs: int = 6,
        n_cycles: int = 50,
        learning_rate: float = 0.05,
    ) -> "AdditiveModel":
        """Boost the main effects, then the pairs with the highest single-tree gain on the residuals.

        With no training rows, the model always predicts 0.5.
        """
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins = np.full(len(labels), intercept)

        def init_terms(n_features: int, n_bins: int) -> list[tuple[Term, np.ndarray]]:
            binning = Binning.fit(features, n_bins)
            bins = binning.bins(features)
            feature_subsets = combinations(range(features.shape[1]), n_features)
            terms = [Term.blank(subset, binning) for subset in feature_subsets]
            return [
                (term, term.cells(bins[:, term.features]).astype(np.uint16))
                for term in terms
            ]

        def boost(terms: list[tuple[Term, np.ndarray]]) -> list[Term]:
            for term, cell_indices in terms * n_cycles:
                update = (
                    learning_rate
                    * _fit_tree_update(
                        term, cell_indices, *logistic_residuals(margins, labels)
                    )[0]
                )
                term.table.flat += update
                margins[:] += update[cell_indices]
            return [term for term, _ in terms]

        main_effects = boost(init_terms(1, FEATURE_BINS))
        residual_stats = logistic_residuals(margins, labels)
        ranked_pairs = sorted(
            init_terms(2, PAIR_BINS),
            key=lambda pair: -_fit_tree_update(*pair, *residual_stats)[1],
        )
        return cls(intercept, main_effects + boost(ranked_pairs[:n_pairs]))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return sigmoid(
            self.intercept + sum(term.look_up(features) for term in self.terms)
        )


def _fit_tree_update(
    term: Term, cell_indices: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a tree to per-cell residual and Hessian sums, and return its per-cell predictions and gain."""
    grid = np.indices(term.table.shape).reshape(term.table.ndim, -1).T
    histograms = (
        np.bincount(cell_indices, values, term.table.size)
        for values in (residuals, hessians)
    )
    tree = Tree.grow(grid, *histograms, TREE_DEPTH)
    return tree.predict(grid), tree.gain
