"""In-memory regression trees for the few thousand weighted cells held by a single task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

LEAF = -1


@dataclass(frozen=True)
class Tree:
    """A tree stored in level order: the children of the k-th split (0-based) are nodes 2k + 1 and 2k + 2.

    A split node stores its feature index and, as its value, the threshold above which a point goes to
    the right child. A leaf has the feature index `LEAF`.
    """

    features: np.ndarray
    values: np.ndarray

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of `points`."""
        is_split = self.features != LEAF
        # Leaves point to themselves and use an infinite threshold, so traversal stays there.
        left_children = np.where(
            is_split, 2 * is_split.cumsum() - 1, np.arange(len(is_split))
        )
        features = np.maximum(self.features, 0)
        thresholds = np.where(is_split, self.values, np.inf)
        nodes = np.zeros(len(points), np.intp)
        values = points.ravel()
        offsets = np.arange(len(points)) * points.shape[1]
        while is_split[nodes].any():
            nodes = left_children[nodes] + (
                values[offsets + features[nodes]] > thresholds[nodes]
            )
        return nodes.astype(np.int32)

    def cuts_like(self, other: "Tree") -> bool:
        """Return whether both trees have identical splits, ignoring leaf values."""
        is_split = self.features != LEAF
        return (
            np.array_equal(self.features, other.features)
            and (self.values == other.values)[is_split].all()
        )

    def predict(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf value for each point."""
        return self.values[self.leaves(points)]


def between(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return a split threshold for two values: their midpoint, or `lower` if no double lies between them."""
    midpoint = lower / 2 + upper / 2
    return np.where(midpoint < upper, midpoint, lower)


class Level:
    """Precomputed, label-independent state for finding the splits of the nodes in one tree level.

    For each feature, `order` holds the indices of cells not yet in a leaf, sorted by node and feature value.
    `route` maps each cell of the parent level to its node in this level.
    """

    def __init__(
        self,
        feature_values: np.ndarray,
        weights: np.ndarray,
        order: np.ndarray,
        sizes: np.ndarray,
    ):
        self.order = order
        self.sizes = sizes
        self.starts = sizes.cumsum() - sizes
        self.route = None
        self.nodes = np.repeat(np.arange(len(sizes)), sizes)
        self._values = _take_by_row(feature_values, order)
        left_weights = self._running(weights.take(order))
        self._whole = np.repeat(left_weights[0, self.starts + sizes - 1], sizes)
        is_candidate = left_weights < self._whole
        is_candidate[:, :-1] &= self._values[:, :-1] < self._values[:, 1:]
        # Candidate splits are sparse, as they lie only between distinct values. List them by position, then feature.
        self._places, self._features = np.divmod(
            np.flatnonzero(is_candidate.T), len(order)
        )
        row_offsets = self._features * order.shape[1]
        self._cut_nodes = self.nodes[self._places]
        self._ends, self._firsts = (
            row_offsets + self._places,
            row_offsets + self.starts[self._cut_nodes],
        )
        left_weights = left_weights.take(self._ends)
        self._whole = self._whole[self._places]
        self._divisors = left_weights * (self._whole - left_weights)
        self._first_cuts = np.flatnonzero(np.diff(self._cut_nodes, prepend=-1))

    def best_cuts(
        self, weighted_deviations: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gain, feature and threshold of each node's best split; the gain is -1 if there is none.

        `weighted_deviations` must sum to zero over each node's cells.
        """
        n_nodes = len(self.sizes)
        terms = weighted_deviations.take(self.order)
        gain = np.full(n_nodes, -1.0)
        feature = np.zeros(n_nodes, np.intp)
        threshold = np.zeros(n_nodes)
        if len(self._ends):
            prefix_sums = terms.cumsum(1)
            nodes = self._cut_nodes[self._first_cuts]
            left_sums = prefix_sums.take(self._ends) - (
                prefix_sums.take(self._firsts) - terms.take(self._firsts)
            )
            gains = left_sums**2 * self._whole / self._divisors
            gain[nodes] = np.maximum.reduceat(gains, self._first_cuts)
            tied = np.flatnonzero(gains == gain[self._cut_nodes])
            best = tied[tied.searchsorted(self._first_cuts)]
            feature[nodes] = self._features[best]
            threshold[nodes] = between(
                self._values.take(self._ends[best]),
                self._values.take(self._ends[best] + 1),
            )
        return gain, feature, threshold

    def _running(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = values.cumsum(1)
        return prefix_sums - np.repeat(
            prefix_sums[:, self.starts] - values[:, self.starts], self.sizes, 1
        )


def boost_trees(
    points: np.ndarray,
    weights: np.ndarray,
    labels: np.ndarray,
    max_depth: int,
    min_error: float,
    learning_rate: float,
) -> Iterator[tuple[Tree, np.ndarray]]:
    """Yield a tree and its feature gains per boosting round. `learning_rate` applies to all trees but the first."""
    level_cache: list[Level] = []
    for round_idx in count():
        tree, gains = grow_tree(
            points,
            weights,
            labels,
            max_depth,
            min_error,
            learning_rate if round_idx else 1,
            level_cache,
        )
        yield tree, gains
        labels = labels - tree.predict(points)


def grow_tree(
    points: np.ndarray,
    weights: np.ndarray,
    labels: np.ndarray,
    max_depth: int,
    min_error: float,
    step: float,
    level_cache: list[Level] | None = None,
) -> tuple[Tree, np.ndarray]:
    """Fit a tree whose leaves hold `step` times their mean label. Return it with the gain per feature.

    While a node's total squared error exceeds `min_error`, it is split at the best threshold between two
    feature values. Split gain is not a stopping criterion: when isolating a rare cell takes two splits,
    the gain of the first shrinks as the neighbouring cells grow, while the cell's error stays the same.

    `level_cache` shares levels between successive trees fitted to the same points and weights. Cached
    levels are reused as long as the cells are assigned to the same nodes.
    """
    feature_values = np.ascontiguousarray(points.T)
    gains = np.zeros(points.shape[1])
    levels = []
    level_cache = [] if level_cache is None else level_cache
    if not level_cache:
        level_cache.append(
            Level(
                feature_values,
                weights,
                np.argsort(feature_values, kind="stable"),
                np.array([len(points)]),
            )
        )
    weighted_deviations = np.empty(len(points))
    totals = weights * labels
    for depth, level in enumerate(level_cache):
        cells = level.order[0] if depth else np.arange(len(points))
        starts = level.starts
        nodes = level.nodes
        cell_weights = weights[cells]
        means = np.add.reduceat(totals[cells], starts) / np.add.reduceat(
            cell_weights, starts
        )
        deviations = labels[cells] - means[nodes]
        weighted_deviations[cells] = cell_weighted_deviations = (
            cell_weights * deviations
        )
        exceeds_min_error = (
            np.add.reduceat(cell_weighted_deviations * deviations, starts) > min_error
        )
        if depth >= max_depth or not exceeds_min_error.any():
            levels.append((np.full(len(starts), LEAF), step * means))
            break
        gain, feature, threshold = level.best_cuts(weighted_deviations)
        is_split = exceeds_min_error & (gain >= 0)
        levels.append(
            (
                np.where(is_split, feature, LEAF),
                np.where(is_split, threshold, step * means),
            )
        )
        gains += np.bincount(feature[is_split], gain[is_split], len(gains))
        if not (n_children := 2 * is_split.sum()):
            break
        goes_right = (
            feature_values.take((feature * len(points))[nodes] + cells)
            > threshold[nodes]
        )
        route = np.where(
            is_split[nodes], (2 * is_split.cumsum() - 2)[nodes] + goes_right, LEAF
        )
        if depth + 1 == len(level_cache) or not np.array_equal(
            level_cache[depth + 1].route, route
        ):
            level_cache[depth + 1 :] = [
                _next_level(feature_values, weights, level.order, cells, route)
            ]
    return Tree(*map(np.concatenate, zip(*levels, strict=True))), gains


def _next_level(
    feature_values: np.ndarray,
    weights: np.ndarray,
    order: np.ndarray,
    cells: np.ndarray,
    route: np.ndarray,
) -> Level:
    sizes = np.bincount(route[route != LEAF])
    child_ids = np.empty(len(weights), np.min_scalar_type(len(sizes)))
    child_ids[cells] = np.where(route == LEAF, len(sizes), route)
    sort_indices = np.argsort(child_ids.take(order), kind="stable")[:, : sizes.sum()]
    level = Level(feature_values, weights, _take_by_row(order, sort_indices), sizes)
    level.route = route
    return level


def _take_by_row(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return matrix.take(indices + np.arange(0, matrix.size, matrix.shape[1])[:, None])
