"""Per-round compression of training cells into the few weighted points that determine a shallow tree.

For every tree, MLlib converts all its points, scans them for each feature's values and bins them
again. Here the cells are binned once and cached on the executors. Histograms of their residuals
identify the next tree's splits, whose thresholds define a grid. Training MLlib on the cells aggregated
to that grid yields the same tree as training on all cells, apart from tie-breaking between equal gains.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from shelfcast.operators.trees import LEAF, Tree
from shelfcast.shipping import ship_package

# A tree of this depth has at most 15 thresholds, so its grid has at most 2^15 boxes.
MAX_GRID_DEPTH = 4

BATCHES_PER_BLOCK = 16
TREES_PER_CHECKPOINT = 20

# Above this many partitions, partial sums are combined on the executors before reaching the driver.
MAX_SUMS_AT_DRIVER = 64


class Block(NamedTuple):
    """A batch of cells. `bins` has one row per feature, holding each cell's index into its sorted distinct values."""

    bins: np.ndarray
    weights: np.ndarray
    residuals: np.ndarray

    def leaves(self, tree: Tree) -> np.ndarray:
        """Return each cell's leaf index in a shallow tree whose thresholds are bin indices."""
        nodes = np.zeros(len(self.weights), np.uint8)
        for split_idx, node in enumerate(
            np.flatnonzero(tree.features != LEAF).tolist()
        ):
            goes_right = self.bins[tree.features[node]] > int(tree.values[node])
            nodes += (nodes == node) * (goes_right + np.uint8(2 * split_idx + 1 - node))
        return nodes

    def after(self, trees: Sequence[Tree]) -> "Block":
        """Return a copy of the block with the predictions of `trees` subtracted from its residuals."""
        return self._replace(
            residuals=self.residuals
            - sum(tree.values.take(self.leaves(tree)) for tree in trees)
        )


class ResidualGrid:
    """Binned cells cached on the executors, with their residuals after the trees fitted so far."""

    def __init__(self, cells: DataFrame):
        """Bin labelled cells without repartitioning them."""
        ship_package(cells.sparkSession)
        distinct_values = (
            cells.selectExpr("posexplode(array(features.*)::array<double>)")
            .distinct()
            .toArrow()
        )
        features, values = (column.to_numpy() for column in distinct_values.columns)
        self._values = [
            np.sort(values[features == feature])
            for feature in range(features.max() + 1)
        ]
        training_df = cells.selectExpr("features.*", "n_known", "total / n_known")
        packed_df = training_df.mapInArrow(
            partial(_pack_blocks, self._values), "block binary"
        )
        self._blocks = _persist_blocks(
            packed_df.rdd.map(lambda row: pickle.loads(row.block))
        )
        self._trees = []

    def points(self, max_depth: int) -> np.ndarray:
        """Return rows of features, label and weight that represent all cells when fitting the next tree.

        Each box is emitted as its lower and upper corners, so the midpoint between adjacent boxes is the
        threshold separating them. A split inside a box cannot gain more than the better adjacent boundary split.
        """
        tops = self._box_tops(max_depth)
        weights, totals = self._sum(partial(_box_sums, tops))
        box_ids = np.flatnonzero(weights)
        grid_coords = np.unravel_index(
            box_ids, [len(upper_bins) for upper_bins in tops]
        )
        corners = [
            values[np.r_[np.r_[0, upper_bins + 1][coords], upper_bins[coords]]]
            for values, upper_bins, coords in zip(
                self._values, tops, grid_coords, strict=True
            )
        ]
        return np.column_stack(
            [
                *corners,
                *np.tile([totals[box_ids] / weights[box_ids], weights[box_ids] / 2], 2),
            ]
        )

    def subtract(self, tree: Tree, weight: float) -> None:
        """Subtract a tree's weighted predictions from the residuals."""
        values = [
            (
                weight * value
                if feature == LEAF
                else np.searchsorted(self._values[feature], value, "right") - 1
            )
            for feature, value in zip(tree.features, tree.values, strict=True)
        ]
        self._trees = trees = [
            *self._trees,
            Tree(tree.features, np.array(values, float)),
        ]
        if len(trees) == TREES_PER_CHECKPOINT:
            blocks = _persist_blocks(self._blocks.map(lambda block: block.after(trees)))
            self.close()
            self._blocks, self._trees = blocks, []

    def close(self) -> None:
        """Unpersist the cached blocks to free executor memory."""
        self._blocks.unpersist()

    def _box_tops(self, max_depth: int) -> list[np.ndarray]:
        """Return each feature's box upper bounds: the best tree's split bins and the last bin. Runs one job per level."""
        sizes = [len(values) for values in self._values]
        tops = [{size - 1} for size in sizes]
        features = [LEAF]
        bins = [0]
        level = range(1)
        for _ in range(max_depth):
            histograms = self._sum(
                partial(
                    _histograms, Tree(np.array(features), np.array(bins)), level, sizes
                )
            )
            for node, histogram in zip(level, histograms, strict=True):
                gains = [
                    _split_gains(*bin_sums)
                    for bin_sums in np.split(histogram, np.cumsum(sizes)[:-1], axis=1)
                ]
                feature = int(
                    np.argmax([feature_gains.max() for feature_gains in gains])
                )
                if gains[feature].max() >= 0:
                    features[node], bins[node] = feature, int(gains[feature].argmax())
                    tops[feature].add(bins[node])
                    features = features + [LEAF, LEAF]
                    bins = bins + [0, 0]
            if not (level := range(level.stop, len(features))):
                break
        return [np.array(sorted(upper_bins)) for upper_bins in tops]

    def _sum(self, func: Callable[[Block], np.ndarray]) -> np.ndarray:
        trees = self._trees
        reduce_depth = 1 if self._blocks.getNumPartitions() <= MAX_SUMS_AT_DRIVER else 2
        return self._blocks.map(lambda block: func(block.after(trees))).treeReduce(
            np.add, reduce_depth
        )


def _pack_blocks(
    values: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bin_dtype = np.min_scalar_type(max(map(len, values)))
    while chunk := list(islice(batches, BATCHES_PER_BLOCK)):
        *features, weights, labels = (
            column.to_numpy().astype(float)
            for column in pa.Table.from_batches(chunk).columns
        )
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(values, features, strict=True)],
            bin_dtype,
        )
        yield pa.record_batch({"block": [pickle.dumps(Block(bins, weights, labels))]})


def _persist_blocks(blocks: RDD) -> RDD:
    blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    blocks.count()
    return blocks


def _weighted_sums_by_key(keys: np.ndarray, n_keys: int, block: Block) -> np.ndarray:
    return np.array(
        [
            np.bincount(keys, values, n_keys)
            for values in (block.weights, block.weights * block.residuals)
        ]
    )


def _histograms(
    tree: Tree, level: range, sizes: Sequence[int], block: Block
) -> np.ndarray:
    """Sum the weights and weighted residuals per feature bin for each node in the tree's last level."""
    # Cells that reached a leaf at an earlier level go to a dummy first row, which is dropped.
    row_indices = np.maximum(block.leaves(tree).astype(np.intp) - level.start + 1, 0)
    feature_histograms = [
        _weighted_sums_by_key(
            row_indices * size + bins, (len(level) + 1) * size, block
        ).reshape(2, -1, size)[:, 1:]
        for bins, size in zip(block.bins, sizes, strict=True)
    ]
    return np.concatenate(feature_histograms, axis=2).swapaxes(0, 1)


def _box_sums(tops: Sequence[np.ndarray], block: Block) -> np.ndarray:
    box_ids, n_boxes = 0, 1
    for bins, upper_bins in zip(block.bins, tops, strict=True):
        box_ids = box_ids * len(upper_bins) + np.searchsorted(
            upper_bins, np.arange(upper_bins[-1] + 1)
        ).take(bins)
        n_boxes = n_boxes * len(upper_bins)
    return _weighted_sums_by_key(box_ids, n_boxes, block)


def _split_gains(weights: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the gain from splitting after each bin, or -1 if the bin or the right side is empty."""
    left_weights = weights.cumsum()
    gains = np.full(len(weights), -1.0)
    centered_sums = (totals - weights * totals.sum() / left_weights[-1]).cumsum()
    return np.divide(
        centered_sums**2 * left_weights[-1],
        left_weights * (left_weights[-1] - left_weights),
        gains,
        where=(weights > 0) & (left_weights < left_weights[-1]),
    )
