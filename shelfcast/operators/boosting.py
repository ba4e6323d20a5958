"""Gradient-boosted regression trees with squared error loss, trained on aggregated cells.

Rows with identical features always reach the same leaf, so one cell with their mean label, weighted
by row count, gives the same leaf values and split gains as the original rows. The rows are
therefore scanned once, and the hundreds of boosting passes run over the cells. MLlib trains
trees of moderate depth (`TreeModel`); very deep trees are trained per region (`DeepTreeModel`).
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
from pyspark import SparkContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.cells import (
    CellTotals,
    cell_mean,
    cell_totals,
    filter_labelled,
)
from shelfcast.operators.regional_trees import RegionalTrees
from shelfcast.operators.residual_grid import MAX_GRID_DEPTH, ResidualGrid
from shelfcast.operators.trees import LEAF, Tree
from shelfcast.session import create_local_dataframe, iterative_partition_count
from shelfcast.workspace import materialize

MLLIB_MAX_DEPTH = 30

# At this depth and beyond, trees can share their top few levels and still be diverse enough.
DEEP_TREE_DEPTH = 24

# Trees beyond this depth are too large to serialise with every task. Tasks include all trees since
# the last checkpoint, so large trees require a checkpoint every two rounds.
LARGE_TREE_DEPTH = 12
CHECKPOINT_INTERVAL = 5

POINT_COLUMNS = {"featuresCol": "_vector", "labelCol": "_label", "weightCol": "_weight"}

WeightedTree = tuple[DecisionTreeRegressionModel, float]


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters.

    A node can be split while its between-cell sum of squares exceeds `tolerance` times the label
    variance, so the threshold for a rare cell does not depend on the history's size. With a tolerance of
    0, a converged model keeps growing full trees for negligible gains. When training deep trees, each
    task holds at most `region_cells` cells.
    """

    max_depth: int
    n_rounds: int
    learning_rate: float = 0.3
    tolerance: float = 1e-9
    seed: int = 42
    region_cells: int = 8192

    def __post_init__(self) -> None:
        if (
            min(self.n_rounds, self.region_cells) < 1
            or min(self.max_depth, self.tolerance) < 0
        ):
            raise ValueError(
                "Rounds and region_cells must be positive, depth and tolerance not negative"
            )

    @property
    def is_deep(self) -> bool:
        """Whether the trees are deep enough to be trained per region."""
        return self.max_depth >= DEEP_TREE_DEPTH

    def min_error(self, totals: CellTotals) -> float:
        """Return the total squared error at or below which a node is not split."""
        if not totals.n_rows:
            raise ValueError("There are no labelled rows to learn from")
        return self.tolerance * totals.tss / totals.n_rows

    def per_tree(self) -> "Boosting":
        """Return the settings for a single tree. Fits with equal per-tree settings produce the same trees."""
        return replace(self, n_rounds=1)


@dataclass(frozen=True)
class Examples:
    """Training data: materialized, labelled cells with a numeric `features` struct, and summary statistics."""

    cells: DataFrame
    totals: CellTotals

    @classmethod
    def of(cls, cells: DataFrame) -> "Examples":
        """Materialize the labelled cells and compute their summary statistics."""
        labelled_cells = materialize(
            filter_labelled(cells).select("features", "n_known", "total", "spread")
        )
        return cls(labelled_cells, cell_totals(labelled_cells))

    def value_counts(self) -> list[int]:
        """Count the distinct values of each feature."""
        features = self.cells.select("features.*")
        return list(features.select(*map(F.count_distinct, features.columns)).first())

    def dealt(self) -> DataFrame:
        """Repartition and sort the cells for iterative training."""
        n_partitions = iterative_partition_count(
            self.cells.sparkSession, self.totals.n_cells
        )
        # MLlib zips points with their checkpointed residuals by position. Sorting keeps the row order
        # deterministic when a partition is recomputed after executor loss.
        return self.cells.repartition(n_partitions, "features").sortWithinPartitions(
            "features", "n_known", "total"
        )

    def points(self) -> DataFrame:
        """Convert the cells to weighted MLlib training points."""
        weight = F.col("n_known").alias("_weight")
        return _with_feature_vector(self.dealt()).select(
            "_vector", cell_mean().alias("_label"), weight
        )


class TreeModel:
    """A tree ensemble trained with MLlib. Depth is capped at MLlib's limit of 30."""

    def __init__(self, ensemble: GBTRegressionModel):
        self.ensemble = ensemble

    @classmethod
    def fit(cls, examples: Examples, settings: Boosting) -> "TreeModel":
        """Fit the ensemble. MLlib applies shrinkage to every tree except the first."""
        # MLlib fits each tree to twice the residual, so the step size is half the learning rate.
        boosting_params = {
            "maxIter": settings.n_rounds,
            "stepSize": settings.learning_rate / 2,
        }
        return cls(
            GBTRegressor(**_tree_options(examples, settings), **boosting_params).fit(
                examples.points()
            )
        )

    @classmethod
    def of_trees(cls, weighted_trees: Sequence[WeightedTree]) -> "TreeModel":
        """Build an ensemble from weighted trees. MLlib exposes this only in its Scala API."""
        gateway = SparkContext.getOrCreate()._gateway
        regression = gateway.jvm.org.apache.spark.ml.regression
        trees = gateway.new_array(
            regression.DecisionTreeRegressionModel, len(weighted_trees)
        )
        weights = gateway.new_array(gateway.jvm.double, len(weighted_trees))
        for i, (tree, weight) in enumerate(weighted_trees):
            trees[i], weights[i] = tree._java_obj, weight
        java_model = regression.GBTRegressionModel(
            GBTRegressor().uid, trees, weights, trees[0].numFeatures()
        )
        model = GBTRegressionModel(java_model)
        return cls(
            model.copy(
                {model.getParam(name): column for name, column in POINT_COLUMNS.items()}
            )
        )

    @classmethod
    def load(cls, path: str) -> "TreeModel":
        """Load a model written by `save`."""
        return cls(GBTRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the ensemble to a new directory in MLlib format."""
        self.ensemble.save(path)

    def first_rounds(self, n_rounds: int) -> "TreeModel":
        """Return the ensemble truncated to its first `n_rounds` trees."""
        if n_rounds >= self.ensemble.getNumTrees:
            return self
        return self.of_trees(
            list(zip(self.ensemble.trees, self.ensemble.treeWeights, strict=True))[
                :n_rounds
            ]
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Score rows or cells, replacing the `features` column with `prediction`."""
        return self.ensemble.transform(_with_feature_vector(df)).drop(
            "_vector", "features"
        )

    def rss_by_round(self, examples: Examples) -> list[float]:
        """Return the row-level residual sum of squares on `examples` after each boosting round."""
        totals = examples.totals
        between_cell_mse = self.ensemble.evaluateEachIteration(
            examples.points(), "squared"
        )
        return [mse * totals.n_rows + totals.within_cells for mse in between_cell_mse]

    def importances(self) -> list[float]:
        """Return feature importances as shares of the total split gain, in feature order."""
        return self.ensemble.featureImportances.toArray().tolist()


class DeepTreeModel(RegionalTrees):
    """A tree ensemble of arbitrary depth, with the same methods as `TreeModel`."""

    def rss_by_round(self, examples: Examples) -> list[float]:
        """Return the row-level residual sum of squares on `examples` after each boosting round."""
        return [
            error + examples.totals.within_cells
            for error in self.errors_by_round(examples.cells)
        ]


Ensemble = TreeModel | DeepTreeModel


def fit_trees(examples: Examples, settings: Boosting) -> Ensemble:
    """Fit a `TreeModel` or `DeepTreeModel`, depending on the configured depth."""
    if not settings.is_deep:
        return TreeModel.fit(examples, settings)
    params = (settings.max_depth, settings.n_rounds, settings.learning_rate)
    return DeepTreeModel.fit(
        examples.cells,
        *params,
        settings.min_error(examples.totals),
        settings.region_cells
    )


def load_trees(spark: SparkSession, path: str, settings: Boosting) -> Ensemble:
    """Load a saved ensemble that was trained with `settings`."""
    return DeepTreeModel.load(spark, path) if settings.is_deep else TreeModel.load(path)


def make_incremental_fitter(
    examples: Examples, settings: Boosting
) -> Callable[[int], Ensemble]:
    """Return a function that builds the ensemble for the first n rounds, reusing trees already fitted.

    MLlib trees are fitted lazily. Deep ensembles fit all rounds up front in a single job.
    """
    if settings.is_deep:
        return fit_trees(examples, settings).first_rounds
    tree_iterator = grow_trees(examples, settings)
    trees = []

    def fit_first_rounds(n_rounds: int) -> TreeModel:
        trees.extend(islice(tree_iterator, max(n_rounds - len(trees), 0)))
        return TreeModel.of_trees(trees[:n_rounds])

    return fit_first_rounds


def grow_trees(examples: Examples, settings: Boosting) -> Iterator[WeightedTree]:
    """Lazily fit and yield the same trees as `TreeModel.fit`, one at a time.

    MLlib's built-in boosting cannot be paused or resumed, so this fits individual MLlib decision
    trees to the residuals of the previous rounds.
    """
    grow_fn = _grow_on_grids if settings.max_depth <= MAX_GRID_DEPTH else _grow_on_cells
    return grow_fn(examples, settings)


def _grow_on_grids(examples: Examples, settings: Boosting) -> Iterator[WeightedTree]:
    spark = examples.cells.sparkSession
    estimator = DecisionTreeRegressor(**_tree_options(examples, settings))
    with closing(ResidualGrid(examples.dealt())) as grid:
        for round_index in range(settings.n_rounds):
            rows = [
                (row[:-2], *row[-2:])
                for row in grid.points(settings.max_depth).tolist()
            ]
            points = create_local_dataframe(
                spark, rows, "_vector array<double>, _label double, _weight double"
            )
            estimator.setMaxBins(max(estimator.getMaxBins(), math.isqrt(len(rows)) + 1))
            tree = estimator.fit(
                points.withColumn("_vector", array_to_vector("_vector"))
            )
            weight = settings.learning_rate if round_index else 1.0
            yield tree, weight
            grid.subtract(_mllib_tree_to_arrays(tree), weight)


def _mllib_tree_to_arrays(tree: DecisionTreeRegressionModel) -> Tree:
    """Flatten a tree into arrays in breadth-first order. MLlib exposes nodes only in its Scala API."""
    nodes = [tree._java_obj.rootNode()]
    node_records = []
    for node in nodes:
        if node.numDescendants():
            split = node.split()
            node_records.append((split.featureIndex(), split.threshold()))
            nodes += [node.leftChild(), node.rightChild()]
        else:
            node_records.append((LEAF, node.prediction()))
    return Tree(*map(np.array, zip(*node_records, strict=True)))


def _grow_on_cells(examples: Examples, settings: Boosting) -> Iterator[WeightedTree]:
    estimator = DecisionTreeRegressor(**_tree_options(examples, settings))
    points = examples.points()
    for round_index in range(settings.n_rounds):
        if round_index % CHECKPOINT_INTERVAL == 0:
            points = points.checkpoint()
        tree = estimator.fit(points)
        weight = settings.learning_rate if round_index else 1.0
        yield tree, weight
        residual = F.col("_label") - weight * F.col("prediction")
        points = tree.transform(points).select(
            "_vector", residual.alias("_label"), "_weight"
        )


def _tree_options(examples: Examples, settings: Boosting) -> dict[str, object]:
    totals = examples.totals
    is_large_tree = settings.max_depth > LARGE_TREE_DEPTH
    # MLlib can only threshold the gain of a single split, averaged over a node's n rows. The first split
    # towards isolating one row between equal-valued neighbours gains only 1/n of that row's error.
    min_mean_gain = settings.min_error(totals) / totals.n_rows**2
    # Use one bin per distinct value. MLlib finds split candidates in a sample of maxBins^2 points,
    # which must cover all cells. Unused bins add no cost for lower-cardinality features.
    n_bins = max(*examples.value_counts(), math.isqrt(totals.n_cells)) + 1
    return {
        **POINT_COLUMNS,
        "maxDepth": min(settings.max_depth, MLLIB_MAX_DEPTH),
        "maxBins": n_bins,
        "minInfoGain": min_mean_gain,
        "cacheNodeIds": is_large_tree,
        "checkpointInterval": 2 if is_large_tree else CHECKPOINT_INTERVAL,
        "seed": settings.seed,
    }


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "_vector", array_to_vector(F.expr("array(features.*)::array<double>"))
    )
