"""Gradient boosting of very deep trees with one shuffle, regardless of depth or number of rounds.

MLlib runs one job per level of each tree and processes every bin at every node. However, only the top
of a deep tree needs the whole cluster; further down, a node's cells fit in one task (Panda et al.,
"PLANET: Massively Parallel Learning of Tree Ensembles with MapReduce", VLDB 2009).

Here all trees in an ensemble share a top tree (`trunk`), which Spark grows until each of its leaves
is a region with a bounded number of cells. Under squared error, a cell's residual then depends only on
its own region, so a single task runs all boosting rounds for that region. The resulting subtrees
(`branches`) are stored in a DataFrame with one row per region and round, which is never collected.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import lookup_join
from shelfcast.operators.trees import LEAF, Tree, between, boost_trees
from shelfcast.shipping import ship_package
from shelfcast.workspace import materialize, read_text, write_text

# The top tree uses the best split with at least this fraction of the cells on each side, falling back
# to the most balanced split. This keeps it shallow and leaves most of the depth for the subtrees.
EVEN_SHARE = 0.4

# Approximate number of points from one region that a task scores at a time.
SLICE_POINTS = 1 << 16
TASKS_PER_CORE = 3

POINT = "array(features.*)::array<double> AS point"
BRANCH_COLUMNS = "region int, round_no int, splits array<int>, values array<double>, gains array<double>"


@dataclass(frozen=True)
class RegionalTrees:
    """A fitted ensemble: a top tree (`trunk`) whose leaves are regions, and their subtrees (`branches`)."""

    trunk: Tree
    trunk_gains: Sequence[float]
    branches: DataFrame

    @classmethod
    def fit(
        cls,
        cells: DataFrame,
        max_depth: int,
        n_rounds: int,
        learning_rate: float,
        min_error: float,
        region_cells: int,
    ) -> "RegionalTrees":
        """Fit the ensemble to labelled cells. As in MLlib, `learning_rate` applies to all trees but the first."""
        ship_package(cells.sparkSession)
        agg_exprs = (
            F.expr("double(sum(n_known)) AS weight"),
            F.expr("double(sum(total)) AS total"),
        )
        points_df = materialize(
            cells.groupBy("features")
            .agg(*agg_exprs)
            .selectExpr(POINT, "weight", "total")
        )
        top_tree, top_gains = _grow_top_tree(points_df, max_depth, region_cells)

        def fit_region(region: pa.Table) -> pa.Table:
            region_id = region["region"][0].as_py()
            matrix = _points_to_matrix(region["point"])
            # Sort so that tie-breaking between splits does not depend on input order.
            order = np.lexsort(matrix.T)
            matrix, weights, totals = matrix[order], *(
                region[name].to_numpy()[order] for name in ("weight", "total")
            )
            remaining_depth = max_depth - top_tree.values[region_id]
            rows = []
            trees = boost_trees(
                matrix,
                weights,
                totals / weights,
                remaining_depth,
                min_error,
                learning_rate,
            )
            for i, (tree, gains) in enumerate(islice(trees, n_rounds)):
                rows.append(
                    (
                        np.int32(region_id),
                        np.int32(i + 1),
                        tree.features.astype(np.int32),
                        tree.values,
                        gains,
                    )
                )
            columns = [pa.array(column) for column in zip(*rows, strict=True)]
            return pa.table(
                columns, ["region", "round_no", "splits", "values", "gains"]
            )

        regions = (
            _with_region(points_df, top_tree)
            .repartition(_n_tasks(points_df, top_tree), "region")
            .groupBy("region")
        )
        return cls(
            top_tree,
            top_gains,
            materialize(regions.applyInArrow(fit_region, BRANCH_COLUMNS)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RegionalTrees":
        """Load an ensemble written by `save`."""
        *node_arrays, gains = json.loads(read_text(spark, f"{path}/trunk.json"))
        return cls(
            Tree(*map(np.array, node_arrays)),
            gains,
            spark.read.schema(BRANCH_COLUMNS).parquet(f"{path}/branches"),
        )

    def save(self, path: str) -> None:
        """Write the ensemble to a new directory."""
        self.branches.write.parquet(f"{path}/branches")
        payload = [
            self.trunk.features.tolist(),
            self.trunk.values.tolist(),
            self.trunk_gains,
        ]
        write_text(
            self.branches.sparkSession, f"{path}/trunk.json", json.dumps(payload)
        )

    def first_rounds(self, n_rounds: int) -> "RegionalTrees":
        """Return the ensemble truncated to its first `n_rounds` trees."""
        return replace(
            self, branches=self.branches.filter(F.col("round_no") <= n_rounds)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace the `features` of rows or cells with a `prediction`, scoring only distinct feature vectors.

        Predictions are joined back on a single feature hash that is verified to be collision-free.
        """

        def score(points: pa.Table, branches: pa.Table) -> pa.Table:
            return points.select(["features"]).append_column(
                "prediction", [sum(_prediction_increments(points, branches))]
            )

        schema = f"features {df.schema['features'].dataType.simpleString()}, prediction double"
        distinct_df = (
            df.select("features.*").distinct().select(F.struct("*").alias("features"))
        )
        predictions_df = materialize(self._by_region(distinct_df, score, schema))
        join_key = _collision_free_key(predictions_df)
        keyed_df = df.withColumns(
            {"_key": join_key, "_lot": F.xxhash64(F.struct(df["*"]))}
        ).drop("features")
        lookup_df = materialize(
            predictions_df.select(join_key.alias("_key"), "prediction")
        )
        return lookup_join(keyed_df, lookup_df, ["_key"], spread_by="_lot").drop(
            "_key", "_lot"
        )

    def errors_by_round(self, cells: DataFrame) -> list[float]:
        """Return the total squared error against the cells' mean labels after each round, weighted by row count."""

        def compute_errors(points: pa.Table, branches: pa.Table) -> pa.Table:
            weights = points["n_known"].to_numpy()
            residuals = points["total"].to_numpy() / weights
            errors = []
            for increment in _prediction_increments(points, branches):
                residuals -= increment
                errors.append((weights * residuals**2).sum())
            return pa.table({"place": range(len(errors)), "error": errors})

        errors_df = self._by_region(
            cells.select("features", "n_known", "total"),
            compute_errors,
            "place bigint, error double",
        )
        return [
            error
            for _, error in sorted(errors_df.groupBy("place").sum("error").collect())
        ]

    def importances(self) -> list[float]:
        """Return each feature's fraction of the total split gain, in feature order."""
        gains_df = self.branches.select(F.posexplode("gains")).groupBy("pos").sum("col")
        gains = [
            gain + self.trunk_gains[feature]
            for feature, gain in sorted(gains_df.collect())
        ]
        return [gain / (sum(gains) or 1) for gain in gains]

    def _by_region(
        self,
        cells: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup cells with their region's subtrees and apply `func`, salting regions to handle skew in new data."""
        ship_package(cells.sparkSession)
        points_df = materialize(_with_region(cells.selectExpr("*", POINT), self.trunk))
        slice_counts_df = points_df.groupBy("region").agg(
            F.expr(f"int(ceil(count(*) / {SLICE_POINTS})) AS n_slices")
        )
        slice_counts_df, keys = materialize(slice_counts_df), ["region", "slice"]
        hashed_salt = "int(pmod(xxhash64(point), n_slices))"
        exploded_salts = "explode(sequence(0, n_slices - 1))"
        salted_points, replicated_subtrees = (
            lookup_join(df, slice_counts_df, ["region"], "inner")
            .select(*df.columns, F.expr(salt_sql).alias("slice"))
            .repartition(_n_tasks(points_df, self.trunk), *keys)
            .groupBy(*keys)
            for df, salt_sql in (
                (points_df, hashed_salt),
                (self.branches, exploded_salts),
            )
        )
        return salted_points.cogroup(replicated_subtrees).applyInArrow(func, schema)


def _collision_free_key(distinct_df: DataFrame) -> Column:
    """Return a hash of `features`, using the first seed that produces no collisions in `distinct_df`."""
    keys = (
        _feature_hash(distinct_df.select("features.*").columns, seed)
        for seed in count()
    )
    return next(
        key
        for key in keys
        if distinct_df.select(F.count("*") == F.count_distinct(key)).first()[0]
    )


def _feature_hash(names: Sequence[str], seed: int) -> Column:
    # Spark's hash functions skip nulls, so include a null flag for each field.
    fields = [F.col("features")[name] for name in names]
    return F.xxhash64(F.lit(seed), *fields, *map(F.isnull, fields))


def _grow_top_tree(
    points_df: DataFrame, max_depth: int, region_cells: int
) -> tuple[Tree, list[float]]:
    """Split every node with more than `region_cells` points, running one job per level.

    Returns the tree and the gain per feature. Each leaf stores its depth as its value.
    """
    n_points, n_features = points_df.selectExpr("count(*)", "max(size(point))").first()
    features, values, gains, sizes = [LEAF], [0.0], [0.0] * n_features, {0: n_points}
    for depth in range(1, max_depth + 1):
        if not (
            oversized_nodes := [
                node for node, size in sizes.items() if size > region_cells
            ]
        ):
            break
        assigned_df, sizes = (
            _with_region(points_df, Tree(np.array(features), np.array(values))),
            {},
        )
        for node, split in sorted(
            _best_balanced_splits(
                assigned_df.filter(F.col("region").isin(oversized_nodes))
            )
        ):
            features[node], values[node] = split.feature, float(
                between(split.value, split.next_value)
            )
            gains[split.feature] += split.gain
            sizes |= {len(features): split.n_left, len(features) + 1: split.n_right}
            features = features + [LEAF, LEAF]
            values = values + [depth, depth]
    return Tree(np.array(features), np.array(values)), gains


def _best_balanced_splits(assigned_df: DataFrame) -> list[Row]:
    """Find the best balanced split per region, using cumulative sums over each feature's distinct values."""
    exploded_df = assigned_df.select(
        "region", "weight", "total", F.posexplode("point").alias("feature", "value")
    )
    totals_df = exploded_df.groupBy("region", "feature", "value").agg(
        F.count("*").alias("n"),
        F.sum("weight").alias("weight"),
        F.sum("total").alias("total"),
    )
    feature_window = Window.partitionBy("region", "feature")
    ordered_window = feature_window.orderBy("value")
    split_stats = {}
    for name in ("n", "weight", "total"):
        split_stats[f"{name}_left"] = F.sum(name).over(ordered_window)
        split_stats[f"{name}_right"] = (
            F.sum(name).over(feature_window) - split_stats[f"{name}_left"]
        )
    splits_df = totals_df.withColumns(
        split_stats | {"next_value": F.lead("value").over(ordered_window)}
    ).filter("n_right > 0")
    balance = f"least(least(n_left, n_right) / (n_left + n_right), {EVEN_SHARE}D)"
    gain = "pow(total_left / weight_left - total_right / weight_right, 2) / (1 / weight_left + 1 / weight_right)"
    best_split = F.expr(
        f"max(struct({balance}, {gain} AS gain, feature, value, next_value, n_left, n_right))"
    )
    return splits_df.groupBy("region").agg(best_split).collect()


def _with_region(points_df: DataFrame, top_tree: Tree) -> DataFrame:
    @F.arrow_udf("int")
    def assign_region(points: pa.Array) -> pa.Array:
        return pa.array(top_tree.leaves(_points_to_matrix(points)))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on `region`.
    return points_df.withColumn("region", assign_region.asNondeterministic()("point"))


def _n_tasks(points_df: DataFrame, top_tree: Tree) -> int:
    """Return an explicit partition count so Spark does not coalesce small but compute-heavy partitions."""
    n_regions = int((top_tree.features == LEAF).sum())
    return min(
        n_regions,
        TASKS_PER_CORE * points_df.sparkSession.sparkContext.defaultParallelism,
    )


def _prediction_increments(
    points: pa.Table, branches: pa.Table
) -> Iterator[np.ndarray]:
    """Yield each round's contribution to the predictions, reusing leaf indices while the splits are unchanged."""
    matrix = _points_to_matrix(points["point"])
    subtrees = branches.sort_by("round_no")
    cached_tree = None
    for splits, values in zip(subtrees["splits"], subtrees["values"], strict=True):
        tree = Tree(splits.values.to_numpy(), values.values.to_numpy())
        if not (cached_tree and tree.cuts_like(cached_tree)):
            cached_tree, leaves = tree, tree.leaves(matrix)
        yield tree.values[leaves]


def _points_to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(points).to_numpy().reshape(len(points), -1)
