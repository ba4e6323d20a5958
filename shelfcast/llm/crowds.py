"""Link near-duplicates in dense clusters, processing each cluster once and minimising pairwise comparisons.

Each cluster (`crowd`) is recursively split into balls until each has few members or a small radius. If two
balls are so close that even their furthest vectors link, link counts follow from the ball sizes; if even
their nearest vectors cannot link, the pair is pruned. Only the remaining ball pairs are compared.
"""

import math
from collections.abc import Callable
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.tables import store, store_result
from shelfcast.llm.workers import list_array, scaled_matrix
from shelfcast.operators.joins import lookup_join, salted_join

CELL_KEYS = ["label", "dimensions", "division", "cell"]
MEMBER_COLUMNS = ("crowd", "point_id", "n_copies", "embedding")
LINK_SCHEMA = "point_id bigint, n_partners bigint, root bigint"

# Well above the rounding error of an angle, so pairs near the threshold are never decided by a bound alone.
ANGLE_MARGIN = 1e-6

# Maximum number of child balls per split, excluding the core.
MAX_PIVOTS = 16

# Minimum shuffle budget of a comparison pass, in blocks per CPU core, regardless of cluster size.
BLOCKS_PER_CORE = 8

DOT_PRODUCT_SQL = (
    "aggregate(zip_with({}, {}, (x, y) -> x * y), 0D, (total, x) -> total + x)".format
)
ANGLE_SQL = "acos(greatest(least({}, 1), -1))".format


def explode_cells(points: DataFrame) -> DataFrame:
    """Explode each point into one row per `division`, with the corresponding `cell`."""
    return points.select("*", F.posexplode("cells").alias("division", "cell"))


def find_dense_clusters(points: DataFrame, max_cell_rows: int) -> DataFrame | None:
    """Assign a cluster id (`crowd`) to points in cells larger than `max_cell_rows`; return None if there are none.

    Some divisions split a cluster across cells, so each point first selects its largest cell. It then joins
    the cluster selected most often by that cell's points, which merges the split-off boundary points back in.
    """
    point_cells = explode_cells(points).select("point_id", *CELL_KEYS)
    sizes = (
        point_cells.groupBy(*CELL_KEYS).count().filter(F.col("count") > max_cell_rows)
    )
    dense_cells = store(sizes.withColumn("cell_id", F.monotonically_increasing_id()))
    if dense_cells.isEmpty():
        return None
    cells_by_point = lookup_join(
        point_cells, dense_cells, CELL_KEYS, "inner", "point_id"
    ).groupBy("point_id")
    largest_cell = F.expr("max_by(cell_id, struct(count, division)) AS home")
    primary_cells = store(
        cells_by_point.agg(largest_cell, F.expr("collect_list(cell_id) AS ids"))
    )
    votes = (
        primary_cells.selectExpr("explode(ids) AS home", "home AS crowd")
        .groupBy("home", "crowd")
        .count()
    )
    cell_clusters = votes.groupBy("home").agg(
        F.expr("max_by(crowd, struct(count, crowd)) AS crowd")
    )
    return store(
        lookup_join(primary_cells, cell_clusters, ["home"], "inner", "point_id").select(
            "point_id", "crowd"
        )
    )


def link_dense_clusters(
    members: DataFrame,
    block_rows: int,
    min_cosine: float,
    link_tile: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    """Return `LINK_SCHEMA` rows with the link counts and connected components within each cluster.

    `link_tile` receives either two blocks of up to roughly `block_rows` members, with `side` -1 and 1, or
    a single block with `side` 0. A cluster that fits in one block is processed as a single tile.
    """

    def build_links() -> DataFrame:
        sizes = store(members.groupBy("crowd").count())
        max_angle = math.acos(min_cosine)
        n_members, max_cluster_size = sizes.select(
            F.sum("count"), F.max("count")
        ).first()
        with_sizes = lookup_join(
            members.select(*MEMBER_COLUMNS), sizes, ["crowd"], "inner", "point_id"
        )
        small_clusters = with_sizes.filter(F.col("count") <= block_rows).selectExpr(
            "*", "crowd AS tile", "0 AS side"
        )
        small_cluster_links = _link_tiles(
            small_clusters, math.ceil(n_members / block_rows), link_tile
        )
        if max_cluster_size <= block_rows:
            return small_cluster_links
        points = _partition_into_balls(
            with_sizes.filter(F.col("count") > block_rows), block_rows, max_angle
        )
        balls = store(_ball_statistics(points, block_rows))
        pairs = store(_candidate_ball_pairs(balls, max_angle))
        pairwise_links = _compare_ball_pairs(
            points, balls, pairs.filter("NOT linked"), block_rows, link_tile
        )
        return reduce(
            DataFrame.union,
            [
                small_cluster_links,
                _count_guaranteed_links(points, pairs.filter("linked")),
                *pairwise_links,
            ],
        )

    return store_result(members.sparkSession, build_links)


def _partition_into_balls(
    members: DataFrame, block_rows: int, max_angle: float
) -> DataFrame:
    """Add each member's `unit` vector and assign it a `ball` that is `tight` or has at most `block_rows` members.

    Each split extracts a `tight` core within half of `max_angle` of the centre and assigns the rest to the
    nearest of a few sampled pivots. A tiny hash-based jitter separates vectors that differ only in magnitude.
    """
    points = store(
        members.selectExpr(*MEMBER_COLUMNS, "crowd ball", "false tight").withColumn(
            "unit", _l2_normalise("embedding")
        )
    )
    for level in count():
        oversized_balls = store(
            points.filter("NOT tight")
            .groupBy("ball")
            .count()
            .filter(F.col("count") > block_rows)
        )
        if oversized_balls.isEmpty():
            return points
        to_split = lookup_join(points, oversized_balls, ["ball"], "inner", "point_id")
        hash_sql = f"xxhash64(point_id, {level})"
        n_pivots_sql = f"least(ceil(1.5 * count / {block_rows}), {MAX_PIVOTS})"
        pivots = to_split.groupBy(
            "ball", F.expr(f"pmod({hash_sql}, {n_pivots_sql})")
        ).agg(F.expr(f"min_by(unit, {hash_sql}) unit"))
        pivots_and_centres = (
            pivots.groupBy("ball")
            .agg(F.expr("collect_list(unit) AS pivots"))
            .join(_ball_centres(to_split), "ball")
        )
        similarity_sql = (
            f"{DOT_PRODUCT_SQL('unit', 'pivot')} + 1e-30 * xxhash64({hash_sql}, i)"
        )
        assignment_sql = f"""CASE WHEN pivots IS NULL THEN NULL
            WHEN {ANGLE_SQL(DOT_PRODUCT_SQL('unit', 'centre'))} < {max_angle / 2 - ANGLE_MARGIN}D THEN -1
            ELSE array_max(transform(pivots, (pivot, i) -> struct({similarity_sql}, i AS place))).place END"""
        assigned = lookup_join(
            points, store(pivots_and_centres), ["ball"], "left", "point_id"
        ).withColumn("choice", F.expr(assignment_sql))
        ball_sql = "nvl2(choice, xxhash64(ball, choice), ball) AS ball"
        points = store(
            assigned.selectExpr(
                *MEMBER_COLUMNS, "unit", ball_sql, "tight OR choice <=> -1 AS tight"
            )
        )


def _ball_centres(points: DataFrame) -> DataFrame:
    """Compute each ball's normalised centroid. If the vectors cancel, it is zero and all angles to it are pi/2."""
    components = points.select("ball", F.posexplode("unit").alias("axis", "x"))
    axis_sums = components.groupBy("ball", "axis").agg(F.sum("x").alias("x"))
    vector_sums = axis_sums.groupBy("ball").agg(
        F.expr("sort_array(collect_list(struct(axis, x))).x AS total"),
        F.expr("sqrt(sum(x * x)) AS length"),
    )
    return vector_sums.selectExpr(
        "ball", "transform(total, x -> if(length > 1e-100, x / length, 0D)) AS centre"
    )


def _ball_statistics(points: DataFrame, block_rows: int) -> DataFrame:
    """Compute each ball's `centre`, `radius`, row and block counts, and minimum point id (`root`)."""
    centres = store(_ball_centres(points))
    min_cosine_sql = f"min({DOT_PRODUCT_SQL('unit', 'centre')})"
    stats = (
        lookup_join(points, centres, ["ball"], "inner", "point_id")
        .groupBy("crowd", "ball", "tight")
        .agg(
            F.expr(f"{ANGLE_SQL(min_cosine_sql)} AS radius"),
            F.expr("sum(n_copies) AS n_rows"),
            F.expr(f"ceil(count(*) / {block_rows}) AS n_blocks"),
            F.expr("min(point_id) AS root"),
        )
    )
    return stats.join(centres, "ball")


def _candidate_ball_pairs(balls: DataFrame, max_angle: float) -> DataFrame:
    """Return each cluster's ball pairs (`one`, `other`) that may contain a link; `linked` means all points link."""
    left, right = (
        balls.select("crowd", F.struct("*").alias(name)) for name in ("one", "other")
    )
    pairs = salted_join(left, right, ["crowd"], "inner", "one").filter(
        "one.ball <= other.ball"
    )
    distance_sql = ANGLE_SQL(DOT_PRODUCT_SQL("one.centre", "other.centre"))
    radii_sql = f"(one.radius + other.radius + {ANGLE_MARGIN})"
    linked_sql = f"{distance_sql} + {radii_sql} < {max_angle}D OR one.tight AND one.ball = other.ball AS linked"
    ball_cols = (
        F.col(name).dropFields("centre").alias(name) for name in ("one", "other")
    )
    return pairs.filter(f"{distance_sql} - {radii_sql} <= {max_angle}D").select(
        *ball_cols, F.expr(linked_sql)
    )


def _count_guaranteed_links(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count the links of fully linked ball pairs, returning one row per member and one per pair."""
    symmetric_pairs = pairs.select("one", "other").union(
        pairs.filter("one.ball != other.ball").select("other", "one")
    )
    totals = symmetric_pairs.groupBy("one.ball").agg(
        F.expr("sum(other.n_rows) AS n_rows"),
        F.expr("min(other.root) root"),
        F.expr("any(one.ball = other.ball) own"),
    )
    members = lookup_join(
        points.select("ball", "point_id", "n_copies"),
        totals,
        ["ball"],
        "inner",
        "point_id",
    )
    link_counts = members.selectExpr(
        "point_id", "n_rows - if(own, n_copies, 0) AS n_partners", "root"
    )
    return link_counts.union(pairs.selectExpr("one.root", "0L", "other.root"))


def _compare_ball_pairs(
    points: DataFrame,
    balls: DataFrame,
    pairs: DataFrame,
    block_rows: int,
    link_tile: Callable[[pa.Table], pa.Table],
) -> list[DataFrame]:
    """Compute links for the undecided ball pairs, in passes that each shuffle about twice the cluster data."""
    explode_blocks_sql = "explode(sequence(0, {0}.n_blocks - 1)) AS {0}_block".format
    tiles = pairs.selectExpr("*", explode_blocks_sql("one")).selectExpr(
        "*", explode_blocks_sql("other")
    )
    sides_sql = """stack(2, if(one.ball = other.ball, 0, -1), one.ball, one_block,
        if(one.ball = other.ball, NULL, 1), other.ball, other_block) AS (side, ball, block)"""
    tile_blocks = store(
        tiles.withColumn("tile", F.monotonically_increasing_id())
        .selectExpr("tile", sides_sql)
        .dropna()
    )
    n_cores = points.sparkSession.sparkContext.defaultParallelism
    n_tile_blocks = tile_blocks.count()
    n_passes = math.ceil(
        n_tile_blocks
        / max(2 * balls.select(F.sum("n_blocks")).first()[0], BLOCKS_PER_CORE * n_cores)
    )
    with_block_counts = lookup_join(
        points, balls.select("ball", "n_blocks"), ["ball"], "inner", "point_id"
    )
    block = F.expr("pmod(xxhash64(point_id), n_blocks) AS block")
    block_points = with_block_counts.select(
        "ball", block, "point_id", "n_copies", "embedding"
    )

    def run_pass(pass_index: int) -> DataFrame:
        pass_blocks = tile_blocks.filter(
            f"pmod(xxhash64(tile), {n_passes}) = {pass_index}"
        )
        tile_points = lookup_join(
            block_points, pass_blocks, ["ball", "block"], "inner", "point_id"
        )
        return store(
            _link_tiles(tile_points, math.ceil(n_tile_blocks / n_passes / 2), link_tile)
        )

    return [run_pass(pass_index) for pass_index in range(n_passes)]


def _link_tiles(
    seated: DataFrame, n_tasks: int, link_tile: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Apply `link_tile` per tile. Tiles are small but CPU-heavy, so set the partition count to avoid coalescing."""
    return (
        seated.repartition(n_tasks, "tile")
        .groupBy("tile")
        .applyInArrow(link_tile, LINK_SCHEMA)
    )


def _l2_normalise(vector_col: str) -> Column:
    def normalise(vectors: pa.Array) -> pa.Array:
        matrix = scaled_matrix(vectors)
        lengths = pc.list_value_length(vectors).to_pylist()
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        return list_array(
            [
                vector[:length]
                for vector, length in zip(unit_vectors, lengths, strict=True)
            ],
            np.float64,
        )

    return F.arrow_udf(normalise, "array<double>")(vector_col)
