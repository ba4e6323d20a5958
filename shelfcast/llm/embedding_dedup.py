"""Near-duplicate detection for embeddings, using LSH collision counting on 1-D random projections.

Unit vectors are projected onto random directions, and each projection is sorted. Two vectors collide
in a projection if either lies in a window centred on the other. Cosine similarity is computed only for
pairs with enough collisions (Huang et al., "Query-Aware Locality-Sensitive Hashing", VLDB 2015).

A window covers a fixed fraction of all vectors, so this alone would still be quadratic. Large labels
are therefore hashed into small buckets (cells) by the signs of additional projections, over several
independent LSH tables (divisions), and collisions are counted within each cell. The collision threshold
and the number of divisions are derived from the target recall, so recall is independent of label size.

No division can split a dense cluster of near-duplicates. Links within such a cluster are computed once
(see `crowds`), and in each division its vectors are compared only with cell members outside the cluster.
"""

import math
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import accumulate, combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components, with_component
from shelfcast.llm.crowds import (
    CELL_KEYS,
    LINK_SCHEMA,
    link_dense_clusters,
    find_dense_clusters,
    explode_cells,
)
from shelfcast.llm.tables import (
    join_to_duplicates,
    store,
    store_result,
    with_group_extreme,
)
from shelfcast.llm.workers import (
    dense_matrix,
    list_array,
    prepare_workers,
    scaled_matrix,
)
from shelfcast.operators.joins import lookup_join

# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
WINDOW_DEVIATIONS = 2.0

# Maximum rows on each side of a collision-counting batch.
PANEL_ROWS = 1024

# Maximum vector elements per block. Blocks of high-dimensional vectors get fewer rows to fit.
MAX_BLOCK_ELEMENTS = 1 << 21

IS_COMPARABLE_SQL = "label IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"

# 128-bit join key for (label, embedding), so results join back to duplicates without shuffling their vectors.
VECTOR_KEY_SQL = (
    "array(xxhash64(label, embedding), xxhash64(embedding, label, 1)) AS vector_key"
)


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links vectors with the same `label` whose double-precision cosine similarity is at least `min_cosine`.

    Pairs below the threshold are never linked. A pair exactly at the threshold is found with probability
    `recall`, and more similar pairs with higher probability. Cells hold about `cell_rows` vectors. A cell
    with more than `chunk_rows` contains a dense cluster, which is compared with itself in blocks of at
    most `block_rows`, and with the rest of the cell in chunks of about `chunk_rows`. Each division
    shuffles the vectors once, so only `divisions_per_pass` divisions are kept on disk at a time.

    Requires `vec_id`, `embedding` and `label`; other columns are ignored, regardless of name. A row is
    never linked if its label is null, or its vector is null, empty, zero, or has a null or non-finite
    element. Vectors of different dimensions are not compared. Ids need not be unique: a repeated row
    counts as a separate vector, and a row with a null id is compared like any other.
    Empty input returns an empty result.
    """

    min_cosine: float = 0.98
    recall: float = 0.9999
    n_projections: int = 20
    cell_rows: int = 256
    chunk_rows: int = 512
    divisions_per_pass: int = 2
    seed: int = 0
    block_rows: int = 16_384

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise ValueError("min_cosine and recall must lie between 0 and 1")
        if (
            min(
                self.n_projections,
                self.cell_rows,
                self.chunk_rows,
                self.block_rows,
                self.divisions_per_pass,
            )
            < 1
        ):
            raise ValueError("Counts must be positive")

    def min_collisions(self, n_pairs: int = 1) -> int:
        """Return the highest collision threshold that uses at most half the false-negative budget.

        The probability of missing any of `n_pairs` pairs at `min_cosine` is at most ``(1 - recall) / 2``.
        """
        n = self.n_projections
        p_collision = math.erf(WINDOW_DEVIATIONS / math.sqrt(2))
        cdf = accumulate(
            math.comb(n, k) * p_collision**k * (1 - p_collision) ** (n - k)
            for k in range(n)
        )
        return sum(n_pairs * p_miss <= (1 - self.recall) / 2 for p_miss in cdf)

    def n_divisions(self, n_signs: int) -> int:
        """Return how many `n_signs`-bit divisions keep misses within the other half of the false-negative budget."""
        p_same_cell = (1 - math.acos(self.min_cosine) / math.pi) ** n_signs
        return (
            math.ceil(math.log((1 - self.recall) / 2) / math.log1p(-p_same_cell))
            if n_signs
            else 1
        )

    def groups(self, embeddings: DataFrame) -> DataFrame:
        """Return `vec_id`, `n_links`, `component_id` and `kept` for each input row.

        `n_links` is the number of other rows linked directly. `component_id` is the smallest id in the
        connected component, and `kept` marks the row with that id.
        """
        prepare_workers(embeddings.sparkSession)
        rows = embeddings.select("vec_id", "label", "embedding")
        is_comparable = F.coalesce(F.expr(IS_COMPARABLE_SQL), F.lit(False))

        def build() -> DataFrame:
            points = self._points(rows.filter(is_comparable))
            links = self._links(points)
            link_counts = links.groupBy("point_id").agg(
                F.sum("n_partners").alias("n_partners")
            )
            components = connected_components(links.select("point_id", "root"))
            members = with_component(
                points.select("point_id", "first_id"), "point_id", components
            )
            component_ids = with_group_extreme(
                members,
                "component_id",
                F.min,
                F.col("first_id"),
                ["component"],
                "point_id",
            )
            keys = points.selectExpr("point_id", "n_copies", VECTOR_KEY_SQL)
            by_vector = keys.join(component_ids, "point_id").join(
                link_counts, "point_id", "left"
            )
            linked = join_to_duplicates(
                rows.filter(is_comparable).selectExpr("vec_id", VECTOR_KEY_SQL),
                by_vector,
                "vector_key",
            )
            n_links_sql = "coalesce(n_partners, 0) + n_copies - 1 AS n_links"
            singletons = rows.filter(~is_comparable).selectExpr(
                "vec_id", "0L", "vec_id"
            )
            return linked.selectExpr("vec_id", n_links_sql, "component_id").union(
                singletons
            )

        return store_result(rows.sparkSession, build).withColumn(
            "kept", F.expr("vec_id <=> component_id")
        )

    def _points(self, df: DataFrame) -> DataFrame:
        """Deduplicate vectors within each label and add `cells`, their LSH bucket in each division."""
        distinct_vectors = df.groupBy("label", "embedding").agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("n_copies")
        )
        large_labels = (
            df.groupBy("label").count().filter(F.col("count") > self.cell_rows)
        )
        label_bits = store(
            large_labels.selectExpr(
                "label", f"int(ceil(log2(count / {self.cell_rows}))) AS n_signs"
            )
        )

        @F.arrow_udf("array<bigint>")
        def assign_cells(vectors: pa.Array, n_signs: pa.Array) -> pa.Array:
            return self._cells(vectors, n_signs.to_numpy())

        points = lookup_join(
            distinct_vectors, label_bits, ["label"], spread_by="first_id"
        ).withColumns(
            {
                "dimensions": F.size("embedding"),
                "cells": assign_cells("embedding", F.coalesce("n_signs", F.lit(0))),
            }
        )
        return store(
            points.drop("n_signs").withColumn(
                "point_id", F.monotonically_increasing_id()
            )
        )

    def _cells(self, vectors: pa.Array, n_signs: np.ndarray) -> pa.Array:
        shapes = np.column_stack([pc.list_value_length(vectors).to_numpy(), n_signs])
        cells = {}
        for dimensions, n_bits in np.unique(shapes, axis=0).tolist():
            rows = np.flatnonzero((shapes == (dimensions, n_bits)).all(1))
            matrix = scaled_matrix(vectors.take(rows))
            hash_codes = [
                (
                    matrix
                    @ _random_directions(dimensions, n_bits, self.seed, 1 + division)
                    > 0
                )
                @ 2 ** np.arange(n_bits)
                for division in range(self.n_divisions(n_bits))
            ]
            cells.update(zip(rows.tolist(), np.column_stack(hash_codes), strict=True))
        return list_array([cells[row] for row in range(len(vectors))], np.int64)

    def _links(self, points: DataFrame) -> DataFrame:
        """Union the output of `link_dense_clusters` and `_links_by_tile` over all divisions, materializing each pass."""
        n_divisions, max_dimensions = points.selectExpr(
            "coalesce(max(size(cells)), 1)", "max(dimensions)"
        ).first()
        link_dfs = []
        clustered = points.withColumn("crowd", F.lit(None).cast("bigint"))
        if (dense_clusters := find_dense_clusters(points, self.chunk_rows)) is not None:
            clustered = lookup_join(points, dense_clusters, ["point_id"], reused=True)
            block_rows = max(
                min(self.block_rows, MAX_BLOCK_ELEMENTS // max_dimensions), 1
            )

            # Most pairs in a dense cluster are verified anyway, so lower the collision threshold to avoid missing any.
            def link_tile(tile: pa.Table) -> pa.Table:
                return self._link_tile(
                    tile, np.empty((len(tile), 0)), self.min_collisions(len(tile) ** 2)
                )

            link_dfs.append(
                link_dense_clusters(
                    clustered.filter("crowd IS NOT NULL"),
                    block_rows,
                    self.min_cosine,
                    link_tile,
                )
            )
        members = self._with_chunk_counts(
            explode_cells(clustered).withColumn(
                "cells", F.slice("cells", 1, F.col("division"))
            )
        )
        for pass_index in range(math.ceil(n_divisions / self.divisions_per_pass)):
            batch = members.filter(
                f"division div {self.divisions_per_pass} = {pass_index}"
            )
            link_dfs.append(store(self._links_by_tile(batch)))
        return reduce(DataFrame.union, link_dfs)

    def _links_by_tile(self, members: DataFrame) -> DataFrame:
        """Return the linked-row count and local component root of each linked point in each tile.

        This preserves link counts and connectivity without materializing the pairs. Each input row is a
        point in one `division`, with its current `cell` and its `cells` from earlier divisions. Each pair
        is counted once: in its dense cluster, or else in the first division where it shares a cell.
        """
        tiled = self._chunked(members).selectExpr(
            *CELL_KEYS,
            "least(chunk, met) AS low",
            "greatest(chunk, met) AS high",
            "int(sign(chunk - met)) AS side",
            "point_id",
            "n_copies",
            "embedding",
            "array_append(cells, coalesce(crowd, -1 - point_id)) AS met_in",
        )

        def link_tile(tile: pa.Table) -> pa.Table:
            return self._link_tile(
                tile, dense_matrix(tile["met_in"], np.int64), self.min_collisions()
            )

        return tiled.groupBy(*CELL_KEYS, "low", "high").applyInArrow(
            link_tile, LINK_SCHEMA
        )

    def _with_chunk_counts(self, members: DataFrame) -> DataFrame:
        """Add each oversized cell's largest cluster and the chunk counts inside (`n_inner`) and outside it (`n_outer`)."""
        cluster_sizes = members.groupBy(*CELL_KEYS, "crowd").count()
        largest_cluster = F.expr(
            "max(struct(count, crowd)) FILTER (WHERE crowd IS NOT NULL) AS largest"
        )
        cell_sizes = cluster_sizes.groupBy(*CELL_KEYS).agg(
            F.sum("count").alias("n_points"), largest_cluster
        )
        oversized = cell_sizes.filter(F.col("n_points") > self.chunk_rows).selectExpr(
            *CELL_KEYS,
            "largest.crowd AS largest_crowd",
            f"ceil(largest.count / {self.chunk_rows}) AS n_inner",
            f"ceil((n_points - coalesce(largest.count, 0)) / {self.chunk_rows}) AS n_outer",
        )
        return lookup_join(
            members, store(oversized), CELL_KEYS, spread_by="point_id"
        ).fillna({"n_inner": 0, "n_outer": 1})

    def _chunked(self, members: DataFrame) -> DataFrame:
        """Assign each member a `chunk` and replicate it for each chunk of its cell to compare against (`met`).

        An oversized cell's last chunks are reserved for its largest cluster and compared only with the other chunks.
        """
        is_inner_sql = "crowd = largest_crowd"
        hash_sql = "xxhash64(point_id)"
        return members.filter("n_outer > 0").selectExpr(
            "* EXCEPT (largest_crowd, n_inner, n_outer, first_id)",
            f"if({is_inner_sql}, n_outer + pmod({hash_sql}, n_inner), pmod({hash_sql}, n_outer)) AS chunk",
            f"explode(sequence(0, n_outer + if({is_inner_sql}, 0, n_inner) - 1)) AS met",
        )

    def _link_tile(
        self, tile: pa.Table, exclusion_keys: np.ndarray, min_collisions: int
    ) -> pa.Table:
        """Link `side` -1 to side 1, or side 0 to itself, skipping pairs that match on any `exclusion_keys` column."""
        ids, n_copies, sides = (
            tile[name].to_numpy() for name in ("point_id", "n_copies", "side")
        )
        vectors = scaled_matrix(tile["embedding"])
        norms = np.linalg.norm(vectors, axis=1)
        projections = (
            vectors
            @ _random_directions(vectors.shape[1], self.n_projections, self.seed, 0)
            / norms[:, None]
        )
        low_panels, self_panels, high_panels = (
            _split_into_panels(np.flatnonzero(sides == side)) for side in (-1, 0, 1)
        )
        n_partners = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for left, right in (
            *product(low_panels, high_panels),
            *combinations_with_replacement(self_panels, 2),
        ):
            pair_mask = (
                left[:, None] < right
                if left is right
                else np.ones((len(left), len(right)), bool)
            )
            for keys in exclusion_keys.T:
                pair_mask &= keys[left, None] != keys[right]
            left, right, pair_mask = _trim_pair_matrix(left, right, pair_mask)
            candidates = pair_mask & (
                self._collisions(projections[left], projections[right])
                >= min_collisions
            )
            left, right, candidates = _trim_pair_matrix(left, right, candidates)
            cosines = (
                vectors[left] @ vectors[right].T / (norms[left, None] * norms[right])
            )
            left, right, linked = _trim_pair_matrix(
                left, right, candidates & (cosines >= self.min_cosine)
            )
            if linked.size:
                n_partners[left] += np.einsum("ij,j->i", linked, n_copies[right])
                n_partners[right] += np.einsum("ij,i->j", linked, n_copies[left])
                # Merge one link per row and column first, which leaves few cross-component links to process.
                roots = _merge_components(
                    _merge_components(roots, left, right[linked.argmax(1)]),
                    left[linked.argmax(0)],
                    right,
                )
                rows, columns = np.nonzero(linked & (roots[left, None] != roots[right]))
                roots = _merge_components(roots, left[rows], right[columns])
        return pa.table(
            {"point_id": ids, "n_partners": n_partners, "root": ids[roots]}
        ).filter(n_partners > 0)

    def _collisions(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count the projections in which each candidate falls within the window around each query."""
        half_window = WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.min_cosine)
        counts = np.zeros((len(queries), len(candidates)), np.uint16)
        ranks = np.empty(len(candidates), np.uint16)
        for centres, projection in zip(queries.T, candidates.T, strict=True):
            order = np.argsort(projection)
            ranks[order] = np.arange(len(order))
            starts = projection.searchsorted(
                centres - half_window, sorter=order
            ).astype(np.uint16)[:, None]
            ends = projection.searchsorted(
                centres + half_window, "right", order
            ).astype(np.uint16)[:, None]
            counts += (starts <= ranks) & (ranks < ends)
        return counts


@lru_cache(maxsize=256)
def _random_directions(
    dimensions: int, n_directions: int, seed: int, purpose: int
) -> np.ndarray:
    """Return a Gaussian projection matrix with one direction per column, deterministic across tasks."""
    return (
        np.random.default_rng([seed, purpose])
        .standard_normal((n_directions, dimensions))
        .T
    )


def _split_into_panels(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + PANEL_ROWS] for start in range(0, len(rows), PANEL_ROWS)
    ]


def _trim_pair_matrix(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop the all-false rows and columns of a pair mask, along with their indices."""
    rows, columns = mask.any(1), mask.any(0)
    return left[rows], right[columns], mask[rows].compress(columns, 1)


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the given links with union-find and return the smallest row index in each tile row's component."""
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
