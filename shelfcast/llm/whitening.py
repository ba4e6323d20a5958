"""PCA whitening: centre embeddings and scale their principal components to unit variance.

Spark sums the vectors in one pass and the outer products of the centred vectors in a second. Vectors
are never shuffled or collected, only aggregates whose size depends on the dimensionality alone.
`contour_eigen` computes the principal components of the covariance, and the executors apply them.
"""

import io
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelfcast.llm.contour_eigen import leading_eigenpairs
from shelfcast.llm.workers import dense_matrix, prepare_workers
from shelfcast.workspace import read_bytes, write_bytes


@dataclass(frozen=True)
class Moments:
    """Vector count, per-dimension `sums` (exact for integers) and population covariance."""

    n: int
    sums: tuple[int | float, ...]
    covariance: np.ndarray

    def __post_init__(self) -> None:
        if not np.isfinite(np.trace(self.covariance)):
            raise OverflowError(
                "The variance of these vectors does not fit in a double"
            )

    @classmethod
    def of(
        cls,
        embeddings: DataFrame,
        transform: Callable[[pa.Array], pa.Array] | None = None,
    ) -> "Moments":
        """Compute moments of the finite `embedding` vectors, after an optional `transform` to vectors of doubles."""
        prepare_workers(embeddings.sparkSession)
        df = embeddings.select("embedding")
        is_integral = not transform and isinstance(
            df.schema["embedding"].dataType.elementType, IntegralType
        )

        def aggregate_sums(
            partial_sums_fn: Callable[[Iterator[pa.Array]], Iterator[pa.RecordBatch]],
            sql_type: str,
        ) -> list[np.ndarray]:
            def sum_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                finite_vectors = (
                    _filter_finite_vectors(batch["embedding"]) for batch in batches
                )
                return partial_sums_fn(
                    map(transform, finite_vectors) if transform else finite_vectors
                )

            totals = (
                df.mapInArrow(sum_partition, f"place bigint, total {sql_type}")
                .groupBy("place")
                .sum("total")
            )
            return [
                column.to_numpy()
                for column in totals.toArrow().sort_by("place").columns
            ]

        _, totals = aggregate_sums(
            _counts_and_sums, "decimal(38)" if is_integral else "double"
        )
        n, *sums = [*map(int if is_integral else float, totals)] or [0]
        flat_indices, totals = aggregate_sums(
            partial(
                _centred_outer_product_sums,
                mean=np.array([total / n for total in sums]),
            ),
            "double",
        )
        upper_triangle = np.zeros((len(sums), len(sums)))
        upper_triangle.flat[flat_indices] = totals / max(n, 1)
        return cls(int(n), tuple(sums), upper_triangle + np.triu(upper_triangle, 1).T)

    @property
    def mean(self) -> np.ndarray:
        """The mean vector."""
        return np.array([total / self.n for total in self.sums])

    def merged(self, other: "Moments") -> "Moments":
        """Combine the moments of two sets of vectors, multiplying only centred values for numerical stability."""
        if not (self.n and other.n):
            return self if self.n else other
        n = self.n + other.n
        sum_pairs = list(zip_longest(self.sums, other.sums, fillvalue=0))
        mean_delta = np.array(
            [
                (other_sum * self.n - self_sum * other.n) / (self.n * other.n)
                for self_sum, other_sum in sum_pairs
            ]
        )
        within_covariance = sum(
            moments.n
            / n
            * np.pad(moments.covariance, (0, len(sum_pairs) - len(moments.sums)))
            for moments in (self, other)
        )
        return Moments(
            n,
            tuple(map(sum, sum_pairs)),
            within_covariance
            + self.n * other.n / n**2 * np.outer(mean_delta, mean_delta),
        )


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: unit-norm `components` as columns and their `variances`, in descending order.

    The input requires an `embedding` column; all other columns are ignored. Rows whose vector is null
    or has a null or non-finite element are dropped. Vectors are zero-padded or truncated to the fitted
    dimensionality. Rows are not deduplicated.
    Components with equal variance form an arbitrary orthonormal basis of their eigenspace. Zero-variance
    directions cannot be scaled and are excluded, so empty input or a single vector yields no components.
    Fitting fails if the variance overflows a double.
    """

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(
        cls,
        embeddings: DataFrame,
        n_components: int = 32,
        earlier: "Whitening | None" = None,
    ) -> "Whitening":
        """Fit up to `n_components` leading principal components on all vectors.

        Pass an `earlier` model to fit incrementally: its moments are merged without rereading its data.
        """
        if n_components < 1:
            raise ValueError("n_components must be positive")
        moments = Moments.of(embeddings)
        if earlier is not None:
            moments = earlier.moments.merged(moments)
        return cls(moments, *leading_eigenpairs(moments.covariance, n_components))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by `save`."""
        with np.load(io.BytesIO(read_bytes(spark, path))) as saved:
            n, *sums = json.loads(saved["totals"].item())
            return cls(
                Moments(n, tuple(sums), saved["covariance"]),
                saved["variances"],
                saved["components"],
            )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new file so that later queries and documents are whitened consistently."""
        buffer = io.BytesIO()
        totals = json.dumps([self.moments.n, *self.moments.sums])
        arrays = {
            "covariance": self.moments.covariance,
            "variances": self.variances,
            "components": self.components,
        }
        np.savez(buffer, totals=totals, **arrays)
        write_bytes(spark, path, buffer.getvalue())

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def apply(self, embeddings: DataFrame) -> DataFrame:
        """Add or replace the `whitened` array column. The input need not be the training data."""
        prepare_workers(embeddings.sparkSession)
        valid_df = embeddings.filter(
            "forall(embedding, x -> abs(double(x)) < double('inf'))"
        )
        return valid_df.withColumn(
            "whitened", F.arrow_udf(self._mapping(), "array<double>")("embedding")
        )

    def identity_error(self, embeddings: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity matrix.

        On training data this validates the fit; on new data it measures drift.
        """
        covariance = Moments.of(embeddings, self._mapping()).covariance
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    def _mapping(self) -> Callable[[pa.Array], pa.Array]:
        mean = self.moments.mean
        projection = self.components / np.sqrt(self.variances)

        def whiten(vectors: pa.Array) -> pa.Array:
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * projection.shape[1]
            return pa.ListArray.from_arrays(
                offsets, (_centre_vectors(vectors, mean) @ projection).ravel()
            )

        return whiten


def _filter_finite_vectors(vectors: pa.Array) -> pa.Array:
    non_null = vectors.drop_null()
    non_finite_indices = np.flatnonzero(
        ~np.isfinite(non_null.flatten().to_numpy(zero_copy_only=False))
    )
    is_valid = np.ones(len(non_null), bool)
    is_valid[
        non_null.value_lengths()
        .to_numpy()
        .cumsum()
        .searchsorted(non_finite_indices, "right")
    ] = False
    return non_null.filter(is_valid)


def _centre_vectors(vectors: pa.Array, mean: np.ndarray) -> np.ndarray:
    return dense_matrix(vectors, np.float64, len(mean))[:, : len(mean)] - mean


def _counts_and_sums(batches: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's count (index 0) and sums. Integers are summed in 32-bit halves to avoid overflow."""
    for vectors in batches:
        if pa.types.is_integer(vectors.type.value_type):
            matrix = dense_matrix(vectors, np.int64)
            high, low = (
                half.sum(0).astype(object)
                for half in (matrix >> 32, matrix & 0xFFFFFFFF)
            )
            totals = pa.array([len(vectors), *((high << 32) + low)], pa.decimal128(38))
        else:
            totals = pa.array(
                [len(vectors), *dense_matrix(vectors, np.float64).sum(0)], pa.float64()
            )
        yield pa.record_batch({"place": np.arange(len(totals)), "total": totals})


def _centred_outer_product_sums(
    batches: Iterator[pa.Array], mean: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of the summed outer products of a partition's centred vectors."""
    scatter_matrix = np.zeros((len(mean), len(mean)))
    for vectors in batches:
        centred = _centre_vectors(vectors, mean)
        scatter_matrix += centred.T @ centred
    flat_indices = np.flatnonzero(np.triu(scatter_matrix))
    yield pa.record_batch(
        {"place": flat_indices, "total": scatter_matrix.ravel()[flat_indices]}
    )
