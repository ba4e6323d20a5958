"""Compute the leading eigenpairs of a covariance matrix by contour integration.

The integral of ``(z - A)^-1`` around an interval projects onto the eigenvectors whose eigenvalues
lie in it. A quadrature of that integral filters a small random subspace, and Rayleigh-Ritz extracts the
eigenpairs (Polizzi, "Density-Matrix-Based Algorithm for Solving Eigenvalue Problems", 2009: FEAST).
Sylvester's law of inertia gives the number of eigenvalues in each interval, so none are missed.
"""

from collections.abc import Iterator

import numpy as np

from shelfcast.llm.shifted_systems import EPSILON, ShiftedSystems

# Quadrature nodes on the upper semicircle; those on the lower one are their conjugates.
N_QUADRATURE_NODES = 8

# The subspace is sized for all eigenvalues within this many radii of an interval's centre. Each filter
# iteration damps the rest by FILTER_RANGE_FACTOR ** (2 * N_QUADRATURE_NODES).
FILTER_RANGE_FACTOR = 2.0

# Intervals are split until the subspace fits this size or they narrow to a cluster of this relative width.
SUBSPACE_SIZE = 16
CLUSTER_WIDTH = 1e-7

# Four iterations reach double precision. At this limit, the solver raises rather than return partial results.
MAX_ITERATIONS = 20


class InertiaCounter:
    """Counts eigenvalues from the pivot signs of a shifted matrix, which are stable in tridiagonal form."""

    def __init__(self, systems: ShiftedSystems):
        self._diagonal = systems.diagonal
        self._couplings = systems.couplings**2

    def above(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues greater than each shift."""
        pivots = np.ones(len(shifts))
        counts = np.zeros(len(shifts), np.int64)
        for entry, coupling in zip(self._diagonal, self._couplings, strict=True):
            pivots = entry - shifts - coupling / pivots
            pivots[np.abs(pivots) < EPSILON**4] = -(EPSILON**4)
            counts += pivots > 0
        return counts

    def near(self, low: float, high: float, range_factor: float = 1.0) -> int:
        """Count the eigenvalues within `range_factor` radii of the interval's centre."""
        margin = (range_factor - 1) * (high - low) / 2
        return int(-np.diff(self.above(np.array([low - margin, high + margin])))[0])

    def gap_between(self, low: float, high: float) -> float:
        """Return the midpoint of the widest eigenvalue-free gap in the interval."""
        grid = np.linspace(low, high, 2 * len(self._diagonal) + 2)
        counts = self.above(grid)
        return float(grid[counts == np.bincount(counts).argmax()].mean())


def leading_eigenpairs(
    covariance: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `n_components` eigenvalues in descending order, and their unit eigenvectors as columns.

    Eigenvalues that are numerically zero are omitted. The largest-magnitude entry of each vector is
    positive.
    """
    size = len(covariance)
    trace = np.trace(covariance)
    values, vectors = np.empty(0), np.empty((size, 0))
    if not trace:
        return values, vectors
    systems = ShiftedSystems(covariance / trace)
    inertia = InertiaCounter(systems)
    tol = 4 * (size + 8) * EPSILON * np.linalg.norm(systems.matrix)
    for low, high in _split_spectrum(
        inertia, inertia.gap_between(4 * tol, 64 * tol), 1.5
    ):
        n_expected = inertia.near(low, high)
        subspace_size = inertia.near(low, high, FILTER_RANGE_FACTOR)
        new_values, new_vectors = eigenpairs_within(
            systems, low, high, n_expected, subspace_size, vectors, tol
        )
        values = np.append(values, new_values)
        vectors = np.hstack([vectors, new_vectors])
        if len(values) >= n_components:
            break
    signs = np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(values))])
    return (trace * values)[:n_components], (vectors * signs)[:, :n_components]


def eigenpairs_within(
    systems: ShiftedSystems,
    low: float,
    high: float,
    n_expected: int,
    subspace_size: int,
    locked_vectors: np.ndarray,
    tol: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return an interval's eigenpairs, descending, using `subspace_size` vectors orthogonal to `locked_vectors`.

    Raises ArithmeticError unless exactly `n_expected` pairs in the interval converge to a residual within `tol`.
    """
    node_offsets = (
        (high - low)
        / 2
        * np.exp(
            1j * np.pi * (np.arange(N_QUADRATURE_NODES) + 0.5) / N_QUADRATURE_NODES
        )
    )
    matrix = systems.matrix
    nodes = (low + high) / 2 + node_offsets
    basis = np.random.default_rng(0).standard_normal((len(matrix), subspace_size))
    previously_converged = False
    for _ in range(MAX_ITERATIONS):
        projected = systems.weighted_solution(
            nodes, node_offsets / N_QUADRATURE_NODES, basis
        )
        basis = np.linalg.qr(np.hstack([locked_vectors, projected]))[0][
            :, locked_vectors.shape[1] :
        ]
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ rotation
        residuals = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        converged_indices = np.flatnonzero(
            (low < values) & (values <= high) & (residuals <= tol)
        )[::-1]
        # One extra iteration reduces residuals that barely meet the tolerance to rounding error.
        if previously_converged and len(converged_indices) == n_expected:
            return values[converged_indices], basis[:, converged_indices]
        previously_converged = len(converged_indices) == n_expected
    raise ArithmeticError(
        f"Found {len(converged_indices)} of the {n_expected} eigenvalues between {low} and {high}"
    )


def _split_spectrum(
    inertia: InertiaCounter, low: float, high: float
) -> Iterator[tuple[float, float]]:
    """Split a range at spectral gaps and yield intervals covering all its eigenvalues, highest first."""
    if not inertia.near(low, high):
        return
    if (
        inertia.near(low, high, FILTER_RANGE_FACTOR) <= SUBSPACE_SIZE
        or high - low <= CLUSTER_WIDTH
    ):
        yield low, high
        return
    split_point = inertia.gap_between(low + (high - low) / 4, high - (high - low) / 4)
    yield from _split_spectrum(inertia, split_point, high)
    yield from _split_spectrum(inertia, low, split_point)
