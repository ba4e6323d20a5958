"""Solver for ``(z - A) x = b`` with one symmetric matrix and any number of complex shifts.

The matrix is tridiagonalised once with Householder reflections, avoiding a dense factorisation per shift.
"""

import numpy as np

EPSILON = np.finfo(np.float64).eps

# Number of Householder reflections applied per block, as matrix products (Dongarra, Sorensen and Hammarling,
# "Block Reduction of Matrices to Condensed Forms for Eigenvalue Computations", 1989).
PANEL_WIDTH = 48


class ShiftedSystems:
    """Solves shifted systems of a symmetric `matrix` using a tridiagonal form with the same eigenvalues.

    `diagonal` holds its main diagonal and `couplings` its subdiagonal, indexed by row, so `couplings[0]` is 0.
    """

    def __init__(self, matrix: np.ndarray):
        size, reduced = len(matrix), matrix.copy()
        self.matrix = matrix
        self.diagonal = np.zeros(size)
        self.couplings = np.zeros(size)
        self._rotation = np.eye(size)
        for start in range(0, size, PANEL_WIDTH):
            reflectors = _reduce_panel(
                reduced[start:, start:], self.diagonal[start:], self.couplings[start:]
            )
            t_inv = np.triu(reflectors @ reflectors.T, 1) + np.eye(len(reflectors)) / 2
            self._rotation[:, start:] -= (
                self._rotation[:, start:]
                @ reflectors.T
                @ np.linalg.solve(t_inv, reflectors)
            )

    def weighted_solution(
        self, shifts: np.ndarray, weights: np.ndarray, rhs: np.ndarray
    ) -> np.ndarray:
        """Return the real part of the sum of ``weight * (shift - matrix)^-1 @ rhs``. Shifts must be non-real."""
        shifted_diagonal = (shifts - self.diagonal[:, None])[..., None]
        subdiagonal = self.couplings[1:, None, None]
        pivots = shifted_diagonal.copy()
        for row in range(1, len(pivots)):
            pivots[row] -= self.couplings[row] ** 2 / pivots[row - 1]
        rotated_rhs = (self._rotation.T @ rhs)[:, None]
        solution = self._substituted(pivots, rotated_rhs)

        # Elimination without pivoting loses precision at small pivots. One iterative refinement step recovers it.
        residual = rotated_rhs - shifted_diagonal * solution
        residual[1:] += subdiagonal * solution[:-1]
        residual[:-1] += subdiagonal * solution[1:]
        solution += self._substituted(pivots, residual)
        return self._rotation @ np.ascontiguousarray((weights @ solution).real)

    def _substituted(self, pivots: np.ndarray, rhs: np.ndarray) -> np.ndarray:
        """Solve by forward and back substitution. The result is indexed by row, shift and `rhs` column."""
        solution = rhs / pivots
        subdiagonal = self.couplings[1:, None, None]
        for row, factor in enumerate(subdiagonal / pivots[1:]):
            solution[row + 1] += factor * solution[row]
        for row, factor in reversed(list(enumerate(subdiagonal / pivots[:-1]))):
            solution[row] += factor * solution[row + 1]
        return solution


def _reduce_panel(
    submatrix: np.ndarray, diagonal: np.ndarray, subdiagonal: np.ndarray
) -> np.ndarray:
    """Tridiagonalise the leading columns, updating all arguments in place. Return unit Householder vectors as rows."""
    reflectors, update_vectors = np.zeros(
        (2, min(PANEL_WIDTH, len(submatrix)), len(submatrix))
    )
    for i, (v, w) in enumerate(zip(reflectors, update_vectors, strict=True)):
        column = (
            submatrix[i]
            - reflectors[:, i] @ update_vectors
            - update_vectors[:, i] @ reflectors
        )
        diagonal[i], below_diagonal = column[i], column[i + 1 :]
        if (norm := np.linalg.norm(below_diagonal)) > EPSILON**2:
            subdiagonal[i + 1] = -np.copysign(norm, below_diagonal[0])
            v[i + 1 :] = below_diagonal
            v[i + 1] -= subdiagonal[i + 1]
            v /= np.linalg.norm(v)
            product = 2 * (
                submatrix @ v
                - reflectors @ v @ update_vectors
                - update_vectors @ v @ reflectors
            )
            w[:] = product - (product @ v) * v
    update = reflectors.T @ update_vectors
    submatrix -= update + update.T
    return reflectors
