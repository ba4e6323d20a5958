"""Tests for whitening and its eigensolver, using a dense eigendecomposition as the reference."""

import math

import numpy as np
import pytest

from shelfcast.llm.contour_eigen import (
    InertiaCounter,
    eigenpairs_within,
    leading_eigenpairs,
)
from shelfcast.llm.reports import whitening_report
from shelfcast.llm.shifted_systems import ShiftedSystems
from shelfcast.llm.whitening import Whitening
from shelfcast.session import create_local_dataframe
from tests.compare import get_physical_plan, collect_rows
from tests.llm.corpus import add_conflicting_columns

SPECTRA = {
    "flat": np.linspace(1, 1.1, 64),
    "steep": np.geomspace(1, 1e-10, 40),
    "identity": np.ones(50),
    "tied at the cut": np.repeat([5.0, 3, 3 - 1e-13, 1], 20),
    "deficient": np.append([3.0, 2, 2], np.zeros(30)),
    "single": np.array([7.0]),
    "huge": 1e200 * np.arange(1.0, 20),
    "wide": 1 / np.arange(1.0, 200),
    "very wide": np.arange(1.0, 769) ** -0.7,
}


def make_matrix_with_spectrum(eigenvalues, seed=0):
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal(
            (len(eigenvalues), len(eigenvalues))
        )
    )[0]
    matrix = rotation * eigenvalues @ rotation.T
    return (matrix + matrix.T) / 2


def table(spark, vectors, element_type="double"):
    df = create_local_dataframe(
        spark, enumerate(vectors), f"vec_id bigint, embedding array<{element_type}>"
    )
    return add_conflicting_columns(
        df.selectExpr("*", "'clash' AS whitened", "'clash' AS n")
    ).repartition(3)


def assert_report_matches_reference(report_df, vectors, n_components=32):
    """Compare the report with a dense NumPy reference. `vectors` maps each ID to its integer vector."""
    ids = sorted(vectors)
    int_matrix = np.array([vectors[vec_id] for vec_id in sorted(vectors)], object)
    scaled_offsets = len(ids) * int_matrix - int_matrix.sum(0)
    centred = (scaled_offsets / len(ids)).astype(float)
    eigenvalues, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(centred.T @ centred / len(ids))
    )
    rows = sorted(collect_rows(report_df))
    deviations = zip(ids, (scaled_offsets**2).sum(1), strict=True)
    expected = [
        (vec_id, k + 1, len(ids), deviation)
        for vec_id, deviation in deviations
        for k in range(n_components)
    ]
    assert [row[:4] for row in rows] == expected
    whitened, explained, errors = np.array([row[4:] for row in rows]).T.reshape(
        3, len(ids), n_components
    )
    expected_whitened = (centred @ eigenvectors)[:, :n_components] / np.sqrt(
        eigenvalues[:n_components]
    )
    assert (
        np.abs(
            whitened * np.sign((whitened * expected_whitened).sum(0))
            - expected_whitened
        ).max()
        < 1e-8
    )
    assert np.allclose(
        explained, eigenvalues[:n_components] / eigenvalues.sum(), rtol=1e-10
    )
    assert len(set(errors.flat)) == 1 and errors[0, 0] < 1e-10


@pytest.mark.parametrize("rotated", [True, False])
@pytest.mark.parametrize("name", SPECTRA)
def test_solver_finds_all_leading_eigenpairs(name, rotated):
    spectrum = np.sort(SPECTRA[name])[::-1]
    matrix = make_matrix_with_spectrum(spectrum) if rotated else np.diag(spectrum)
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, 32)
    assert eigenvalues / spectrum[0] == pytest.approx(
        spectrum[spectrum > 0][:32] / spectrum[0], abs=1e-13
    )
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        < 1e-13 * spectrum[0]
    )
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-13
    )


def test_solver_handles_spectra_decaying_below_machine_precision():
    for seed in range(40):
        spectrum = np.sort(10 ** np.random.default_rng(seed).uniform(-18, 0, 24))[::-1]
        eigenvalues, _ = leading_eigenpairs(
            make_matrix_with_spectrum(spectrum, seed), 24
        )
        assert len(eigenvalues) >= (spectrum > 1e-11 * spectrum[0]).sum()
        assert eigenvalues == pytest.approx(
            spectrum[: len(eigenvalues)], abs=1e-14 * spectrum[0]
        )


def test_inertia_counts_eigenvalues_and_undersized_subspace_raises():
    systems = ShiftedSystems(make_matrix_with_spectrum(np.arange(1.0, 31)))
    assert InertiaCounter(systems).above(np.arange(31) + 0.5).tolist() == list(
        range(30, -1, -1)
    )
    with pytest.raises(ArithmeticError, match="of the 5 eigenvalues"):
        eigenpairs_within(systems, 10.5, 15.5, 5, 3, np.empty((30, 0)), 1e-12)


@pytest.mark.parametrize("size", [1, 2, 47, 48, 49, 150])
def test_shifted_solves_match_dense_solver(size):
    matrix = make_matrix_with_spectrum(np.linspace(0, 1, size))
    rhs = np.random.default_rng(size).standard_normal((size, 3))
    # The second shift makes the first pivot nearly zero.
    shifts = np.array([0.3 + 0.2j, matrix[0, 0] + 1e-9j])
    weights = np.array([1 - 2j, 0.5 + 1j])
    expected = sum(
        w * np.linalg.solve(z * np.eye(size) - matrix, rhs)
        for z, w in zip(shifts, weights, strict=True)
    )
    actual = ShiftedSystems(matrix).weighted_solution(shifts, weights, rhs)
    assert np.abs(actual - expected.real).max() < 1e-11 * np.abs(expected).max()


def test_whitens_integer_vectors_with_large_mean_and_drops_invalid_rows(spark):
    rng = np.random.default_rng(1)
    vectors = (
        (rng.standard_normal((300, 40)) @ rng.uniform(-9, 9, (40, 40))).astype(int)
        + 10**6
    ).tolist()
    vectors += [vectors[0]] * 150
    report_df = whitening_report(table(spark, [*vectors, None, [None] * 40], "bigint"))
    assert_report_matches_reference(report_df, dict(enumerate(vectors)))


def test_fitted_model_transforms_new_rows_without_shuffle(spark):
    train_vectors = [[1.0, 2.0], [1.0, -2.0], [-1.0, 2.0], [-1.0, -2.0, 0.0]]
    model = Whitening.fit(
        table(spark, [*train_vectors, [math.nan, 1.0], [math.inf], None])
    )
    assert model.explained == pytest.approx([0.8, 0.2])
    new_df = create_local_dataframe(
        spark,
        [(None, [3.0, 4.0, 0.0, 9.0]), (None, [])],
        "vec_id int, embedding array<float>",
    )
    assert np.allclose(
        [row.whitened for row in model.apply(new_df).collect()], [[2, 3], [0, 0]]
    )
    assert model.identity_error(new_df) == pytest.approx(1.5)
    assert "Exchange" not in get_physical_plan(model.apply(new_df))


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[4, 5]] * 3])
def test_vectors_without_variance_have_no_components(spark, vectors):
    assert whitening_report(table(spark, vectors, "bigint")).isEmpty()


def test_deviation_is_null_on_bigint_overflow(spark):
    report_df = whitening_report(
        table(spark, [[2**40], [-(2**40)]], "bigint")
    ).select("deviation", "whitened")
    assert sorted(collect_rows(report_df), key=str) == [
        (None, pytest.approx(-1)),
        (None, pytest.approx(1)),
    ]


def test_incremental_fit_from_saved_model_matches_full_fit(spark, tmp_path):
    rng = np.random.default_rng(2)
    old_vectors = (rng.integers(-90, 90, (60, 5)) + 10**9).tolist()
    new_vectors = np.hstack(
        [rng.integers(0, 400, (25, 5)) + 10**9, rng.integers(-50, 50, (25, 1))]
    ).tolist()
    initial = Whitening.fit(
        table(spark, old_vectors, "bigint"),
        earlier=Whitening.fit(table(spark, [], "bigint")),
    )
    initial.save(spark, str(tmp_path / "fit"))
    loaded = Whitening.load(spark, str(tmp_path / "fit"))
    assert (loaded.components == initial.components).all() and (
        loaded.variances == initial.variances
    ).all()

    incremental_fit = Whitening.fit(
        table(spark, [*new_vectors, None], "bigint"), earlier=loaded
    )
    full_fit = Whitening.fit(table(spark, old_vectors + new_vectors, "bigint"))
    assert (incremental_fit.moments.n, incremental_fit.moments.sums) == (
        85,
        full_fit.moments.sums,
    )
    assert incremental_fit.variances == pytest.approx(full_fit.variances, rel=1e-12)
    assert incremental_fit.components == pytest.approx(full_fit.components, abs=1e-10)
