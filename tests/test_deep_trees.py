"""Tests for region-partitioned deep tree boosting against a recursive reference implementation and MLlib."""

from dataclasses import replace
from itertools import islice
from unittest.mock import patch

import numpy as np
import pytest

from shelfcast.operators import regional_trees
from shelfcast.operators.boosting import (
    Boosting,
    DeepTreeModel,
    Examples,
    TreeModel,
    fit_trees,
    load_trees,
)
from shelfcast.operators.trees import LEAF, Level, boost_trees, grow_tree
from shelfcast.plans.forecast.backtests import early_stopped_fit
from shelfcast.session import create_local_dataframe
from tests.compare import assert_same_rows, get_physical_plan, collect_rows

REGION_SPLIT_BOOSTING = Boosting(max_depth=24, n_rounds=3, region_cells=100)


def generate_cells(seed, n_cells):
    """Generate distinct points with weights and labels, including one constant and one skewed feature."""
    rng = np.random.default_rng(seed)
    skewed_feature = rng.random(n_cells) < 0.05
    columns = [
        rng.integers(0, 6, n_cells),
        np.ones(n_cells),
        skewed_feature,
        rng.integers(-1, 90, n_cells),
    ]
    points = np.unique(np.column_stack(columns).astype(float), axis=0)
    labels = points[:, 0] ** 2 + 9 * points[:, 2] + rng.normal(0, 3, len(points))
    return points, rng.integers(1, 50, len(points)).astype(float), labels


def fit_reference_tree(points, weights, labels, depth, min_error):
    def weighted_rss(mask):
        return (
            weights[mask]
            * (labels[mask] - np.average(labels[mask], weights=weights[mask])) ** 2
        ).sum()

    predictions = np.full(len(points), np.average(labels, weights=weights))
    splits = [
        column <= threshold
        for column in points.T
        for threshold in np.unique(column)[:-1]
    ]
    if depth and splits and weighted_rss(slice(None)) > min_error:
        best_split = min(
            splits,
            key=lambda left_mask: weighted_rss(left_mask) + weighted_rss(~left_mask),
        )
        for child_mask in (best_split, ~best_split):
            predictions[child_mask] = fit_reference_tree(
                points[child_mask],
                weights[child_mask],
                labels[child_mask],
                depth - 1,
                min_error,
            )
    return predictions


@pytest.fixture(scope="module")
def examples(spark):
    rows = np.column_stack(generate_cells(0, 900)).tolist()
    cells_df = create_local_dataframe(
        spark, rows, "a double, b double, c double, d double, n double, mean double"
    )
    stat_exprs = ("bigint(n) AS n_known", "n * mean AS total", "n AS spread")
    return Examples.of(
        cells_df.selectExpr("struct(a, b, c, d) AS features", *stat_exprs)
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_trees(examples, REGION_SPLIT_BOOSTING)


@pytest.mark.parametrize(
    ("depth", "min_error"), [(0, 0), (1, 0), (5, 0), (128, 1e-9), (128, 300)]
)
@pytest.mark.parametrize("n_cells", [1, 2, 400])
def test_tree_splits_match_exhaustive_search(n_cells, depth, min_error):
    points, weights, labels = generate_cells(n_cells, n_cells)
    tree, gains = grow_tree(points, weights, labels, depth, min_error, step=0.5)
    expected = fit_reference_tree(points, weights, labels, depth, min_error)
    assert 2 * tree.predict(points) == pytest.approx(expected)
    assert gains.sum() == pytest.approx(
        (weights * (expected - np.average(labels, weights=weights)) ** 2).sum()
    )


def test_tree_fits_checkerboard_despite_zero_gain_splits():
    points = np.array([(a, b) for a in range(4) for b in range(4)], float)
    tree, _ = grow_tree(points, np.ones(16), points.sum(1) % 2, 8, 1e-9, 1)
    assert tree.predict(points).tolist() == (points.sum(1) % 2).tolist()


def test_tree_splits_between_adjacent_doubles():
    points = np.array([[np.nextafter(1, 0)], [1.0], [np.nextafter(1, 2)]])
    tree, _ = grow_tree(points, np.ones(3), np.array([1.0, 2, 4]), 5, 0, 1)
    assert tree.predict(points).tolist() == [1, 2, 4]


def test_single_region_boosting_matches_mllib(examples):
    deep_model = DeepTreeModel.fit(
        examples.cells, 3, 6, learning_rate=0.3, min_error=0, region_cells=1000
    )
    assert deep_model.rss_by_round(examples) == pytest.approx(
        TreeModel.fit(examples, Boosting(3, 6)).rss_by_round(examples)
    )


def test_region_size_is_bounded_and_trunk_counts_towards_max_depth(examples):
    points, weights, labels = generate_cells(0, 900)
    model = DeepTreeModel.fit(
        examples.cells, 5, 3, learning_rate=0.3, min_error=0, region_cells=100
    )
    regions = model.trunk.leaves(points)
    residuals = labels.copy()
    errors = []
    assert (
        30
        <= np.unique_counts(regions).counts.min()
        <= np.unique_counts(regions).counts.max()
        <= 100
    )
    for step_size in (1, 0.3, 0.3):
        for region in np.flatnonzero(model.trunk.features == LEAF):
            mask = regions == region
            remaining_depth = 5 - model.trunk.values[region]
            residuals[mask] -= step_size * fit_reference_tree(
                points[mask], weights[mask], residuals[mask], remaining_depth, 0
            )
        errors.append((weights * residuals**2).sum())
    assert model.errors_by_round(examples.cells) == pytest.approx(errors)
    assert model.first_rounds(2).errors_by_round(examples.cells) == pytest.approx(
        errors[:2]
    )


def test_deep_fit_reaches_irreducible_error_and_assigns_importance_to_nonconstant_features(
    examples, model
):
    assert model.rss_by_round(examples)[-1] == pytest.approx(
        examples.totals.within_cells
    )
    importances = model.importances()
    assert (
        sum(importances) == pytest.approx(1)
        and importances[0] > 0.8
        and importances[1] == 0 < importances[2]
    )


def test_fit_is_independent_of_row_order_and_partitioning(examples, model):
    refit_model = fit_trees(
        replace(examples, cells=examples.cells.orderBy("total").repartition(5)),
        REGION_SPLIT_BOOSTING,
    )
    assert sorted(collect_rows(refit_model.branches)) == sorted(
        collect_rows(model.branches)
    )


def test_loaded_model_scores_unseen_and_duplicate_rows_identically_in_slices_without_broadcasts(
    spark, model, tmp_path, monkeypatch, request
):
    features_expr = "struct(id % 2 AS a, 7 AS b, 0 AS c, if(id % 3 = 0, 5, id / 9) AS d) AS features"
    df = spark.range(2000).selectExpr(
        "id", features_expr, "'kept' AS point", "'kept' AS region"
    )
    expected = collect_rows(model.predict(df))
    assert len(expected) == 2000 and len({row[-1] for row in expected} - {None}) > 50
    model.save(f"{tmp_path}/trees")
    request.getfixturevalue("without_broadcasts")
    monkeypatch.setattr(regional_trees, "SLICE_POINTS", 40)
    loaded_model = load_trees(spark, f"{tmp_path}/trees", REGION_SPLIT_BOOSTING)
    assert_same_rows(loaded_model.predict(df), expected)
    assert loaded_model.predict(df.limit(0)).isEmpty()


def test_deep_fit_supports_early_stopping(spark, awkward_dir):
    result = early_stopped_fit(
        spark, awkward_dir, patience=2, settings=Boosting(32, 8)
    ).first()
    assert result.stop_round == min(result.best_round + 2, 8)


def test_predict_uses_single_numeric_join_key_and_handles_hash_collisions(
    spark, model, monkeypatch
):
    df = spark.range(300).selectExpr(
        "id", "struct(id % 6 AS a, 1 AS b, 0 AS c, id % 89 AS d) AS features"
    )
    predictions_df = model.predict(df)
    joins = [
        line
        for line in get_physical_plan(predictions_df).splitlines()
        if "Join" in line
    ]
    assert joins and not any("features" in line for line in joins)

    original_hash = regional_trees._feature_hash
    monkeypatch.setattr(
        regional_trees,
        "_feature_hash",
        lambda names, n: original_hash(names, n) % (2**60 if n else 3),
    )
    assert_same_rows(model.predict(df), collect_rows(predictions_df))


def test_bins_for_all_distinct_feature_values_are_reused_across_trees():
    rng = np.random.default_rng(7)
    points = rng.random((200, 2))
    weights = rng.integers(1, 9, 200).astype(float)
    bin_cache = []
    for labels in (points.sum(1), points.prod(1)):
        tree, _ = grow_tree(points, weights, labels, 7, 1e-9, 1, bin_cache)
        assert tree.predict(points) == pytest.approx(
            fit_reference_tree(points, weights, labels, 7, 1e-9)
        )


def test_boosting_skips_split_search_when_splits_would_not_change():
    points = np.arange(8.0)[:, None]
    weights = np.ones(8)
    labels = np.array([0, 0, 0, 0, 1, 30, 900, 27_000.0])
    rounds = boost_trees(points, weights, labels, 3, 1e-6, 0.3)
    round_results = [next(rounds)]
    with patch("shelfcast.operators.trees.Level", side_effect=Level) as level_spy:
        round_results += islice(rounds, 29)
    assert level_spy.call_count < 6
    for round_index, (tree, gains) in enumerate(round_results):
        expected_tree, expected_gains = grow_tree(
            points, weights, labels, 3, 1e-6, 0.3 if round_index else 1
        )
        assert (
            tree.cuts_like(expected_tree)
            and tree.values.tolist() == expected_tree.values.tolist()
        )
        assert gains.tolist() == expected_gains.tolist()
        labels = labels - expected_tree.predict(points)
