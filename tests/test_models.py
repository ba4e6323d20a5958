"""Tests for the gradient-boosted demand model, using few boosting rounds to keep them fast."""

import math
import random
import shutil
from collections import defaultdict
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor

from shelfcast.operators import residual_grid
from shelfcast.operators.boosting import (
    Boosting,
    Examples,
    TreeModel,
    fit_trees,
    grow_trees,
)
from shelfcast.operators.cells import aggregate_to_cells
from shelfcast.plans.forecast import backtests, baselines, fitting, horizon
from shelfcast.plans.forecast.model import DEEP, FORECASTING, MODEL_FOLDER, DemandModel
from shelfcast.plans.prepare.dimensions import enrich_sales
from shelfcast.session import create_local_dataframe
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.stored import Outputs
from shelfcast.statements import load_sql_query
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.tables import EDGE_CASE_TABLES, make_sale_row, write_tables

FAST_BOOSTING = Boosting(max_depth=3, n_rounds=2)
DATED_SALES = f"({load_sql_query('enriched_sales')} WHERE week IS NOT NULL AND demand IS NOT NULL)"


def query_error_floor(data_dir):
    names = ("n_rows", "n_groups", "tss", "rss", "rmse", "r2")
    return dict(
        zip(
            names,
            fetch_sql_rows(data_dir, load_sql_query("feature_error_floor"))[0],
            strict=True,
        )
    )


def compute_baseline_metrics(data_dir, week, train_filter="true"):
    """Return `n_train`, `n_test` and `baseline_rmse` for one test week."""
    query = f"""
        WITH dated AS {DATED_SALES}, train AS (FROM dated WHERE week < {week} AND {train_filter})
        SELECT (SELECT count(*) FROM train), count(*),
               sqrt(avg((demand - (SELECT avg(demand) FROM train)) ^ 2))
        FROM dated WHERE week = {week}"""
    return fetch_sql_rows(data_dir, query)[0]


@pytest.fixture(scope="module")
def points(spark):
    rng = random.Random(5)
    pairs = [(rng.choice([0, 0, 0, 1, 2, 3]), rng.randint(0, 4)) for _ in range(500)]
    rows = [(a, b, a * a + 3.0 * (b == 2) + rng.random()) for a, b in pairs]
    return create_local_dataframe(spark, rows, "a int, b int, y double").selectExpr(
        "*", "struct(a, b) features"
    )


@pytest.fixture(scope="module")
def examples(points):
    return Examples.of(aggregate_to_cells(points, ["features"], "y"))


def test_training_on_cells_matches_training_on_raw_rows(points, examples):
    model = TreeModel.fit(examples, Boosting(max_depth=2, n_rounds=4))
    vectors = VectorAssembler(inputCols=["a", "b"], outputCol="x").transform(points)
    estimator = GBTRegressor(
        featuresCol="x", labelCol="y", maxDepth=2, maxIter=4, stepSize=0.15
    )
    reference_model = estimator.fit(vectors)

    assert examples.totals.n_cells == 20
    assert_same_rows(
        model.predict(points),
        collect_rows(reference_model.transform(vectors).drop("x", "features")),
    )
    mse_by_round = reference_model.evaluateEachIteration(vectors, "squared")
    assert model.rss_by_round(examples) == pytest.approx(
        [500 * mse for mse in mse_by_round]
    )


def test_training_point_order_is_independent_of_cell_order(examples):
    reordered = replace(examples, cells=examples.cells.orderBy("spread").limit(100))
    assert reordered.points().collect() == examples.points().collect()


def test_later_trees_are_scaled_by_learning_rate(spark):
    # The first stump fits a's effect fully. The second fits b's residual of +/-2, scaled by the learning rate to 0.3.
    rows = [(a, b, 100.0 * a + 4 * b) for a in (0, 1) for b in (0, 1)]
    df = create_local_dataframe(spark, rows, "a int, b int, y double").selectExpr(
        "struct(a, b) features", "y"
    )
    model = TreeModel.fit(
        Examples.of(aggregate_to_cells(df, ["features"], "y")), Boosting(1, 2)
    )
    expected = [(0.0, 1.4), (4.0, 2.6), (100.0, 101.4), (104.0, 102.6)]
    assert_same_rows(model.predict(df), expected)


def create_examples_from_cells(spark, cells, variance=0):
    """Build training examples from (feature value, row count, mean label) tuples."""
    df = create_local_dataframe(spark, cells, "a int, n_known bigint, mean double")
    sum_squares_expr = f"{variance}D * (n_known - 1) spread"
    return Examples.of(
        df.selectExpr(
            "struct(a) features", "n_known", "mean * n_known total", sum_squares_expr
        )
    )


@pytest.mark.parametrize("preset", [DEEP, FORECASTING], ids=["deep", "forecasting"])
@pytest.mark.parametrize("n_rows", [1_900_000, 600_000_000])
def test_rare_cell_prediction_is_independent_of_training_set_size(
    spark, preset, n_rows
):
    examples = create_examples_from_cells(
        spark, [(1, n_rows // 2, 5.0), (2, 1, 5000.0), (3, n_rows // 2, 6.0)]
    )
    model = fit_trees(examples, replace(preset, n_rounds=1))
    assert_same_rows(
        model.predict(examples.cells).select("prediction"), [(5.0,), (6.0,), (5000.0,)]
    )


@pytest.mark.parametrize("preset", [DEEP, FORECASTING], ids=["deep", "forecasting"])
@pytest.mark.parametrize("n_rows", [2_000_000, 600_000_000, 6_000_000_000, 10**12])
def test_fits_single_row_cell_between_noisy_cells_of_any_size(spark, preset, n_rows):
    def predict_rare_cell(difference):
        cells = [
            (1, n_rows // 2, 5.0),
            (2, 1, 10.0),
            (3, n_rows // 2, 5.0 + difference),
        ]
        examples = create_examples_from_cells(spark, cells, variance=50)
        return (
            fit_trees(examples, preset)
            .predict(examples.cells)
            .filter("n_known = 1")
            .first()
            .prediction
        )

    assert predict_rare_cell(difference=math.sqrt(50 / n_rows)) == pytest.approx(10)
    # If the adjacent cells have equal means, rounding can make MLlib's first tree miss the split. Later trees find it.
    max_residual = (
        0 if preset.is_deep else 5 * (1 - preset.learning_rate) ** (preset.n_rounds - 1)
    )
    assert predict_rare_cell(difference=0) == pytest.approx(10, abs=max_residual + 1e-6)


def test_splits_can_isolate_one_value_of_high_cardinality_feature(spark):
    examples = create_examples_from_cells(
        spark, [(a, 1, float(a == 617)) for a in range(1500)]
    )
    assert TreeModel.fit(examples, Boosting(2, 1)).rss_by_round(examples) == [0]


def test_later_trees_of_deep_model_split_and_reduce_rss(spark):
    # Labels alternate along the only feature, so each tree level splits off just one cell.
    examples = create_examples_from_cells(spark, [(a, 1, a % 2) for a in range(40)])
    model = fit_trees(examples, replace(DEEP, n_rounds=3))
    first_rss, second_rss, third_rss = model.rss_by_round(examples)
    assert model.branches.filter("size(splits) > 1").count() == 3
    assert first_rss > second_rss > third_rss


def test_incremental_training_matches_single_fit(examples):
    settings = Boosting(max_depth=2, n_rounds=12)
    model = TreeModel.of_trees(list(grow_trees(examples, settings)))
    assert model.rss_by_round(examples) == pytest.approx(
        TreeModel.fit(examples, settings).rss_by_round(examples)
    )


def test_shallow_trees_train_on_few_points_and_match_fit_on_all_cells(
    spark, monkeypatch
):
    monkeypatch.setattr(residual_grid, "TREES_PER_CHECKPOINT", 2)
    features = "struct(id % 301 AS a, id % 17 / 4 AS b, id % 3 AS c) AS features"
    label = "sqrt(id % 301) + id % 17 * (id % 3) / 3 + sin(id)"
    df = spark.range(6000).selectExpr(
        "id", features, "1 + id % 4 AS n_known", f"(1 + id % 4) * ({label}) AS total"
    )
    examples = Examples.of(df.filter("id < 3000").selectExpr("*", "0D AS spread"))
    settings = Boosting(4, 5)
    with patch.object(
        DecisionTreeRegressor,
        "fit",
        autospec=True,
        side_effect=DecisionTreeRegressor.fit,
    ) as fit_spy:
        model = TreeModel.of_trees(list(grow_trees(examples, settings)))
    assert max(call.args[1].count() for call in fit_spy.call_args_list) < 500
    assert_same_rows(
        model.predict(df), collect_rows(TreeModel.fit(examples, settings).predict(df))
    )


def test_week_with_single_sale_is_still_encoded(spark, tmp_path):
    sales = [
        *(make_sale_row(row) for row in range(99)),
        make_sale_row(99, week=None, demand=50),
    ]
    data_dir = write_tables(tmp_path, **EDGE_CASE_TABLES | {"weekly_sales": sales})
    scored = fitting.demand_model_fit(spark, data_dir, settings=Boosting(4, 1))
    assert_same_rows(
        scored.select("week", "prediction").distinct(), [(3, 5.0), (None, 50.0)]
    )


def test_fit_raises_without_labelled_rows(spark, empty_dir):
    with pytest.raises(ValueError, match="no labelled rows"):
        fitting.demand_model_fit(spark, empty_dir)


def test_saved_deep_model_approaches_error_floor(spark, awkward_dir, tmp_path):
    scored = collect_rows(
        fitting.demand_model_fit(
            spark, awkward_dir, tmp_path, replace(DEEP, n_rounds=3)
        )
    )
    expected_sql = (
        f"SELECT row_id, week, demand FROM ({load_sql_query('training_table')})"
    )
    assert_same_rows(
        [row[:3] for row in scored], fetch_sql_rows(awkward_dir, expected_sql)
    )
    assert all(math.isfinite(row[3]) for row in scored)

    residuals = np.array([row[4] for row in scored if row[2] is not None])
    error_floor = query_error_floor(awkward_dir)
    r2 = 1 - (residuals**2).sum() / error_floor["tss"]
    assert residuals.mean() == pytest.approx(0, abs=1e-9)
    assert 0.95 * error_floor["r2"] <= r2 <= error_floor["r2"] + 1e-9
    outputs = Outputs(spark, tmp_path)
    assert outputs.read("model_metrics").first().r2 == pytest.approx(r2)
    assert outputs.read("training_errors").count() == 3


def test_parameter_sweep_selects_simplest_near_optimal_model(
    spark, awkward_dir, tmp_path
):
    candidates = [Boosting(1, 2), FAST_BOOSTING, Boosting(32, 1), Boosting(128, 2)]
    rows = sorted(
        fitting.model_parameter_sweep(
            spark, awkward_dir, tmp_path, candidates
        ).collect()
    )
    error_floor = query_error_floor(awkward_dir)
    assert [row.kept for row in rows] == [False, False, True, False]
    assert [row.max_depth for row in rows] == [1, 3, 32, 128]
    assert (
        error_floor["tss"]
        > rows[0].rss
        > rows[1].rss
        > rows[2].rss
        >= error_floor["rss"] * (1 - 1e-9)
    )
    assert (
        DemandModel.load(spark, f"{tmp_path}/{MODEL_FOLDER}").settings == candidates[2]
    )


def test_training_error_decreases_every_boosting_round(spark, awkward_dir):
    log = sorted(fitting.training_log(spark, awkward_dir, [Boosting(2, 4)]).collect())
    error_floor = query_error_floor(awkward_dir)
    errors = [
        log[0].baseline_rmse,
        *(row.train_rmse for row in log),
        error_floor["rmse"],
    ]
    assert [row.round_no for row in log] == [1, 2, 3, 4]
    assert errors == sorted(set(errors), reverse=True)
    assert errors[0] == pytest.approx(
        math.sqrt(error_floor["tss"] / error_floor["n_rows"])
    )


def test_feature_importance_ranks_predictive_feature_first(spark, tmp_path):
    sales = [
        make_sale_row(
            row, week=3 + row % 5, depot_id=(1, 3)[row % 2], demand=50 * (row % 2)
        )
        for row in range(100)
    ]
    data_dir = write_tables(tmp_path, **EDGE_CASE_TABLES | {"weekly_sales": sales})
    ranked = (
        fitting.feature_importance(spark, data_dir, FAST_BOOSTING)
        .orderBy("rank_no")
        .collect()
    )
    assert ranked[0] == ("state", 2, 1.0, 1)
    assert ranked[1] == ("client_type", 1, 0.0, 2)
    assert ranked[4] == ("week", 5, 0.0, 5)


def test_forecasting_model_beats_mean_baseline_on_holdout_weeks(spark, medium_dir):
    rows = sorted(backtests.holdout_backtest(spark, medium_dir).collect())
    expected = [(week, *compute_baseline_metrics(medium_dir, week)) for week in (8, 9)]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(row.model_rmse < 0.9 * row.baseline_rmse for row in rows)


def test_holdout_week_does_not_leak_into_predictions(spark, tmp_path):
    sales = [
        make_sale_row(row, week=3 + row % 2, demand=(5, 905)[row % 2])
        for row in range(20)
    ]
    data_dir = write_tables(tmp_path, **EDGE_CASE_TABLES | {"weekly_sales": sales})
    result = backtests.holdout_backtest(spark, data_dir, settings=FAST_BOOSTING)
    assert_same_rows(result, [(4, 20, 20, 900.0, 900.0)])


def test_baseline_and_model_are_evaluated_on_same_rows(spark, awkward_dir):
    [result] = backtests.holdout_backtest(
        spark, awkward_dir, 1, FAST_BOOSTING
    ).collect()
    weekly_counts_df = (
        baselines.baseline_backtest(spark, awkward_dir)
        .groupBy("test_week")
        .sum("n_rows")
    )
    assert_same_rows(weekly_counts_df, [(result.test_week, result.n_test)])


def test_sample_and_full_history_are_compared_on_same_week(spark, small_dir):
    rows = collect_rows(backtests.sample_vs_full_fit(spark, small_dir, FAST_BOOSTING))
    sample_filter = (
        f"row_id IN (SELECT row_id FROM ({load_sql_query('sample_reproducible')}))"
    )
    expected = [
        ("full", *compute_baseline_metrics(small_dir, 9)),
        ("sample", *compute_baseline_metrics(small_dir, 9, sample_filter)),
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(math.isfinite(row[4]) for row in rows)


def test_single_week_history_has_no_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **EDGE_CASE_TABLES | {"weekly_sales": [make_sale_row(1, product_id=3)]},
    )
    expected = [("full", 0, 1, None, None), ("sample", 0, 1, None, None)]
    assert_same_rows(backtests.sample_vs_full_fit(spark, data_dir), expected)
    assert backtests.holdout_backtest(spark, data_dir).isEmpty()
    with pytest.raises(ValueError, match="two weeks"):
        backtests.early_stopped_fit(spark, data_dir)


def test_model_and_staff_estimates_are_compared_on_same_rows(spark, awkward_dir):
    rows = backtests.model_vs_staff(spark, awkward_dir, FAST_BOOSTING).collect()
    expected_sql = f"""
        WITH dated AS {DATED_SALES}
        SELECT client_type, count(*), sqrt(avg((demand - estimate) ^ 2)),
               sqrt(avg((demand - (SELECT avg(demand) FROM dated WHERE week < 10)) ^ 2))
        FROM dated JOIN staff_estimates USING (row_id)
        WHERE week = 10 AND isfinite(estimate) GROUP BY client_type"""
    assert_same_rows(
        [row[:4] for row in rows], fetch_sql_rows(awkward_dir, expected_sql)
    )
    assert all(row.model_wins == (row.model_rmse < row.staff_rmse) for row in rows)


@pytest.mark.parametrize(
    ("errors", "best"),
    [
        ([5, 4, 3], 3),
        ([3, 4, 4, 1], 1),
        ([3, 4, 2, 5, 5, 1], 3),
        ([3, 3, 3], 1),
        ([7], 1),
    ],
)
def test_best_round_has_lowest_error_before_early_stopping(errors, best):
    assert backtests.best_round(errors, patience=2) == best


def test_early_stopping_saves_model_at_best_round(spark, awkward_dir, tmp_path):
    with patch.object(
        DecisionTreeRegressor,
        "fit",
        autospec=True,
        side_effect=DecisionTreeRegressor.fit,
    ) as fit_spy:
        result = backtests.early_stopped_fit(
            spark, awkward_dir, tmp_path, 2, Boosting(4, 12)
        ).first()
    assert fit_spy.call_count == result.stop_round < 12
    assert_same_rows([result[:3]], [compute_baseline_metrics(awkward_dir, 10)])
    assert result.stop_round == result.best_round + 2

    rmse_by_round = dict(collect_rows(Outputs(spark, tmp_path).read("holdout_errors")))
    assert (len(rmse_by_round), min(rmse_by_round, key=rmse_by_round.get)) == (
        result.stop_round,
        result.best_round,
    )
    model = DemandModel.load(spark, f"{tmp_path}/{MODEL_FOLDER}")
    assert model.trees.ensemble.getNumTrees == result.best_round
    scored = model.score(enrich_sales(Inputs(spark, awkward_dir)).filter("week = 10"))
    rmse = scored.selectExpr("sqrt(avg(pow(demand - prediction, 2)))").first()[0]
    assert rmse == pytest.approx(result.best_rmse)


def test_saved_model_scores_each_request_once_without_sales_history(
    spark, awkward_dir, tmp_path
):
    horizon.train_forecast_model(spark, awkward_dir, f"{tmp_path}/model", FAST_BOOSTING)
    shutil.copytree(tmp_path / "model", tmp_path / "shipped")
    tables = {
        name: rows for name, rows in EDGE_CASE_TABLES.items() if name != "weekly_sales"
    }
    no_sales_dir = write_tables(tmp_path / "in", **tables)
    forecasts = collect_rows(
        horizon.score_requests(spark, no_sales_dir, f"{tmp_path}/shipped")
    )

    assert_same_rows(
        [row[:-1] for row in forecasts], EDGE_CASE_TABLES["forecast_requests"]
    )
    predictions_by_key = defaultdict(set)
    for _, *ids, prediction in forecasts:
        assert prediction == round(prediction, 1)
        predictions_by_key[tuple(ids)].add(prediction)
    assert all(len(predictions) == 1 for predictions in predictions_by_key.values())


def test_forecasts_are_consistent_with_baseline(spark, medium_dir):
    forecasts = dict(
        collect_rows(
            horizon.horizon_forecast(spark, medium_dir).select(
                "request_id", "prediction"
            )
        )
    )
    baseline = {
        row[0]: row[2]
        for row in fetch_sql_rows(medium_dir, load_sql_query("mean_cascade_forecast"))
    }
    model_predictions, baseline_predictions = np.array(
        [(forecasts[key], baseline[key]) for key in baseline]
    ).T
    assert np.corrcoef(model_predictions, baseline_predictions)[0, 1] > 0.5
    assert model_predictions.mean() == pytest.approx(
        baseline_predictions.mean(), rel=0.15
    )
