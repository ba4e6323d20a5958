"""Fit the demand model on the full history and tune its hyperparameters.

All errors here are training errors, which show how well the features explain the history.
For out-of-sample error, see `backtests`.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.boosting import Boosting
from shelfcast.operators.cells import cell_totals, roll_up_cells
from shelfcast.operators.metrics import with_residuals
from shelfcast.operators.ranking import category_rank, descending_order
from shelfcast.plans.forecast.model import (
    DEEP,
    DEEPEST,
    MEDIUM,
    MODEL_FOLDER,
    SHALLOW,
    DemandModel,
    TrainingSet,
    build_history_cells,
    publish_fit,
)
from shelfcast.plans.prepare.dimensions import enrich_sales
from shelfcast.plans.prepare.features import ATTRIBUTES, fit_weight_means, impute
from shelfcast.session import run_concurrently, create_local_dataframe
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.stored import Outputs
from shelfcast.workspace import materialize

# Prefer a simpler model if its RMSE is within this relative tolerance of the best.
RMSE_TOLERANCE = 0.01


def _build_full_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet.for_history(
        build_history_cells(enrich_sales(Inputs(spark, data_dir)))
    )


def _fit_candidates(
    spark: SparkSession, training: TrainingSet, candidates: Sequence[Boosting]
) -> list[tuple[DemandModel, list[float]]]:
    """Fit the candidates concurrently and return each model with its RSS per boosting round.

    If candidates differ only in `n_rounds`, the largest is fitted and truncated to obtain the others.
    """

    def fit(settings: Boosting) -> tuple[DemandModel, list[float]]:
        model = training.fit(settings)
        return model, model.trees.rss_by_round(training.examples)

    settings_to_fit = {
        candidate.per_tree(): candidate
        for candidate in sorted(candidates, key=lambda c: c.n_rounds)
    }
    fits = run_concurrently(
        spark, [partial(fit, settings) for settings in settings_to_fit.values()]
    )
    fits_by_tree_params = dict(zip(settings_to_fit, fits, strict=True))
    results = []
    for settings in candidates:
        model, rss_by_round = fits_by_tree_params[settings.per_tree()]
        truncated_model = replace(
            model.first_rounds(settings.n_rounds), settings=settings
        )
        results.append((truncated_model, rss_by_round[: settings.n_rounds]))
    return results


def demand_model_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Boosting = DEEP,
) -> DataFrame:
    """Train the demand model on the full history, save it, then reload it and score every sale."""
    enriched = enrich_sales(Inputs(spark, data_dir), reused=True)
    outputs = Outputs(spark, out_dir)
    training = TrainingSet.for_history(build_history_cells(enriched))
    model = training.fit(settings)
    model_dir = outputs.path(MODEL_FOLDER)
    run_concurrently(
        spark,
        [
            partial(model.save, spark, model_dir),
            partial(publish_fit, training, model, outputs),
        ],
    )
    scored = with_residuals(
        DemandModel.load(spark, model_dir).score(enriched), "demand", "prediction"
    )
    return scored.select("row_id", "week", "demand", "prediction", "residual")


def model_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    candidates: Sequence[Boosting] = (SHALLOW, MEDIUM, DEEP, DEEPEST),
) -> DataFrame:
    """Compare increasingly complex models and save the simplest within `RMSE_TOLERANCE` of the best."""
    training = _build_full_training_set(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    totals = training.totals
    fits = _fit_candidates(spark, training, candidates)
    final_rss = [rss_by_round[-1] for _, rss_by_round in fits]
    rmse_threshold = totals.rmse(min(final_rss)) * (1 + RMSE_TOLERANCE)
    selected_index = next(
        index
        for index, rss in enumerate(final_rss)
        if totals.rmse(rss) <= rmse_threshold
    )
    fits[selected_index][0].save(spark, outputs.path(MODEL_FOLDER))
    rows = [
        (
            index + 1,
            settings.max_depth,
            settings.n_rounds,
            totals.n_rows,
            totals.tss,
            rss,
            totals.rmse(rss),
            totals.r2(rss),
            index == selected_index,
        )
        for index, (settings, rss) in enumerate(zip(candidates, final_rss, strict=True))
    ]
    schema = (
        "model_no int, max_depth int, n_rounds int, n_rows bigint, tss double, rss double, "
        "rmse double, r2 double, kept boolean"
    )
    return outputs.publish(
        "model_comparison", create_local_dataframe(spark, rows, schema)
    )


def training_log(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[Boosting] = (SHALLOW, MEDIUM),
) -> DataFrame:
    """Report training RMSE per boosting round for each candidate (shallow models by default)."""
    training = _build_full_training_set(spark, data_dir)
    totals = training.totals
    rows = [
        (
            model.settings.max_depth,
            round_no,
            totals.n_rows,
            totals.rmse(totals.tss),
            totals.rmse(rss),
        )
        for model, rss_by_round in _fit_candidates(spark, training, candidates)
        for round_no, rss in enumerate(rss_by_round, start=1)
    ]
    schema = "max_depth int, round_no int, n_rows bigint, baseline_rmse double, train_rmse double"
    return create_local_dataframe(spark, rows, schema)


def feature_importance(
    spark: SparkSession, data_dir: str, settings: Boosting = MEDIUM
) -> DataFrame:
    """Rank the seven features by their share of the model's total split gain."""
    training = _build_full_training_set(spark, data_dir)
    model, n_values = run_concurrently(
        spark, [partial(training.fit, settings), training.examples.value_counts]
    )
    rows = zip(ATTRIBUTES, n_values, model.trees.importances(), strict=True)
    importances = create_local_dataframe(
        spark, rows, "feature string, n_values bigint, importance double"
    )
    return importances.withColumn(
        "rank_no", category_rank(descending_order("importance", "feature"))
    )


def feature_error_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lower bound on training error for any model that uses the seven features.

    Sales with identical features get identical predictions, so their within-group variance is
    irreducible error, regardless of tree depth.
    """
    cells = build_history_cells(enrich_sales(Inputs(spark, data_dir)))
    imputed = impute(cells, materialize(fit_weight_means(cells)))
    totals = cell_totals(roll_up_cells(imputed, ATTRIBUTES))
    floor_rss = totals.within_cells
    return create_local_dataframe(
        spark,
        [
            (
                totals.n_rows,
                totals.n_cells,
                totals.tss,
                floor_rss,
                totals.rmse(floor_rss),
                totals.r2(floor_rss),
            )
        ],
        "n_rows bigint, n_groups bigint, tss double, floor_rss double, floor_rmse double, "
        "best_r2 double",
    )
