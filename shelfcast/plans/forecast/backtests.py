"""Backtests that measure forecast error on holdout weeks.

Weight imputation means, category encodings and trees are all fitted on earlier weeks only, to
prevent data leakage from the test week.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.boosting import Boosting, Examples, make_incremental_fitter
from shelfcast.operators.cells import squared_error
from shelfcast.operators.metrics import rmse
from shelfcast.plans.forecast.estimates import estimated_sales
from shelfcast.plans.forecast.model import (
    FORECASTING,
    MEDIUM,
    MODEL_FOLDER,
    DemandModel,
    TrainingSet,
    rmse_by_round,
    build_history_cells,
)
from shelfcast.plans.prepare.dimensions import Lookups
from shelfcast.plans.prepare.history import sample_sales
from shelfcast.session import run_concurrently, create_local_dataframe
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.stored import Outputs

BACKTEST_WEEKS = 2
EARLY_STOPPING = Boosting(max_depth=4, n_rounds=200)
EARLY_STOPPING_ROUNDS = 10

TRIAL_SCHEMA = "n_train bigint, n_test bigint, baseline_rmse double, model_rmse double"


@dataclass(frozen=True)
class DatedHistory:
    """Sales with non-null week and demand, aggregated to cells."""

    cells: DataFrame

    @classmethod
    def of(cls, sales: DataFrame, lookups: Lookups) -> "DatedHistory":
        """Aggregate the sales to cells once, for reuse by every train/test split."""
        valid_sales = sales.filter("week IS NOT NULL AND demand IS NOT NULL")
        return cls(build_history_cells(lookups.enrich(valid_sales)))

    def test_weeks(self, n_weeks: int) -> list[int]:
        """Return up to `n_weeks` latest weeks that have an earlier week to train on, ascending."""
        latest_weeks = (
            self.cells.select("week")
            .distinct()
            .orderBy(F.desc("week"))
            .take(n_weeks + 1)
        )
        return sorted(row.week for row in latest_weeks)[1:]

    def latest_test_week(self) -> int:
        """Return the latest week, or raise `ValueError` if there is no earlier week."""
        weeks = self.test_weeks(1)
        if not weeks:
            raise ValueError("Holding out a week takes a history of at least two weeks")
        return weeks[0]

    def training_before(self, week: int) -> TrainingSet:
        """Build a forecasting training set from the weeks before `week`."""
        return TrainingSet.for_forecasts(self.cells.filter(F.col("week") < week))

    def of_week(self, week: int) -> DataFrame:
        """Return the cells for `week`."""
        return self.cells.filter(F.col("week") == week)


def run_trial(
    training: TrainingSet, test_cells: DataFrame, settings: Boosting
) -> tuple:
    """Fit and evaluate a model, returning a `TRIAL_SCHEMA` row. The baseline is mean training demand."""
    if not training.totals.n_rows:
        return (
            0,
            test_cells.selectExpr("coalesce(sum(n_known), 0)").first()[0],
            None,
            None,
        )
    predictions = (F.lit(training.totals.mean), F.col("prediction"))
    rmse_exprs = [
        F.sqrt(squared_error(prediction) / F.sum("n_known"))
        for prediction in predictions
    ]
    scored = training.fit(settings).score(test_cells)
    return training.totals.n_rows, *scored.select(F.sum("n_known"), *rmse_exprs).first()


def holdout_backtest(
    spark: SparkSession,
    data_dir: str,
    n_weeks: int = BACKTEST_WEEKS,
    settings: Boosting = FORECASTING,
) -> DataFrame:
    """Forecast each of the latest weeks from the weeks before it, and measure the error."""
    inputs = Inputs(spark, data_dir)
    history = DatedHistory.of(inputs.sales, Lookups.build(inputs))

    def evaluate(week: int) -> tuple:
        return week, *run_trial(
            history.training_before(week), history.of_week(week), settings
        )

    rows = run_concurrently(
        spark, [partial(evaluate, week) for week in history.test_weeks(n_weeks)]
    )
    return create_local_dataframe(spark, rows, f"test_week int, {TRIAL_SCHEMA}")


def sample_vs_full_fit(
    spark: SparkSession, data_dir: str, settings: Boosting = MEDIUM
) -> DataFrame:
    """Compare the latest week's error for models trained on all sales and on the working sample."""
    inputs = Inputs(spark, data_dir)
    lookups = Lookups.build(inputs)
    full_history = DatedHistory.of(inputs.sales, lookups)
    test_week = full_history.cells.select(F.max("week")).first()[0]

    def evaluate(trained_on: str, history: DatedHistory) -> tuple:
        return trained_on, *run_trial(
            history.training_before(test_week),
            full_history.of_week(test_week),
            settings,
        )

    trials = [
        lambda: evaluate("full", full_history),
        lambda: evaluate(
            "sample", DatedHistory.of(sample_sales(inputs.sales), lookups)
        ),
    ]
    return create_local_dataframe(
        spark, run_concurrently(spark, trials), f"trained_on string, {TRIAL_SCHEMA}"
    )


def model_vs_staff(
    spark: SparkSession, data_dir: str, settings: Boosting = FORECASTING
) -> DataFrame:
    """Compare the model with the delivery staff's estimates on the latest week, by client type."""
    inputs = Inputs(spark, data_dir)
    lookups = Lookups.build(inputs)
    history = DatedHistory.of(inputs.sales, lookups)
    test_week = history.latest_test_week()
    training = history.training_before(test_week)
    test_sales = lookups.enrich(
        estimated_sales(inputs).filter(F.col("week") == test_week)
    )
    scored = (
        training.fit(settings)
        .score(test_sales)
        .withColumn("mean", F.lit(training.totals.mean))
    )
    metrics = scored.groupBy("client_type").agg(
        F.count("*").alias("n_rows"),
        rmse("demand", "estimate").alias("staff_rmse"),
        rmse("demand", "mean").alias("baseline_rmse"),
        rmse("demand", "prediction").alias("model_rmse"),
    )
    return metrics.withColumn("model_wins", F.expr("model_rmse < staff_rmse"))


def best_round(errors: list[float], patience: int) -> int:
    """Return the first lowest-error round (1-based), stopping after `patience` non-improving rounds."""
    best_index = 0
    for index, error in enumerate(errors):
        if index - best_index > patience:
            break
        if error < errors[best_index]:
            best_index = index
    return best_index + 1


def early_stopped_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    patience: int = EARLY_STOPPING_ROUNDS,
    settings: Boosting = EARLY_STOPPING,
) -> DataFrame:
    """Train with early stopping, validating on the latest week, and save the best round's model.

    Trees are added incrementally up to the earliest round that could trigger early stopping, then the
    holdout error is re-evaluated. Each tree is fitted once, and none beyond the stopping round.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    history = DatedHistory.of(inputs.sales, Lookups.build(inputs))
    test_week = history.latest_test_week()
    training = history.training_before(test_week)
    holdout = Examples.of(
        training.space.describe(history.of_week(test_week), training.features)
    )
    fit_rounds = make_incremental_fitter(training.examples, settings)
    errors = []
    stop_round = min(1 + patience, settings.n_rounds)
    while len(errors) < stop_round:
        errors = fit_rounds(stop_round).rss_by_round(holdout)
        best_round_no = best_round(errors, patience)
        stop_round = min(best_round_no + patience, settings.n_rounds)
    test_totals = holdout.totals
    best_trees = fit_rounds(best_round_no)
    outputs.publish(
        "holdout_errors", rmse_by_round(spark, test_totals, errors, "holdout_rmse")
    )
    model = DemandModel(
        training.space,
        training.features,
        replace(settings, n_rounds=best_round_no),
        best_trees,
    )
    model.save(spark, outputs.path(MODEL_FOLDER))
    baseline_rss = (
        test_totals.tss
        + test_totals.n_rows * (test_totals.mean - training.totals.mean) ** 2
    )
    return create_local_dataframe(
        spark,
        [
            (
                training.totals.n_rows,
                test_totals.n_rows,
                test_totals.rmse(baseline_rss),
                best_round_no,
                stop_round,
                test_totals.rmse(errors[best_round_no - 1]),
            )
        ],
        "n_train bigint, n_test bigint, baseline_rmse double, best_round int, stop_round int, "
        "best_rmse double",
    )
