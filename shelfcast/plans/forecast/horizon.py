"""Demand forecasting for future weeks, with separate training and scoring jobs that share a model directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numbers import round_to_tenth
from shelfcast.operators.boosting import Boosting
from shelfcast.plans.forecast.model import (
    FORECASTING,
    MODEL_FOLDER,
    DemandModel,
    TrainingSet,
    build_history_cells,
)
from shelfcast.plans.prepare.dimensions import Lookups, build_products, enrich_sales
from shelfcast.session import create_local_dataframe
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.stored import Outputs


def scoring_lookups(inputs: Inputs) -> Lookups:
    """Return the dimensions deduplicated by id, so that each request gets exactly one forecast.

    For a duplicated product or depot id, the name or state that sorts first is kept.
    """
    products = inputs.product_list.groupBy("product_id").agg(
        F.expr("min(product_name) product_name")
    )
    depots = inputs.depots.groupBy("depot_id").agg(F.expr("min(state) AS state"))
    return replace(
        Lookups.build(inputs), products=build_products(products), depots=depots
    )


def forecast(requests: DataFrame, lookups: Lookups, model: DemandModel) -> DataFrame:
    """Add a `prediction`, rounded to one decimal, to every request, including those with unseen or null ids."""
    scored = model.score(lookups.enrich(requests, row_key="request_id"))
    return scored.select(
        *requests.columns, round_to_tenth(F.col("prediction")).alias("prediction")
    )


def train_forecast_model(
    spark: SparkSession, data_dir: str, model_dir: str, settings: Boosting = FORECASTING
) -> DataFrame:
    """Train a forecasting model on the full history and save it with its imputation means and category encodings.

    Returns a one-row summary of the training data: labelled row count, cell count and mean demand.
    """
    training = TrainingSet.for_forecasts(
        build_history_cells(enrich_sales(Inputs(spark, data_dir)))
    )
    training.fit(settings).save(spark, model_dir)
    summary = (training.totals.n_rows, training.totals.n_cells, training.totals.mean)
    return create_local_dataframe(
        spark, [summary], "n_rows bigint, n_cells bigint, mean_demand double"
    )


def score_requests(
    spark: SparkSession, data_dir: str, model_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score all requests with a saved model and write the forecasts partitioned by week. Does not read sales."""
    inputs = Inputs(spark, data_dir)
    model = DemandModel.load(spark, model_dir)
    forecasts = forecast(inputs.requests, scoring_lookups(inputs), model)
    return Outputs(spark, out_dir).publish(
        "forecasts", forecasts, partition_by=["week"]
    )


def horizon_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Boosting = FORECASTING,
) -> DataFrame:
    """Train on the sales history, then score the requests for future weeks."""
    outputs = Outputs(spark, out_dir)
    train_forecast_model(spark, data_dir, outputs.path(MODEL_FOLDER), settings)
    return score_requests(spark, data_dir, outputs.path(MODEL_FOLDER), outputs.folder)
