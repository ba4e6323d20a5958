"""Baseline forecasts and comparisons that use only the ID columns, which the tree model excludes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.cascade import with_fallback_mean, with_seen_flags
from shelfcast.operators.effects import fit_additive_effects
from shelfcast.operators.joins import null_safe_join
from shelfcast.operators.metrics import rmse
from shelfcast.operators.ranking import category_share
from shelfcast.plans.prepare.dimensions import Lookups
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.stored import Outputs

# Grouping keys for looking up a request's sales history, in fallback order.
HISTORY_LEVELS = {
    "pair": ("client_id", "product_id"),
    "product": ("product_id",),
    "client": ("client_id",),
}

EFFECT_SWEEPS = 10


def baseline_forecast(
    requests: DataFrame, sales: DataFrame, row_key: str = "request_id"
) -> DataFrame:
    """Add `prediction`, the mean demand at the first matching history level, and that level as `basis`."""
    return with_fallback_mean(requests, sales, "demand", HISTORY_LEVELS, row_key)


def mean_cascade_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast upcoming weeks from historical group means, as a baseline for model comparison."""
    inputs = Inputs(spark, data_dir)
    forecast = baseline_forecast(inputs.requests, inputs.sales)
    return forecast.select("request_id", "week", "prediction", "basis")


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest week from the means of earlier weeks, and report the error per `basis`.

    `rmsle` compares log(1 + units), with negative units clipped to zero, so outliers do not dominate.
    Uses the same rows as `holdout_backtest`: duplicate product or depot keys fan out in the join.
    """
    inputs = Inputs(spark, data_dir)
    labelled = inputs.sales.filter("demand IS NOT NULL")
    sales = (
        Lookups.build(inputs).add_product_and_state(labelled).select(*labelled.columns)
    )
    test_week = sales.select(F.max("week")).first()[0]
    test_sales = sales.filter(F.col("week") == test_week)
    train_sales = sales.filter(F.col("week") < test_week)
    scored = baseline_forecast(test_sales, train_sales, row_key="row_id").withColumns(
        {
            f"log_{column}": F.expr(f"log1p(greatest({column}, 0))")
            for column in ("demand", "prediction")
        }
    )
    return scored.groupBy(F.col("week").alias("test_week"), "basis").agg(
        F.count("*").alias("n_rows"),
        F.expr("avg(prediction - demand) AS bias"),
        rmse("demand", "prediction").alias("rmse"),
        rmse("log_demand", "log_prediction").alias("rmsle"),
    )


def stock_plan(forecast: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate a forecast by week, depot and product, and join the latest week's actual demand."""
    forecast_totals = forecast.groupBy("week", "depot_id", "product_id").agg(
        F.expr("count(*) AS n_requests"),
        F.expr("sum(greatest(prediction, 0)) AS planned_units"),
    )
    latest_demand = (
        sales.filter(F.col("week") == sales.select(F.max("week")).scalar())
        .groupBy("depot_id", "product_id")
        .agg(F.sum("demand").alias("last_week_demand"))
    )
    return null_safe_join(
        forecast_totals, latest_demand, ["depot_id", "product_id"]
    ).fillna({"last_week_demand": 0})


def depot_stock_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the stock required per depot and product for the baseline forecast, partitioned by week."""
    inputs = Inputs(spark, data_dir)
    plan = stock_plan(baseline_forecast(inputs.requests, inputs.sales), inputs.sales)
    return Outputs(spark, out_dir).publish(
        "depot_stock_plan", plan, partition_by=["week"]
    )


def horizon_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly requests by whether the client, product and client-product pair have sales history."""
    inputs = Inputs(spark, data_dir)
    return (
        with_seen_flags(inputs.requests, inputs.sales, HISTORY_LEVELS, "request_id")
        .groupBy("week", "client_seen", "product_seen", "pair_seen")
        .agg(F.count("*").alias("n_requests"))
        .withColumn("pct", category_share("n_requests", within=["week"]))
    )


def id_effects_fit(
    spark: SparkSession, data_dir: str, n_sweeps: int = EFFECT_SWEEPS
) -> DataFrame:
    """Fit additive product, client and week effects on demand, each controlling for the others.

    A product's raw mean is inflated if high-volume clients buy it; `adjusted_mean` corrects for this.
    """
    factors = ("product_id", "client_id", "week")
    return fit_additive_effects(
        Inputs(spark, data_dir).sales, "demand", factors, n_sweeps
    )
