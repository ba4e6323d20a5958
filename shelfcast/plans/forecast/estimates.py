"""Evaluate external predictions: the delivery staff's demand estimates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numbers import finite_or_null, round_to_tenth
from shelfcast.operators.metrics import (
    compare_means,
    regression_metrics,
    with_residuals,
)
from shelfcast.plans.prepare.dimensions import Lookups
from shelfcast.plans.reports.shares import add_state
from shelfcast.sources.inputs import Inputs


def filter_finite_estimates(estimates: DataFrame) -> DataFrame:
    """Drop rows whose `estimate` is null, NaN or infinite."""
    return estimates.filter(finite_or_null(F.col("estimate")).isNotNull())


def estimated_sales(inputs: Inputs) -> DataFrame:
    """Read sales with non-null demand and a finite `estimate`. The join key is unique, so has no skew."""
    estimates = filter_finite_estimates(inputs.read("staff_estimates"))
    return inputs.sales.filter("demand IS NOT NULL").join(estimates, "row_id")


def estimate_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's demand, rounded estimate, residual and squared residual."""
    inputs = Inputs(spark, data_dir)
    sales_with_estimates = inputs.sales.join(
        filter_finite_estimates(inputs.read("staff_estimates")), "row_id", "left"
    )
    prediction = round_to_tenth(F.col("estimate")).alias("prediction")
    return with_residuals(sales_with_estimates, "demand", "estimate").select(
        "row_id", "week", "demand", prediction, "residual", "squared_residual"
    )


def estimate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the estimates against actual demand using sums of squares, R squared and RMSE."""
    sales_with_estimates = estimated_sales(Inputs(spark, data_dir))
    return regression_metrics(sales_with_estimates, "demand", "estimate").drop(
        "mean_estimate"
    )


def weekly_actual_vs_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean demand with the mean rounded estimate for each week."""
    return compare_means(
        estimated_sales(Inputs(spark, data_dir)), "demand", "estimate", ["week"]
    )


def estimate_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the magnitude and direction of estimate error by state and client type."""
    inputs = Inputs(spark, data_dir)
    enriched = add_state(
        Lookups.build(inputs).add_client(estimated_sales(inputs)), inputs.depots
    )
    segment_metrics = regression_metrics(
        enriched, "demand", "estimate", by=["state", "client_type"]
    )
    return segment_metrics.select(
        "state", "client_type", "n_rows", "mean_demand", "mean_estimate", "rmse", "r2"
    )
