"""Replenishment planning: the units each shop needs of each product to keep stockouts rare.

Stocking the predicted demand covers only about half of all weeks. The additional safety stock is
calibrated on the historical residuals of the lagged demand model, segmented by predicted demand
and by the amount of history behind the prediction.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.operators.stacking import union_tables
from shelfcast.plans.forecast.lagged import Blend, build_history_features
from shelfcast.session import run_concurrently
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.stored import Outputs

SERVICE_LEVEL = 0.9

# Available history: unseen product (-1), unseen pair (0), or a pair with 1 (1), 2 to 3 (2) or more (3) prior sales.
HISTORY_CLASS = "if(product_rows = 0, -1, least(int(log2(2 * pair_rows + 1)), 3))"

# Residual histogram bin width on the asinh scale: an absolute width near zero and a relative width in the tails.
BIN_WIDTH = 0.005

# A class gets its own margin only if at least this many of its sales are expected on each side of the quantile.
MIN_TAIL_ROWS = 20


@dataclass(frozen=True)
class StockRule:
    """A demand model with safety stock `margins` per calibration class, in multiples of the error scale."""

    blend: Blend
    margins: Mapping[str, float]

    @classmethod
    def fit(cls, features_df: DataFrame, service_level: float) -> "StockRule":
        """Fit the demand model and find each class's smallest margin that covers `service_level` of its sales.

        Uses all sales without sampling. Only per-class histograms are shuffled.
        """
        if not 0 < service_level < 1:
            raise ValueError("The service level lies between 0 and 1")
        blend = Blend.fit(features_df)
        prediction = F.col("prediction")
        scaled_residual = (F.col("demand") - prediction) / _error_scale(prediction)
        bins = features_df.withColumn("prediction", blend.prediction()).select(
            _calibration_classes(prediction).alias("classes"),
            F.floor(F.asinh(scaled_residual) / BIN_WIDTH).alias("bin"),
        )
        histogram = (
            bins.groupBy("classes", "bin")
            .count()
            .select(F.explode("classes").alias("class"), "bin", "count")
        )
        class_window = Window.partitionBy("class")
        cumulative = histogram.withColumns(
            {
                "n_rows": F.sum("count").over(class_window),
                "n_covered": F.sum("count").over(class_window.orderBy("bin")),
            }
        )
        is_eligible = (
            F.col("n_rows") * min(service_level, 1 - service_level) >= MIN_TAIL_ROWS
        ) | (F.col("class") == "all")
        covering_bins = cumulative.filter(
            is_eligible & (F.col("n_covered") >= service_level * F.col("n_rows"))
        )
        return cls(
            blend,
            dict(
                covering_bins.groupBy("class")
                .agg(F.sinh((F.min("bin") + 1) * BIN_WIDTH))
                .collect()
            ),
        )

    def plan(self, features_df: DataFrame) -> DataFrame:
        """Add the `units` to stock for each row with lag features. The value is never null or negative."""
        prediction = F.col("prediction")
        margins = F.create_map(
            *(F.lit(x) for item in {"all": 0.0, **self.margins}.items() for x in item)
        )
        margin = F.array_compact(
            F.transform(_calibration_classes(prediction), lambda name: margins[name])
        )[0]
        units = F.greatest(
            F.floor(prediction + margin * _error_scale(prediction)), F.lit(0)
        )
        return features_df.withColumn("prediction", self.blend.prediction()).withColumn(
            "units", units
        )


def _error_scale(prediction: Column) -> Column:
    return F.sqrt(1 + prediction)


def _calibration_classes(prediction: Column) -> Column:
    """Return a row's calibration classes, most specific first.

    Predictions are bucketed in steps of 0.5 on a log2 scale, so there are at most a few hundred classes.
    """
    history_class = F.expr(HISTORY_CLASS).cast("string")
    return F.array(
        F.concat_ws("/", history_class, F.floor(2 * F.log2(1 + prediction))),
        history_class,
        F.lit("all"),
    )


def shelf_replenishment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service_level: float = SERVICE_LEVEL,
) -> DataFrame:
    """Plan the minimum stock that covers each request's demand with probability `service_level`.

    The rule is also backtested with the latest week held out. Writes the backtest's coverage, shortage
    and surplus, and the plan partitioned by week. Returns the backtest rows and the planned
    requests.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    history, features_df, latest_week = build_history_features(inputs.sales)
    train_dfs = (features_df.filter(F.col("week") < latest_week), features_df)
    backtest_rule, final_rule = run_concurrently(
        spark, [partial(StockRule.fit, df, service_level) for df in train_dfs]
    )

    backtest = backtest_rule.plan(features_df.filter(F.col("week") == latest_week))
    service_metrics = backtest.groupBy(
        "week", F.lit(service_level).alias("service_level")
    ).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("avg(int(units >= demand)) AS covered_share"),
        F.expr("sum(greatest(demand - units, 0)) AS units_short"),
        F.expr("sum(greatest(units - demand, 0)) AS units_left_over"),
    )
    outputs.publish("shelf_service", service_metrics)
    planned = final_rule.plan(history.describe(inputs.requests, "request_id")).select(
        *inputs.requests.columns, "units"
    )
    plan = outputs.publish("shelf_plan", planned, partition_by=["week"])
    sources = {
        "backtest": backtest.selectExpr(
            "row_id AS source_id", "week", "demand", "units"
        ),
        "request": plan.selectExpr(
            "request_id AS source_id", "week", "NULL::int AS demand", "units"
        ),
    }
    return union_tables(sources, "source")
