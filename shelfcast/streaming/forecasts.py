"""Streaming jobs that score forecast requests and track estimate error."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.plans.forecast.estimates import filter_finite_estimates
from shelfcast.plans.forecast.horizon import forecast, scoring_lookups
from shelfcast.plans.forecast.model import DemandModel
from shelfcast.sources.incremental import UpsertTable, RunningTotals
from shelfcast.sources.inputs import Inputs
from shelfcast.streaming.job import StreamJob
from shelfcast.workspace import materialize


class RequestScoringJob(StreamJob):
    """Score a stream of forecast requests with a saved model and the lookups in `data_dir`."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        model_dir: str,
        out_dir: str | None = None,
    ):
        super().__init__(spark, out_dir)
        lookups = scoring_lookups(Inputs(spark, data_dir))
        clients_df = materialize(lookups.clients.select("client_id", "client_type"))
        self._lookups = replace(lookups, clients=clients_df)
        self._model = DemandModel.load(spark, model_dir)
        self._forecasts = self.outputs.table("streamed_forecasts")

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        """Append the micro-batch's forecasts unless they have already been written."""
        if not self._forecasts.parts(batch_label):
            self._forecasts.write(
                forecast(batch_df, self._lookups, self._model), ["week"], batch_label
            )

    def result(self) -> DataFrame:
        """Return one forecast for each request processed so far."""
        columns = ("request_id", "week", "client_id", "product_id", "prediction")
        return self._forecasts.read().select(*columns)


def union_sales_and_estimates(
    sales_df: DataFrame, estimates_df: DataFrame
) -> DataFrame:
    """Union the two streams for `EstimateErrorJob`, dropping null demand and non-finite estimates."""
    valid_sales_df = sales_df.filter("demand IS NOT NULL").select(
        "row_id", "week", "depot_id", "demand"
    )
    return valid_sales_df.unionByName(
        filter_finite_estimates(estimates_df).select("row_id", "estimate"),
        allowMissingColumns=True,
    )


class EstimateErrorJob(StreamJob):
    """Track estimate error by week and depot as sales and estimates arrive independently.

    A row may stay unmatched indefinitely, and half of the sales never get an estimate. A
    stream-stream join would hold them all in executor state, so this job buffers unmatched rows in
    a keyed table and removes them once they are matched.
    """

    KEYS = ("week", "depot_id")

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        buffer_table = self.outputs.table("waiting_rows")
        self.waiting = UpsertTable(
            buffer_table, "row_id", ["paired"], highest_wins=True, retired="paired"
        )
        self._totals = RunningTotals(self.outputs.table("estimate_error"), self.KEYS)

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        """Add newly matched pairs to the running totals, and only then remove them from the buffer."""
        combined_df, buffered_df = batch_df.withColumn(
            "waited", F.lit(False)
        ), self.waiting.rows_for(batch_df)
        if buffered_df is not None:
            combined_df = combined_df.unionByName(
                buffered_df.drop("paired").withColumn("waited", F.lit(True))
            )
        agg_exprs = (
            F.max(name).alias(name) for name in combined_df.columns if name != "row_id"
        )
        is_paired = F.expr("demand IS NOT NULL AND estimate IS NOT NULL")
        merged_df = materialize(
            combined_df.groupBy("row_id")
            .agg(*agg_exprs)
            .withColumn("paired", is_paired)
        )
        metric_exprs = (
            "1L AS n_rows",
            "demand",
            "estimate",
            "pow(demand - estimate, 2) AS squared_error",
        )
        self._totals.add(
            merged_df.filter("paired").selectExpr(*self.KEYS, *metric_exprs),
            batch_label,
        )
        self.waiting.merge(merged_df.filter("waited OR NOT paired").drop("waited"))

    def result(self) -> DataFrame:
        """Return the mean demand, mean estimate and RMSE of matched pairs by week and depot."""
        return self._totals.read().selectExpr(
            *self.KEYS,
            "n_rows",
            "demand / n_rows AS mean_demand",
            "estimate / n_rows AS mean_estimate",
            "sqrt(squared_error / n_rows) AS rmse",
        )
