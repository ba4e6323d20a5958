"""Streaming jobs that incrementally aggregate demand from sales."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.joins import lookup_join
from shelfcast.plans.prepare.dimensions import build_clients
from shelfcast.plans.reports.shares import add_state
from shelfcast.sources.incremental import RunningTotals
from shelfcast.streaming.job import StreamJob
from shelfcast.workspace import materialize


class WeeklyDemandJob(StreamJob):
    """Incrementally aggregate total and mean demand by week."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self._totals = RunningTotals(self.outputs.table("weekly_demand"), ["week"])

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        """Add the micro-batch's sales to the running totals."""
        metric_exprs = (
            "1L AS n_rows",
            "nvl2(demand, 1L, 0) AS n_known",
            "demand AS total_demand",
        )
        self._totals.add(batch_df.selectExpr("week", *metric_exprs), batch_label)

    def result(self) -> DataFrame:
        """Return the row count, total demand and mean demand for each week."""
        mean_expr = "try_divide(total_demand, n_known) AS mean_demand"
        return self._totals.read().selectExpr(
            "week", "n_rows", "total_demand", mean_expr
        )


class SegmentDemandJob(StreamJob):
    """Incrementally aggregate demand by week, state and client type. Lookups are read once, at startup."""

    KEYS = ("week", "state", "client_type")

    def __init__(
        self,
        spark: SparkSession,
        client_list: DataFrame,
        depots: DataFrame,
        out_dir: str | None = None,
    ):
        super().__init__(spark, out_dir)
        self._clients = materialize(
            build_clients(client_list).select("client_id", "client_type")
        )
        self._depots = depots
        self._totals = RunningTotals(self.outputs.table("segment_demand"), self.KEYS)

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        """Enrich the micro-batch with client type and state, and add it to the running totals."""
        joined_df = lookup_join(
            batch_df, self._clients, ["client_id"], spread_by="row_id"
        )
        enriched_df = add_state(joined_df, self._depots)
        self._totals.add(
            enriched_df.selectExpr(*self.KEYS, "1L AS n_rows", "demand total_demand"),
            batch_label,
        )

    def result(self) -> DataFrame:
        """Return the row count and total demand for each week, state and client type."""
        return self._totals.read()
