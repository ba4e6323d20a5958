"""Apply the change feed of late sales, restated returns and cancellations.

Each message contains a full sale record. For each sale, the most recently sent message wins, with ties
broken by the highest message id. Any message takes precedence over the original row.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.incremental import UpsertTable, RunningTotals
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.stored import Outputs

FEED_BATCHES = 3
MESSAGE_ORDER = ("sent_at", "message_id")


class SalesHistory:
    """The stored sales table, partitioned by `row_id` range and by week.

    Cancelled sales are soft-deleted so that an older message cannot reinsert them.
    """

    def __init__(self, outputs: Outputs, table_name: str = "sales_history"):
        self.table = UpsertTable(
            outputs.table(table_name),
            "row_id",
            MESSAGE_ORDER,
            highest_wins=True,
            partition_by=["week"],
        )

    def start_from(self, sales: DataFrame) -> None:
        """Initialise the history from the original sales, unless it already exists."""
        null_message_columns = (
            "NULL::timestamp_ntz AS sent_at",
            "NULL::bigint AS message_id",
        )
        self.table.start_from(
            sales.selectExpr("*", *null_message_columns, "false AS cancelled")
        )

    def merge(self, messages: DataFrame, mark: list | None = None) -> None:
        """Apply one batch of messages as inserts, updates and deletes. Replaying a batch is idempotent."""
        self.table.merge(messages.select(*self.table.first_base().columns), mark)

    def catch_up(
        self,
        feed: DataFrame,
        n_batches: int,
        after_batch: Callable[[], None] = lambda: None,
    ) -> None:
        """Merge, in batches, the messages that have arrived since the last call.

        The mark holds a watermark (the latest merged arrival time) plus the count and checksum of the messages
        up to it. If either has changed, the feed was backfilled and is merged again in full.
        """
        watermark, *stored_stats = self.table.mark() or (None, 0, None)
        up_to_watermark = (
            f"received_at <= TIMESTAMP_NTZ '{watermark}'" if watermark else "false"
        )
        aggregates = ("count(*)", "sum(hash(message_id))")
        feed_stats = feed.selectExpr(
            *(f"{agg} FILTER (WHERE {up_to_watermark})" for agg in aggregates),
            "string(max(received_at))",
            *aggregates,
        ).first()
        batches = split_by_arrival_time(
            (
                feed.filter(f"NOT ({up_to_watermark})")
                if list(feed_stats[:2]) == stored_stats
                else feed
            ),
            n_batches,
        )
        for batch in batches:
            self.merge(batch, list(feed_stats[2:]) if batch is batches[-1] else None)
            after_batch()

    def read(self) -> DataFrame:
        """Return the current sales, excluding cancelled ones."""
        return (
            self.table.read().filter("NOT cancelled").drop("cancelled", *MESSAGE_ORDER)
        )


class WeeklySummary:
    """Demand per week and product, maintained incrementally from a `SalesHistory`."""

    KEYS = ("week", "product_id")

    def __init__(self, outputs: Outputs, history: SalesHistory):
        self._totals = RunningTotals(outputs.table("weekly_summary"), self.KEYS)
        self._history = history.table

    def refresh(self) -> None:
        """Apply each unprocessed history merge as a delta: subtract the replaced rows and add the new ones."""
        applied_labels = self._totals.labels()
        if not applied_labels:
            self._totals.add(
                self._contribution(self._history.first_base(), 1), "history"
            )
        for merge in self._history.merges():
            label = f"merge{merge.number}"
            if label not in applied_labels:
                before, after = self._history.changed_by(merge)
                delta = self._contribution(before, -1).unionByName(
                    self._contribution(after, 1)
                )
                self._totals.add(delta, label)

    def read(self) -> DataFrame:
        """Return `n_rows`, `total_demand` and `mean_demand` for each week and product with sales."""
        return self._totals.read().selectExpr(
            *self.KEYS,
            "n_rows",
            "if(n_known > 0, total, NULL) AS total_demand",
            "try_divide(total, n_known) AS mean_demand",
        )

    def _contribution(self, sales: DataFrame, sign: int) -> DataFrame:
        return sales.filter("NOT cancelled").selectExpr(
            *self.KEYS,
            f"{sign}L AS n_rows",
            f"nvl2(demand, {sign}L, 0) AS n_known",
            f"{sign}L * coalesce(demand, 0) AS total",
        )


def split_by_arrival_time(feed: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a backlog of messages into equal intervals of arrival time, earliest first."""
    min_time, max_time = feed.selectExpr("min(received_at)", "max(received_at)").first()
    if min_time is None:
        return []
    start_times = [
        min_time + (max_time - min_time) * i / n_batches for i in range(n_batches)
    ]
    lower_bounds = [
        F.expr(f"received_at >= TIMESTAMP_NTZ '{start}'") for start in start_times
    ]
    upper_bounds = [~next_lower for next_lower in lower_bounds[1:]] + [F.lit(True)]
    return [
        feed.filter(lower & upper)
        for lower, upper in zip(lower_bounds, upper_bounds, strict=True)
    ]


def sales_feed_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = FEED_BATCHES,
) -> DataFrame:
    """Initialise the sales history if needed, merge the new messages into it and return it."""
    inputs = Inputs(spark, data_dir)
    history = SalesHistory(Outputs(spark, out_dir))
    history.start_from(inputs.sales)
    history.catch_up(inputs.read("sales_feed"), n_batches)
    return history.read()


def weekly_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = FEED_BATCHES,
) -> DataFrame:
    """Update the stored weekly product totals incrementally from the feed, without a full recompute."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    history = SalesHistory(outputs, "summarised_sales")
    history.start_from(inputs.sales.select("row_id", *WeeklySummary.KEYS, "demand"))
    summary = WeeklySummary(outputs, history)
    summary.refresh()
    history.catch_up(inputs.read("sales_feed"), n_batches, summary.refresh)
    return summary.read()
