"""Exactly-once ingestion of sales files, feed messages and client rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.plans.prepare.dimensions import with_client_type
from shelfcast.sources.deliveries import sales_deliveries
from shelfcast.sources.incremental import UpsertTable
from shelfcast.streaming.job import StreamJob

LATE_THRESHOLD_HOURS = 24


class SalesFileIngestionJob(StreamJob):
    """Ingest sales CSV files from `read_text_stream` and quarantine invalid lines."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self.deliveries = sales_deliveries(self.outputs)

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        """Load the micro-batch's files. Files that are already loaded are skipped on replay."""
        self.deliveries.load_blocks(batch_df)

    def result(self) -> DataFrame:
        """Return the accepted row count and total demand for each file and week."""
        return (
            self.deliveries.accepted()
            .groupBy("file_name", "week")
            .agg(F.count("*").alias("n_rows"), F.sum("demand").alias("total_demand"))
        )


class FeedIngestionJob(StreamJob):
    """Ingest and deduplicate the correction feed, however late messages or their duplicates arrive."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        table = self.outputs.table("feed_messages")
        self.messages = UpsertTable(
            table, "message_id", ["message_id"], highest_wins=False
        )

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        """Insert new messages. A duplicate never overwrites the stored message."""
        self.messages.merge(batch_df)

    def result(self) -> DataFrame:
        """Return the counts of messages, cancellations and late arrivals by send date."""
        late_condition = (
            f"received_at > sent_at + INTERVAL {LATE_THRESHOLD_HOURS} HOURS"
        )
        return (
            self.messages.read()
            .groupBy(F.expr("date(sent_at) AS sent_on"))
            .agg(
                F.expr("count(*) AS n_messages"),
                F.expr("count_if(cancelled) AS n_cancelled"),
                F.expr(f"count_if({late_condition}) AS n_late"),
            )
        )


class ClientDimensionUpdateJob(StreamJob):
    """Maintain the classified client dimension from rows that may arrive out of order."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        table = self.outputs.table("streamed_clients")
        self._clients = UpsertTable(table, "client_id", ["row_id"], highest_wins=False)

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        """Upsert the micro-batch: a row replaces the stored one only if its `row_id` is lower."""
        self._clients.merge(
            with_client_type(batch_df.select("client_id", "row_id", "client_name"))
        )

    def result(self) -> DataFrame:
        """Return the row with the lowest `row_id` for each client, including its client type."""
        return self._clients.read()
