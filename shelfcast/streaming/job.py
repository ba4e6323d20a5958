"""Stream readers and the base class that starts and resumes streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from shelfcast.session import create_local_dataframe
from shelfcast.sources.csv_files import read_file_blocks
from shelfcast.sources.inputs import replace_nans_with_null
from shelfcast.sources.schemas import TABLE_SCHEMAS, to_ddl
from shelfcast.sources.stored import NoCommittedWriteError, Outputs
from shelfcast.workspace import scratch_scope


def read_table_stream(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the named input table's schema."""
    columns = TABLE_SCHEMAS[table_name]
    return replace_nans_with_null(
        _create_stream_reader(spark, max_files_per_trigger)
        .schema(to_ddl(columns))
        .parquet(landing_dir),
        columns,
    )


def read_text_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream lines from the text files in a directory. Files must be placed there atomically."""
    return read_file_blocks(
        _create_stream_reader(spark, max_files_per_trigger), landing_dir
    )


def _create_stream_reader(
    spark: SparkSession, max_files_per_trigger: int | None
) -> DataStreamReader:
    # By default Spark ignores a new file that is a week older than the newest it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    )


class StreamJob(ABC):
    """Base class for jobs that incrementally update tables in an output directory from a stream.

    Spark may replay a micro-batch after a restart. Every `store` implementation is idempotent,
    which together with the checkpoint in the output directory gives exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.outputs = Outputs(spark, out_dir)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a `trigger_interval` (e.g. ``"1 minute"``), it stops once caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(self._store_batch)
            .option(
                "checkpointLocation",
                self.outputs.path(f"checkpoints/{type(self).__name__}"),
            )
            .trigger(**trigger)
            .start()
        )

    def run(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> DataFrame:
        """Start the query, wait for it to terminate, and return the result."""
        self.start(stream_df, trigger_interval).awaitTermination()
        try:
            return self.result()
        except NoCommittedWriteError:
            # No data has arrived yet. Write an empty batch to initialize the table schemas.
            self.store(
                create_local_dataframe(
                    self.outputs.spark, [], stream_df.schema.toDDL()
                ),
                "empty",
            )
            return self.result()

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        """Apply one micro-batch to the output tables. A replayed batch has the same label."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last stored micro-batch."""

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.outputs.spark):
            self.store(batch_df, f"batch{batch_id}")
