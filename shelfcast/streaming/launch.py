"""Entry points that run the streaming jobs against landing directories.

Each job resumes from the checkpoint in its `out_dir`. If `every` is set to a trigger interval such
as ``"1 minute"``, it keeps running; otherwise it processes the available files and returns its result.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.inputs import Inputs
from shelfcast.streaming.demand import SegmentDemandJob, WeeklyDemandJob
from shelfcast.streaming.forecasts import (
    EstimateErrorJob,
    RequestScoringJob,
    union_sales_and_estimates,
)
from shelfcast.streaming.job import read_table_stream, read_text_stream
from shelfcast.streaming.landing import (
    ClientDimensionUpdateJob,
    FeedIngestionJob,
    SalesFileIngestionJob,
)


def watch_sales_files(
    spark: SparkSession, landing_dir: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Ingest each incoming sales CSV file exactly once."""
    return SalesFileIngestionJob(spark, out_dir).run(
        read_text_stream(spark, landing_dir), every
    )


def watch_feed(
    spark: SparkSession, landing_dir: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Ingest and deduplicate the correction feed, and report late arrivals per day."""
    return FeedIngestionJob(spark, out_dir).run(
        read_table_stream(spark, landing_dir, "sales_feed"), every
    )


def watch_clients(
    spark: SparkSession, landing_dir: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Upsert incoming client rows into the deduplicated, classified client dimension."""
    stream_df = read_table_stream(spark, landing_dir, "client_list")
    return ClientDimensionUpdateJob(spark, out_dir).run(stream_df, every)


def watch_weekly_demand(
    spark: SparkSession, landing_dir: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Update weekly mean demand from incoming sales."""
    return WeeklyDemandJob(spark, out_dir).run(
        read_table_stream(spark, landing_dir, "weekly_sales"), every
    )


def watch_segment_demand(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    out_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Update demand by week, state and client type from incoming sales."""
    lookups = Inputs(spark, data_dir)
    job = SegmentDemandJob(spark, lookups.client_list, lookups.depots, out_dir)
    return job.run(read_table_stream(spark, landing_dir, "weekly_sales"), every)


def watch_estimate_error(
    spark: SparkSession,
    sales_dir: str,
    estimates_dir: str,
    out_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Track each depot's weekly estimate error as sales and estimates arrive in separate directories."""
    sales_df = read_table_stream(spark, sales_dir, "weekly_sales")
    estimates_df = read_table_stream(spark, estimates_dir, "staff_estimates")
    return EstimateErrorJob(spark, out_dir).run(
        union_sales_and_estimates(sales_df, estimates_df), every
    )


def watch_requests(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    model_dir: str,
    out_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Score incoming forecast requests with a saved model."""
    job = RequestScoringJob(spark, data_dir, model_dir, out_dir)
    return job.run(read_table_stream(spark, landing_dir, "forecast_requests"), every)
