"""Check that streaming jobs match batch results despite out-of-order data, failures and replays."""

import os
from collections.abc import Callable
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.operators.boosting import Boosting
from shelfcast.plans.forecast.horizon import score_requests, train_forecast_model
from shelfcast.statements import load_sql_query
from shelfcast.streaming import launch
from shelfcast.streaming.demand import SegmentDemandJob, WeeklyDemandJob
from shelfcast.streaming.forecasts import EstimateErrorJob, RequestScoringJob
from shelfcast.streaming.landing import (
    ClientDimensionUpdateJob,
    FeedIngestionJob,
    SalesFileIngestionJob,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)
from tests.stops import Stopped, interrupt_table_writes
from tests.tables import EDGE_CASE_TABLES, FEED, SALES_HEADER, write_table


def run_and_fail_before_commit(job_class: type, run_stream: Callable) -> None:
    """Run the job and inject a failure after it writes a batch but before Spark commits it."""
    original_store = job_class.store

    def store_and_fail(job, batch_df, label):
        original_store(job, batch_df, label)
        raise Stopped(label)

    with patch.object(job_class, "store", store_and_fail):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_stream()


def write_input_batch(base_dir, table_name, offset):
    """Write every third row of an edge-case table, starting at `offset`, to one input file."""
    write_table(
        base_dir / table_name / f"{offset}.parquet",
        table_name,
        EDGE_CASE_TABLES[table_name][offset::3],
    )


def run_batches_with_replay(job_class, run_stream, base_dir, table_name):
    """Process three batches, replaying the second after a failure, and return the final result."""
    write_input_batch(base_dir, table_name, 0)
    run_stream()
    write_input_batch(base_dir, table_name, 2)
    run_and_fail_before_commit(job_class, run_stream)
    write_input_batch(base_dir, table_name, 1)
    return run_stream()


def test_weekly_demand(spark, awkward_dir, tmp_path):
    def run_stream():
        return launch.watch_weekly_demand(
            spark, f"{tmp_path}/weekly_sales", f"{tmp_path}/out"
        )

    expected_sql = "SELECT week, count(*), sum(demand), avg(demand) FROM weekly_sales GROUP BY week"
    result_df = run_batches_with_replay(
        WeeklyDemandJob, run_stream, tmp_path, "weekly_sales"
    )
    assert_same_rows(result_df, fetch_sql_rows(awkward_dir, expected_sql))


def test_segment_demand(spark, awkward_dir, tmp_path):
    def run_stream():
        landing_dir = f"{tmp_path}/weekly_sales"
        return launch.watch_segment_demand(
            spark, landing_dir, awkward_dir, f"{tmp_path}/out"
        )

    expected_sql = f"""
        SELECT week, state, client_type, count(*), sum(demand)
        FROM weekly_sales s
        LEFT JOIN ({load_sql_query("client_dimension")}) c ON s.client_id IS NOT DISTINCT FROM c.client_id
        LEFT JOIN depots d ON s.depot_id IS NOT DISTINCT FROM d.depot_id
        GROUP BY ALL"""
    result_df = run_batches_with_replay(
        SegmentDemandJob, run_stream, tmp_path, "weekly_sales"
    )
    assert_same_rows(result_df, fetch_sql_rows(awkward_dir, expected_sql))


def test_client_dimension(spark, awkward_dir, tmp_path):
    def run_stream():
        return launch.watch_clients(spark, f"{tmp_path}/client_list", f"{tmp_path}/out")

    result_df = run_batches_with_replay(
        ClientDimensionUpdateJob, run_stream, tmp_path, "client_list"
    )
    assert_matches_sql(result_df, awkward_dir, load_sql_query("client_dimension"))


def test_feed_ingestion_deduplicates_messages(spark, awkward_dir, tmp_path):
    def run_stream():
        return launch.watch_feed(spark, f"{tmp_path}/sales_feed", f"{tmp_path}/out")

    run_batches_with_replay(FeedIngestionJob, run_stream, tmp_path, "sales_feed")
    write_table(tmp_path / "sales_feed" / "repeats.parquet", "sales_feed", FEED * 2)
    expected_sql = """
        SELECT sent_at::DATE, count(*), count(*) FILTER (cancelled),
               count(*) FILTER (received_at > sent_at + INTERVAL 24 HOURS)
        FROM (SELECT DISTINCT message_id, sent_at, received_at, cancelled FROM sales_feed)
        GROUP BY ALL"""
    assert_same_rows(run_stream(), fetch_sql_rows(awkward_dir, expected_sql))


def test_join_buffers_unmatched_rows_across_restarts(spark, awkward_dir, tmp_path):
    def run_stream():
        dirs = (
            f"{tmp_path}/{name}" for name in ("weekly_sales", "staff_estimates", "out")
        )
        return launch.watch_estimate_error(spark, *dirs)

    write_input_batch(tmp_path, "weekly_sales", 0)
    write_input_batch(tmp_path, "staff_estimates", 0)
    with interrupt_table_writes("estimate_error"), pytest.raises(
        StreamingQueryException
    ):
        run_stream()
    run_stream()
    write_input_batch(tmp_path, "weekly_sales", 1)
    write_input_batch(tmp_path, "staff_estimates", 1)
    run_and_fail_before_commit(EstimateErrorJob, run_stream)
    write_input_batch(tmp_path, "weekly_sales", 2)
    write_input_batch(tmp_path, "staff_estimates", 2)
    expected_sql = f"""
        SELECT week, depot_id, count(*), avg(demand), avg(estimate), sqrt(avg(squared_residual))
        FROM ({load_sql_query("estimated_sales")}) GROUP BY ALL"""
    assert_same_rows(run_stream(), fetch_sql_rows(awkward_dir, expected_sql))
    unmatched_sql = """
        SELECT row_id FROM (SELECT row_id FROM weekly_sales WHERE demand IS NOT NULL
                            UNION ALL SELECT row_id FROM staff_estimates WHERE isfinite(estimate))
        GROUP BY row_id HAVING count(*) = 1"""
    unmatched_df = EstimateErrorJob(spark, f"{tmp_path}/out").waiting.read()
    assert_same_rows(
        unmatched_df.select("row_id"), fetch_sql_rows(awkward_dir, unmatched_sql)
    )


def test_streaming_forecasts_match_batch_scoring(spark, awkward_dir, tmp_path):
    model_dir = f"{tmp_path}/model"
    train_forecast_model(
        spark, awkward_dir, model_dir, Boosting(max_depth=3, n_rounds=2)
    )

    def run_stream():
        landing_dir = f"{tmp_path}/forecast_requests"
        return launch.watch_requests(
            spark, landing_dir, awkward_dir, model_dir, f"{tmp_path}/out"
        )

    streamed_df = run_batches_with_replay(
        RequestScoringJob, run_stream, tmp_path, "forecast_requests"
    )
    batch_scored_df = score_requests(spark, awkward_dir, model_dir).select(
        *streamed_df.columns
    )
    assert_same_rows(streamed_df, collect_rows(batch_scored_df))


def test_each_file_is_ingested_once_using_its_own_header(spark, tmp_path):
    # The malformed lines are synthetic test data.
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_stream():
        return launch.watch_sales_files(spark, str(landing_dir), f"{tmp_path}/out")

    (landing_dir / "a.csv").write_text(
        f"{SALES_HEADER}\n3,1,1,1,1,1,1,1,0,0,4\n\n3,cut\n"
    )
    run_and_fail_before_commit(SalesFileIngestionJob, run_stream)
    run_stream()
    reversed_header = ",".join(reversed(SALES_HEADER.split(",")))
    (landing_dir / "b.csv").write_text(
        f"{reversed_header}\n" + "7,0,0,1,1,1,1,1,1,1,NA\n" * 2
    )
    (landing_dir / "c.csv").write_text(f"\n{SALES_HEADER}\n")
    os.utime(landing_dir / "b.csv", (1e9, 1e9))

    loaded_df = run_stream().selectExpr(
        "right(file_name, 5)", "week", "n_rows", "total_demand"
    )
    assert_same_rows(loaded_df, [("a.csv", 3, 1, 4), ("b.csv", None, 2, 14)])
    quarantine_df = SalesFileIngestionJob(
        spark, f"{tmp_path}/out"
    ).deliveries.quarantine()
    expected_rejected = [(4, "field_count", "3,cut"), (9, "bad_header", SALES_HEADER)]
    assert_same_rows(
        quarantine_df.select("line_id", "reason", "line_text"), expected_rejected
    )
    accepted_df = SalesFileIngestionJob(spark, f"{tmp_path}/out").deliveries.accepted()
    assert_same_rows(accepted_df.select("line_id"), [(2,), (6,), (7,)])
