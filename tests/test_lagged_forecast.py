"""Tests for the forecast based on lagged demand features."""

import math
from collections import Counter

import pytest

from shelfcast.plans.forecast.lagged import (
    lagged_demand_forecast,
    score_lagged_requests,
    train_lagged_model,
)
from shelfcast.sources.stored import Outputs
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.tables import EDGE_CASE_TABLES, write_tables


def test_model_with_long_history_beats_group_mean_baseline_on_same_rows(
    spark, large_dir, tmp_path
):
    train_lagged_model(spark, large_dir, tmp_path)
    metrics = Outputs(spark, tmp_path).read("lagged_errors").first()
    means_sql = ", ".join(
        f"avg(demand) FILTER (week < 9) OVER (PARTITION BY {keys})"
        for keys in ("client_id, product_id", "product_id", "client_id", "true")
    )
    baseline_sql = f"""
        SELECT count(demand), sqrt(avg((demand - mean) ^ 2))
        FROM (SELECT week, demand, coalesce({means_sql}) AS mean FROM weekly_sales) WHERE week = 9"""
    assert (metrics.n_rows, metrics.baseline_rmse) == pytest.approx(
        fetch_sql_rows(large_dir, baseline_sql)[0]
    )
    assert metrics.model_rmse < metrics.baseline_rmse


def test_forecasts_edge_case_rows_without_test_week_leakage(
    spark, awkward_dir, tmp_path
):
    rows = lagged_demand_forecast(spark, awkward_dir, tmp_path / "out").collect()
    [(n_test,)] = fetch_sql_rows(
        awkward_dir, "SELECT count(demand) FROM weekly_sales WHERE week = 10"
    )
    assert Counter(row.source for row in rows) == {"backtest": n_test, "request": 150}
    assert all(0 <= row.prediction < math.inf for row in rows)

    requests_dir = write_tables(
        tmp_path / "requests",
        forecast_requests=EDGE_CASE_TABLES["forecast_requests"][:9],
    )
    rescored = score_lagged_requests(spark, requests_dir, tmp_path / "out").select(
        "request_id", "prediction"
    )
    assert set(collect_rows(rescored)) < {
        (row.source_id, row.prediction) for row in rows if row.source == "request"
    }

    sales = [
        (*row[:-1], row[-1] and 999) if row[1] == 10 else row
        for row in EDGE_CASE_TABLES["weekly_sales"]
    ]
    backtest_df = train_lagged_model(
        spark, write_tables(tmp_path / "in", weekly_sales=sales), tmp_path / "changed"
    )
    expected = [
        (row.source_id, row.prediction) for row in rows if row.source == "backtest"
    ]
    assert_same_rows(backtest_df.select("row_id", "prediction"), expected)


def test_empty_tables_produce_no_forecasts(spark, empty_dir):
    assert lagged_demand_forecast(spark, empty_dir).count() == 0
