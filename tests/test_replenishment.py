"""Replenishment plan tests using a holdout week and demand with known quantiles."""

import numpy as np
import pytest

from shelfcast.plans.forecast.baselines import baseline_forecast
from shelfcast.plans.forecast.replenishment import shelf_replenishment
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.stored import Outputs
from tests.compare import assert_same_rows, collect_rows
from tests.tables import EDGE_CASE_TABLES, make_sale_row, write_tables


def compute_stock_loss(stock, demand):
    return np.maximum(stock - demand, 9 * (demand - stock)).sum()


def test_holdout_plan_meets_service_level_and_beats_mean_baseline(
    spark, medium_dir, tmp_path
):
    plan_df = shelf_replenishment(spark, medium_dir, tmp_path)
    inputs = Inputs(spark, medium_dir)
    holdout_df = inputs.sales.filter("week = 9 AND demand IS NOT NULL")
    baseline_df = baseline_forecast(
        holdout_df, inputs.sales.filter("week < 9"), "row_id"
    ).select("row_id", "prediction")
    backtest_df = plan_df.filter("source = 'backtest'").join(
        baseline_df.toDF("source_id", "prediction"), "source_id", "full"
    )
    units, demand, baseline_units = np.array(
        collect_rows(backtest_df.select("units", "demand", "prediction"))
    ).T
    assert (units >= demand).mean() >= 0.9 >= (units > demand).mean()
    assert compute_stock_loss(units, demand) < 0.8 * compute_stock_loss(
        baseline_units, demand
    )
    surplus = (units - demand).astype(int)
    expected_metrics = (
        (surplus >= 0).mean().item(),
        -surplus[surplus < 0].sum().item(),
        surplus[surplus > 0].sum().item(),
    )
    assert_same_rows(
        Outputs(spark, tmp_path).read("shelf_service"),
        [(9, 0.9, len(units), *expected_metrics)],
    )

    requests_df = Outputs(spark, tmp_path).read("shelf_plan")
    assert (
        baseline_forecast(requests_df, inputs.sales)
        .selectExpr("avg(int(units > prediction))")
        .first()[0]
        > 0.8
    )
    assert list(tmp_path.glob("shelf_plan/*/week=10"))


@pytest.mark.parametrize(("service_level", "units"), [(0.5, 4), (0.84, 6), (0.965, 8)])
def test_planned_units_match_poisson_quantile(spark, tmp_path, service_level, units):
    demands = np.random.default_rng(0).poisson(4, 6000).tolist()
    sales = [
        make_sale_row(row_id, week=3 + row_id % 6, demand=demand)
        for row_id, demand in enumerate(demands)
    ]
    data_dir = write_tables(
        tmp_path, weekly_sales=sales, forecast_requests=[(1, 10, *sales[0][2:7])]
    )
    plan_df = shelf_replenishment(spark, data_dir, service_level=service_level)
    assert_same_rows(
        plan_df.select("source", "units").distinct(),
        [("backtest", units), ("request", units)],
    )


def test_holdout_demand_does_not_leak_into_plan(spark, tmp_path):
    sales = [
        make_sale_row(row_id, week=3 + row_id % 3, demand=(5, 5, 905)[row_id % 3])
        for row_id in range(300)
    ]
    plan_df = shelf_replenishment(
        spark, write_tables(tmp_path, weekly_sales=sales, forecast_requests=[])
    )
    assert plan_df.count() == 100 == plan_df.filter("units BETWEEN 5 AND 20").count()


@pytest.mark.parametrize(
    "sales",
    [EDGE_CASE_TABLES["weekly_sales"], [make_sale_row(1)], []],
    ids=["awkward", "one week", "none"],
)
def test_plan_covers_all_requests_regardless_of_ids_or_history(spark, tmp_path, sales):
    plan_df = shelf_replenishment(
        spark, write_tables(tmp_path, **EDGE_CASE_TABLES | {"weekly_sales": sales})
    )
    assert (
        plan_df.schema.simpleString()
        == "struct<source:string,source_id:bigint,week:int,demand:int,units:bigint>"
    )
    rows = plan_df.collect()
    assert all(row.units >= 0 for row in rows)
    assert sum(row.source == "request" for row in rows) == len(
        EDGE_CASE_TABLES["forecast_requests"]
    )
