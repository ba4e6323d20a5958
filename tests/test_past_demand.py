"""Tests for lagged demand features on sales skewed towards one client and one of its products."""

import random
import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from shelfcast.plans.forecast import lagged
from shelfcast.plans.forecast.lagged import (
    LAG_FEATURES,
    PastDemand,
    build_history_features,
    lagged_demand_features,
)
from shelfcast.plans.forecast.replenishment import shelf_replenishment
from shelfcast.sources.inputs import Inputs
from shelfcast.statements import load_sql_query
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    fetch_sql_rows,
)
from tests.tables import EDGE_CASE_TABLES, make_sale_row, write_tables


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory):
    rng = random.Random(3)

    def generate_sale_fields():
        client = rng.choice([1, 1, None, *rng.choices(range(-1, 900), k=5)])
        product = rng.choice(
            [1, None, *rng.choices(range(-1, 400 if client == 1 else 6), k=3)]
        )
        week = rng.choice([None, -1, 3, 4, 6, 9, 12])
        return {
            "client_id": client,
            "product_id": product,
            "week": week,
            "demand": rng.choice([None, -2, 0, 3, 41]),
        }

    sales = [make_sale_row(row, **generate_sale_fields()) for row in range(20_000)]
    requests = EDGE_CASE_TABLES["forecast_requests"]
    return write_tables(
        tmp_path_factory.mktemp("lopsided"),
        weekly_sales=sales,
        forecast_requests=requests,
    )


def test_sales_are_shuffled_once_and_hot_keys_keep_full_history(spark, lopsided_dir):
    features_df = lagged_demand_features(spark, lopsided_dir)
    [shuffle] = [
        line
        for line in get_physical_plan(features_df).splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert "client_id" in shuffle and "_slice" in shuffle
    assert_matches_sql(
        features_df, lopsided_dir, load_sql_query("lagged_demand_features")
    )


def capture_write_plans(job):
    """Run `job` and return its result and the concatenated physical plans of its Parquet writes."""
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        result = job()
    return result, "".join(
        get_physical_plan(call.args[0]._df) for call in write_spy.call_args_list
    )


def test_pair_aggregation_uses_one_salted_shuffle_and_features_match_sql(
    spark, lopsided_dir
):
    sales = Inputs(spark, lopsided_dir).sales
    past_demand, plans = capture_write_plans(lambda: PastDemand.of(sales))
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*_slice", plans)) == 1
    expected_sql = f"SELECT * EXCLUDE (source) FROM ({load_sql_query('lagged_demand_features')}) WHERE source = 'sale'"
    features_df = past_demand.describe(sales, "row_id").select(
        "row_id", "week", *LAG_FEATURES
    )
    assert_same_rows(features_df, fetch_sql_rows(lopsided_dir, expected_sql))


def test_history_features_avoid_joining_all_pair_or_client_histories(
    spark, lopsided_dir
):
    sales = Inputs(spark, lopsided_dir).sales
    (past_demand, features_df, latest_week), plans = capture_write_plans(
        lambda: build_history_features(sales)
    )
    assert latest_week == 12 and "filter(weeks" not in plans
    expected_df = past_demand.describe(
        sales.dropna(subset=["week", "demand"]), "row_id"
    )
    assert_same_rows(features_df, collect_rows(expected_df.select(features_df.columns)))


def test_replenishment_joins_pair_histories_to_requests_only(spark, lopsided_dir):
    result_df, plans = capture_write_plans(
        lambda: shelf_replenishment(spark, lopsided_dir)
    )
    lookup_lines = [line for line in plans.splitlines() if "filter(weeks" in line]
    assert lookup_lines and all("request_id" in line for line in lookup_lines)
    assert result_df.filter("source = 'request' AND units >= 0").count() == len(
        EDGE_CASE_TABLES["forecast_requests"]
    )


def test_partition_size_stays_bounded_as_sales_grow(spark, monkeypatch):
    n_tasks = 4 * max(spark.sparkContext.defaultParallelism, 8)
    monkeypatch.setattr(lagged, "SORTED_ROWS_PER_TASK", 5000, raising=False)
    key_exprs = ("if(id % 3 = 0, 1, id % 9001) AS client_id", "id % 499 AS product_id")
    sales = spark.range(5000 * n_tasks).selectExpr(
        "id AS row_id", "int(id % 7) AS week", *key_exprs, "1 AS demand"
    )
    sizes = (
        lagged.with_past_demand(sales, "row_id")
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(size for _, size in collect_rows(sizes)) < 2 * 5000


def test_client_aggregation_reuses_pair_shuffle(spark, lopsided_dir):
    past_demand, plans = capture_write_plans(
        lambda: PastDemand.of(Inputs(spark, lopsided_dir).sales)
    )
    assert not re.search(r"Exchange hashpartitioning\(client_id#\w+, week#", plans)
    expected_sql = f"SELECT client_id, week, count(*), sum(demand) FROM weekly_sales WHERE {lagged.HAS_WEEK_AND_DEMAND} GROUP BY ALL"
    assert_same_rows(
        past_demand.tables["client"].selectExpr("client_id", "inline(weeks)"),
        fetch_sql_rows(lopsided_dir, expected_sql),
    )


def test_long_history_is_compacted_to_at_most_two_entries_for_future_rows(spark):
    key_exprs = ("id % 5 AS client_id", "id % 3 AS product_id")
    past_demand = PastDemand.of(
        spark.range(15 * 52).selectExpr(
            "int(id / 15) AS week", *key_exprs, "int(id / 15) AS demand"
        )
    )
    requests = spark.range(15).selectExpr(
        "id AS request_id", "int(52 + id % 2) AS week", *key_exprs
    )
    with patch.object(
        type(requests), "join", autospec=True, side_effect=type(requests).join
    ) as join_spy:
        features_df = past_demand.describe(requests, "request_id")
    right_dfs = [call.args[1] for call in join_spy.call_args_list]
    history_dfs = [
        df for df in right_dfs if {"weeks", "_right_client_id"} <= set(df.columns)
    ]
    assert sorted(
        df.selectExpr("max(size(weeks))").first()[0] for df in history_dfs
    ) == [1, 2]
    assert_same_rows(
        features_df.select(*LAG_FEATURES), [(52, 25.5, 51, 51.0, 25.5, 25.5)] * 15
    )


@pytest.mark.parametrize(
    "chosen", ["week >= 4", "week >= 9 OR week IS NULL", "week = 12", "week IS NULL"]
)
def test_compacting_early_weeks_preserves_feature_values(spark, lopsided_dir, chosen):
    sales = Inputs(spark, lopsided_dir).sales
    features_df = (
        PastDemand.of(sales)
        .describe(sales.filter(chosen), "row_id")
        .select("row_id", "week", *LAG_FEATURES)
    )
    expected_sql = f"SELECT * EXCLUDE (source) FROM ({load_sql_query('lagged_demand_features')}) WHERE source = 'sale'"
    assert_same_rows(
        features_df, fetch_sql_rows(lopsided_dir, f"{expected_sql} AND ({chosen})")
    )
