"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from shelfcast.plans.clients.names import client_name_frequency, client_type_frequency
from shelfcast.plans.forecast.baselines import mean_cascade_forecast
from shelfcast.plans.ingest.querying import csv_sql_query
from shelfcast.plans.prepare.dimensions import enrich_sales
from shelfcast.plans.prepare.features import HISTORY_FEATURES, FeatureSpace
from shelfcast.plans.prepare.history import sales_keep_first
from shelfcast.plans.reports.shares import demand_by_client_type, demand_by_product
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.stored import Outputs
from tests.compare import get_physical_plan


@pytest.mark.parametrize(
    "job",
    [demand_by_product, client_name_frequency, mean_cascade_forecast, csv_sql_query],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, small_dir, job):
    plan = get_physical_plan(job(spark, small_dir))
    assert not re.search("EvalPython|InPandas|CartesianProduct|NestedLoopJoin", plan)


@pytest.mark.parametrize(
    ("job", "key"),
    [(demand_by_product, "product_id"), (demand_by_client_type, "client_id")],
)
def test_reports_prune_columns_and_aggregate_before_joining(spark, small_dir, job, key):
    lines = get_physical_plan(job(spark, small_dir)).splitlines()
    [scan_index] = [
        i for i, line in enumerate(lines) if "FileScan" in line and "demand" in line
    ]
    assert f"struct<{key}:bigint,demand:int>" in lines[scan_index]
    assert "partial_sum(demand" in lines[scan_index - 1]


def test_top_names_are_limited_before_window_ranking(spark, small_dir):
    plan = get_physical_plan(client_name_frequency(spark, small_dir))
    assert plan.index("Window") < plan.index("TakeOrderedAndProject(limit=20")


def test_sales_deduplication_partially_aggregates_before_shuffle(spark, small_dir):
    plan = get_physical_plan(sales_keep_first(spark, small_dir))
    assert "Window" not in plan
    assert plan.index("Exchange") < plan.index("partial_min_by")


def test_features_are_added_without_window_or_shuffle_join(spark, small_dir):
    enriched = enrich_sales(Inputs(spark, small_dir))
    feature_space = FeatureSpace.fit(enriched).save(Outputs(spark))
    plan = get_physical_plan(feature_space.describe(enriched, HISTORY_FEATURES))
    assert not re.search("Window|SortMergeJoin|ShuffledHashJoin", plan)


def test_each_csv_line_is_parsed_once(spark, small_dir):
    assert get_physical_plan(csv_sql_query(spark, small_dir)).count("from_csv(") == 1


@pytest.mark.parametrize(
    "job", [csv_sql_query, demand_by_client_type, client_type_frequency]
)
def test_codegen_methods_stay_within_jit_size_limit(
    spark, small_dir, session_setting, job
):
    session_setting("spark.sql.adaptive.enabled", "false")
    method_sizes = re.findall(
        "maxMethodCodeSize:([0-9]+)",
        get_physical_plan(job(spark, small_dir), "codegen"),
    )
    assert max(map(int, method_sizes)) <= 8000
