"""Tests for audits, baselines and summaries on small tables with hand-calculated results."""

import math

from pyspark.sql import functions as F

from shelfcast.operators.summaries import aggregate_columns
from shelfcast.plans.forecast.baselines import baseline_backtest
from shelfcast.plans.quality.catalogue import pack_size_audit, state_spelling_audit
from shelfcast.plans.quality.profiles import lookup_distinct_counts
from shelfcast.plans.reports.patterns import pattern_demand_search
from shelfcast.session import create_local_dataframe
from tests.compare import assert_same_rows
from tests.tables import make_sale_row, write_tables


def test_pack_size_audit(spark, tmp_path):
    product_names = [
        "Pan 4p 100g A",
        "Pan 2.5Kg A",
        "Pan 1kg A",
        "Jugo 200ml A",
        "Pan 0p 9g A",
        "7 Panes 2p",
        "Pan 1g 2g A",
    ]
    sales = [
        make_sale_row(1, product_id=1, demand=3),
        make_sale_row(2, product_id=1, demand=4),
        make_sale_row(3, product_id=0),
    ]
    audit_df = pack_size_audit(
        spark,
        write_tables(tmp_path, products=enumerate(product_names), weekly_sales=sales),
    )
    expected = [
        ("decimal_weight", 1, 2, 7),
        ("unread_weight", 2, 0, 0),
        ("volume_only", 3, 0, 0),
        ("zero_pieces", 4, 0, 0),
        ("no_short_name", 5, 0, 0),
        ("unread_pieces", 5, 0, 0),
        ("several_weights", 6, 0, 0),
    ]
    assert_same_rows(audit_df.drop("product_name"), expected)


def test_state_spelling_audit(spark, tmp_path):
    depots = [
        (1, "a", "LA PAZ"),
        (2, "b", "LA PAZ"),
        (3, "c", "La  Paz "),
        (4, "d", "SUR"),
        (5, "e", None),
    ]
    sales = [make_sale_row(1, depot_id=3, demand=8), make_sale_row(2, depot_id=4)]
    audit_df = state_spelling_audit(
        spark, write_tables(tmp_path, depots=depots, weekly_sales=sales)
    )
    assert_same_rows(
        audit_df, [("LA PAZ", "LA PAZ", 2, 0, 0), ("LA PAZ", "La  Paz ", 1, 1, 8)]
    )


def test_lookup_distinct_counts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        client_list=[(1, 1, "OXXO 1"), (2, 1, "HOTEL"), (3, 2, "OXXO 2"), (4, 3, None)],
        products=[(1, "Pan 1p"), (2, "Pan 2p")],
        depots=[(1, "a", "SUR"), (1, "b", "SUR")],
    )
    expected = [
        ("clients", "client_id", 3, 3),
        ("clients", "client_name", 3, 3),
        ("clients", "client_type", 2, 3),
        ("products", "product_id", 2, 2),
        ("products", "short_name", 1, 2),
        ("depots", "depot_id", 1, 2),
        ("depots", "town", 2, 2),
        ("depots", "state", 1, 2),
    ]
    assert_same_rows(lookup_distinct_counts(spark, data_dir), expected)


def test_baseline_backtest(spark, tmp_path):
    # In week 3, mean demand is 3 for client-product pair (1, 1) and 7 for product 1. Week 4 is the holdout.
    sales = [
        make_sale_row(1, demand=2),
        make_sale_row(2, demand=4),
        make_sale_row(3, client_id=2, demand=15),
    ]
    sales += [
        make_sale_row(4, week=4, demand=7),
        make_sale_row(5, week=4, client_id=9, demand=1),
    ]
    data_dir = write_tables(
        tmp_path, weekly_sales=sales, client_list=[], products=[], depots=[]
    )
    expected = [
        (4, "pair", 1, -4.0, 4.0, math.log(2)),
        (4, "product", 1, 6.0, 6.0, math.log(4)),
    ]
    assert_same_rows(baseline_backtest(spark, data_dir), expected)


def test_pattern_demand_search(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        client_list=[(1, 1, "LA LUZ"), (2, 2, "SALA 2")],
        products=[(1, "Nito 1p"), (2, "Gansito 1p"), (3, "Pan 1p")],
        weekly_sales=[
            make_sale_row(1),
            make_sale_row(2, product_id=2),
            make_sale_row(3, product_id=3),
            make_sale_row(4, client_id=2, demand=30),
        ],
    )
    result_df = pattern_demand_search(
        spark, data_dir, ["Nito|Gansito"], ["^LA ", "OXXO"]
    )
    assert_same_rows(
        result_df.drop("product_pattern"),
        [("^LA ", 2, 1, 10, 25.0), ("OXXO", 0, 0, 0, 0.0)],
    )


def test_missing_value_propagates_only_within_its_group_and_column(spark):
    df = create_local_dataframe(
        spark, [(1, 1, 2.0), (1, 4, math.nan), (None, 5, 1.0)], "k int, a int, b double"
    )
    custom_aggs = {"range": lambda col: F.max(col) - F.min(col)}
    strict_df = aggregate_columns(
        df, ["k"], ["a", "b"], custom_aggs, skip_missing=False
    ).drop("aggregate_name")
    assert_same_rows(
        strict_df, [(1, "a", 3.0), (1, "b", None), (None, "a", 0.0), (None, "b", 0.0)]
    )
    assert_same_rows(
        aggregate_columns(df, [], ["b"], custom_aggs), [("b", "range", 1.0)]
    )
