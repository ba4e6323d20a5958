"""Tests for jobs with no reference SQL, validated against exact or brute-force computations."""

import random

import pandas as pd
import pytest

from shelfcast.operators.sketches import estimate_distinct_counts
from shelfcast.plans.clients.discovery import client_type_discovery
from shelfcast.plans.clients.names import approx_frequent_names
from shelfcast.plans.clients.rules import read_rules, with_type_label
from shelfcast.plans.forecast.baselines import id_effects_fit
from shelfcast.plans.quality.profiles import approx_distinct_counts
from shelfcast.plans.reports.products import approx_client_reach
from shelfcast.session import create_local_dataframe
from shelfcast.sources.stored import Outputs
from shelfcast.statements import load_sql_query
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.tables import make_sale_row, write_tables


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    exact_counts = {
        name: count
        for name, count, _ in fetch_sql_rows(
            data_dir, load_sql_query("distinct_counts")
        )
    }
    [(n_sales, exact_counts["client_product"])] = fetch_sql_rows(
        data_dir,
        "SELECT count(*), count(DISTINCT [client_id, product_id]) FROM weekly_sales",
    )
    estimates = collect_rows(approx_distinct_counts(spark, data_dir))
    assert {name for name, _, _ in estimates} == exact_counts.keys()
    for name, n_rows, estimate in estimates:
        assert n_rows == n_sales
        assert estimate == pytest.approx(exact_counts[name], rel=0.05)


def test_distinct_estimates_are_independent_of_row_order_and_duplicates(spark):
    ids_df = spark.range(0, 100_000, numPartitions=1)
    [baseline], [with_duplicates] = (
        estimate_distinct_counts(df, {"id": ["id"]}).collect()
        for df in (ids_df, ids_df.union(ids_df).repartition(5))
    )
    assert (
        baseline.approx_distinct
        == with_duplicates.approx_distinct
        == pytest.approx(100_000, rel=0.03)
    )


def test_client_reach_is_within_five_percent(spark, data_dir, tmp_path):
    query = """
        SELECT product_id, week, grouping(week) = 1, count(*), count(DISTINCT client_id)
        FROM weekly_sales WHERE client_id IS NOT NULL GROUP BY product_id, ROLLUP (week)"""
    exact_counts = {row[:4]: row[4] for row in fetch_sql_rows(data_dir, query)}
    estimates = collect_rows(approx_client_reach(spark, data_dir, tmp_path))
    assert len(estimates) == len(exact_counts)
    assert {row[:4]: row[4] for row in estimates} == pytest.approx(
        exact_counts, rel=0.05, abs=1
    )
    sketches_df = Outputs(spark, tmp_path).read("client_reach_sketches")
    assert sketches_df.count() == sum(
        not is_rollup for _, _, is_rollup, _ in exact_counts
    )


def test_frequent_names_are_detected_in_long_tailed_data(spark, tmp_path):
    tail_names = [f"TIENDA {number}" for number in range(26_000)]
    names = (
        ["PENDIENTE"] * 13_801
        + [""] * 80
        + ["JUSTO"] * 80
        + ["RARO"] * 39
        + [None] * 5000
        + tail_names
    )
    random.Random(3).shuffle(names)
    data_dir = write_tables(
        tmp_path, client_list=[(i, i, name) for i, name in enumerate(names)]
    )
    expected = [("PENDIENTE", 13_801), ("", 80), ("JUSTO", 80)]
    assert_same_rows(approx_frequent_names(spark, data_dir), expected)


def backfit_row_by_row(data_dir, n_sweeps):
    factors = ["product_id", "client_id", "week"]
    query = "SELECT product_id, client_id, week, demand FROM weekly_sales WHERE demand IS NOT NULL"
    rows = fetch_sql_rows(data_dir, query)
    group_keys = {
        name: pd.Series([(row[i],) for row in rows]) for i, name in enumerate(factors)
    }
    demand = pd.Series([row[3] for row in rows], dtype=float)
    effects = dict.fromkeys(factors, demand * 0)
    for factor in factors * n_sweeps:
        other_effects = sum(
            effect for name, effect in effects.items() if name != factor
        )
        partial_residuals = demand - demand.mean() - other_effects
        effects[factor] = partial_residuals.groupby(
            group_keys[factor], sort=False
        ).transform("mean")
    return [
        (factor, value, len(group), demand.mean() + group.iloc[0])
        for factor in factors
        for (value,), group in effects[factor].groupby(group_keys[factor], sort=False)
    ]


@pytest.mark.parametrize(
    ("tables", "n_sweeps"),
    [("awkward_dir", 1), ("awkward_dir", 3), ("small_dir", 10), ("empty_dir", 2)],
)
def test_id_effects_match_row_by_row_backfitting(spark, request, tables, n_sweeps):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        id_effects_fit(spark, data_dir, n_sweeps),
        backfit_row_by_row(data_dir, n_sweeps),
    )


def test_discovered_keywords_classify_unseen_clients(spark, tmp_path):
    rng = random.Random(4)
    # Three synthetic shop segments that match no standard keyword, as (name template, channel, demand).
    # The token CRUZ identifies the second segment, but as a substring rule it would also match CRUZITO.
    kiosk_keywords = ["KIOSCO", *(f"K{n}" for n in range(10))]
    segments = [
        (" ".join(kiosk_keywords), 20, 40),
        ("FOND CRUZ", 30, 6),
        *[("CRUZITO{}", 10, 3)] * 2,
    ]
    clients, sales = [], []
    for client_id in range(400):
        name_template, channel_id, base_demand = segments[client_id % 4]
        clients.append(
            (
                client_id,
                client_id,
                f"{name_template.format(client_id)} {rng.choice(['ROSA', 'LUZ', 'SOL'])}",
            )
        )
        for _ in range(4 if client_id < 380 else 0):
            units = base_demand + rng.randint(0, 2)
            sales.append(
                make_sale_row(
                    len(sales), client_id=client_id, channel_id=channel_id, demand=units
                )
            )
    data_dir = write_tables(tmp_path / "in", client_list=clients, weekly_sales=sales)

    proposals_df = client_type_discovery(
        spark, data_dir, tmp_path / "out", n_segments=3
    )
    expected = [
        (10, 190, None),
        *((20, 95, keyword) for keyword in kiosk_keywords),
        (30, 95, "FOND"),
        (None, 20, None),
    ]
    assert_same_rows(
        proposals_df.select("main_channel", "n_clients", "keyword"), expected
    )

    rules = list(
        read_rules(Outputs(spark, tmp_path / "out").read("proposed_rules")).values()
    )
    unseen_df = create_local_dataframe(
        spark, [("KIOSCO NUEVO",), ("OTRA FOND",), ("ROSA",)], "client_name string"
    )
    type_by_channel = dict(
        collect_rows(proposals_df.select("main_channel", "proposed_type"))
    )
    assert (type_by_channel[20], type_by_channel[None]) == (
        "channel 20, large drops, regular, usual returns",
        "no sales",
    )
    expected = [
        ("KIOSCO NUEVO", type_by_channel[20]),
        ("OTRA FOND", type_by_channel[30]),
        ("ROSA", "SEM IDENTIFICACAO"),
    ]
    assert_same_rows(with_type_label(unseen_df, rules), expected)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_discovery_assigns_one_segment_to_each_client_with_a_generic_type(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    client_type_discovery(spark, data_dir, tmp_path)
    generic_clients_query = f"""
        SELECT client_id, client_type FROM ({load_sql_query("client_dimension")})
        WHERE client_type IN ('SEM IDENTIFICACAO', 'FRANQUIA PEQUENA')"""
    members_df = (
        Outputs(spark, tmp_path).read("proposed_members").dropna(subset="proposed_type")
    )
    assert_same_rows(
        members_df.drop("proposed_type"),
        fetch_sql_rows(data_dir, generic_clients_query),
    )
