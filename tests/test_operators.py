"""Tests for deduplication, ranking, sampling, imputation, encoding, cell aggregation and metrics."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator

from shelfcast.operators.cells import cell_totals, aggregate_to_cells, roll_up_cells
from shelfcast.operators.correlation import correlate_cells
from shelfcast.operators.dedup import keep_first, keep_last
from shelfcast.operators.encoding import encode_levels, fit_levels
from shelfcast.operators.imputation import fill_from_means, fit_group_means
from shelfcast.operators.metrics import regression_metrics
from shelfcast.operators.profiling import column_profile, missing_value_counts
from shelfcast.operators.ranking import descending_order, number_rows, rank_categories
from shelfcast.operators.sampling import sample_exact
from shelfcast.session import create_local_dataframe
from tests.compare import assert_same_rows, collect_rows


def test_deduplication_keeps_whole_row_without_filling_nulls(spark):
    rows = [(2, 4, "A", 1), (1, 4, None, 2), (3, None, "C", None), (4, None, "D", 5)]
    df = create_local_dataframe(
        spark, rows, "place int, key int, name string, units int"
    )
    deduplicated_df = keep_first(df, ["key"], ["place"], count_as="n")
    assert_same_rows(deduplicated_df, [(1, 4, None, 2, 2), (3, None, "C", None, 2)])
    assert_same_rows(
        keep_first(deduplicated_df, ["key"], ["place"]), collect_rows(deduplicated_df)
    )
    assert_same_rows(keep_last(df, ["key"], ["place"]), [rows[0], rows[3]])
    assert_same_rows(
        keep_first(df.drop("name"), ["key"], ["place"]), [(1, 4, 2), (3, None, None)]
    )


def test_ranking_computes_shares_before_limit_and_breaks_ties_by_name(spark):
    totals = create_local_dataframe(
        spark, [(None, 25), ("a", 50), ("b", 25), ("c", None)], "k string, n int"
    )
    assert_same_rows(
        rank_categories(totals, "k", "n", top=2),
        [(1, "a", 50, 50.0), (2, "b", 25, 25.0)],
    )


def test_shares_are_null_when_total_is_zero(spark):
    totals = create_local_dataframe(spark, [("a", 5), ("b", -5)], "k string, n int")
    assert_same_rows(
        rank_categories(totals, "k", "n"), [(1, "a", 5, None), (2, "b", -5, None)]
    )


@pytest.mark.parametrize("within", [(), ("team",)])
def test_row_numbers_are_consecutive_across_partitions(spark, session_setting, within):
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    choice = random.Random(1).choice
    rows = [
        (key, choice(["x"] * 6 + ["y", None]), choice([1, 1, 1, 2, None]))
        for key in range(2000)
    ]
    df = create_local_dataframe(
        spark, rows, "key int, team string, score int"
    ).repartition(5)

    expected, counter = [], Counter()
    for key, team, score in sorted(rows, key=lambda row: (-(row[2] or 0), row[0])):
        group = team if within else None
        counter[group] += 1
        expected.append((key, team, score, counter[group]))
    assert_same_rows(
        number_rows(df, descending_order("score", "key"), "no", within), expected
    )


@pytest.mark.parametrize(
    ("size", "deviations"),
    [(0, 5), (1, 5), (700, 5), (700, 0.01), (2999, 5), (3000, 5), (9000, 5)],
)
def test_exact_sample_selects_rows_with_lowest_hashes(spark, size, deviations):
    hash_sorted_keys = sorted(
        range(-5, 2995), key=lambda key: hashlib.md5(f"7:{key}".encode()).hexdigest()
    )
    sample = sample_exact(
        spark.range(-5, 2995).repartition(3), size, "id", 7, deviations=deviations
    )
    assert_same_rows(sample, [(key,) for key in hash_sorted_keys[:size]])


def test_second_imputation_stage_uses_first_stage_values(spark):
    cases = [
        (1, "A", "X", 100.0, 100.0),
        (2, "A", "X", 100.0, 100.0),
        (3, "A", "Y", 200.0, 200.0),
        (4, "A", "Y", None, 133.3),
        (5, "B", "Y", math.nan, 152.8),
        (6, "C", "Y", 125.04, 125.0),
        (7, "D", "Z", None, None),
        (8, None, None, 40.0, 40.0),
        (9, None, None, None, 40.0),
    ]
    df = create_local_dataframe(
        spark, cases, "id int, name string, kind string, grams double, wanted double"
    )
    stages = {"by_name": "name", "by_kind": "kind"}
    imputed_df = fill_from_means(
        df, fit_group_means(df, "grams", stages), "grams", stages
    )
    assert_same_rows(
        imputed_df.select("id", "grams"), [(case[0], case[4]) for case in cases]
    )


def test_levels_sort_by_native_type_and_unseen_values_encode_as_null(spark):
    schema = "week int, name string"
    train_df = create_local_dataframe(
        spark, [(3, "b"), (10, ""), (9, "B"), (None, None), (3, "b")], schema
    )
    test_df = create_local_dataframe(
        spark, [(3, ""), (9, "B"), (10, "b"), (11, "c"), (None, None)], schema
    )
    encoded_df = encode_levels(
        test_df, fit_levels(train_df, ["week", "name"]), ["week", "name"]
    )
    expected = [(3, 1, 1), (9, 2, 2), (10, 3, 3), (11, None, None), (None, None, None)]
    assert_same_rows(encoded_df.drop("name"), expected)


@pytest.fixture(scope="module")
def points():
    randint = random.Random(2).randint
    return [
        (a := randint(0, 4), randint(0, 2), 0.1, 3 * a + randint(0, 9))
        for _ in range(300)
    ]


def test_cell_rollup_matches_direct_aggregation(spark, points):
    df = create_local_dataframe(
        spark, [*points, (9, 9, 0.1, None)], "a int, b int, c double, y int"
    )
    rolled_up_df = roll_up_cells(aggregate_to_cells(df, ["a", "b"], "y"), ["a"])
    assert_same_rows(rolled_up_df, collect_rows(aggregate_to_cells(df, ["a"], "y")))


def test_sums_of_squares_are_numerically_stable_for_large_values(spark):
    rows = [(key % 3, 2_000_000_000 + key % 2) for key in range(60)]
    totals = cell_totals(
        aggregate_to_cells(
            create_local_dataframe(spark, rows, "a int, y int"), ["a"], "y"
        )
    )
    assert totals.tss == pytest.approx(15, rel=1e-6)


def test_cell_correlation_matches_row_level_correlation(spark, points):
    df = create_local_dataframe(
        spark, [*points, (None, 1, 0.1, 5)], "a int, b int, c double, y int"
    )
    matrix = correlate_cells(
        aggregate_to_cells(df, ["a", "b", "c"], "y"), ["a", "b", "c"], "y"
    )
    correlations = {(x, y): value for x, y, value, _ in collect_rows(matrix)}
    a, b, _, y = zip(*points, strict=True)
    assert (
        correlations["a", "y"]
        == correlations["y", "a"]
        == pytest.approx(np.corrcoef(a, y)[0, 1])
    )
    assert correlations["a", "b"] == pytest.approx(np.corrcoef(a, b)[0, 1])
    assert (correlations["c", "y"], correlations["c", "c"]) == (None, 1.0)


def test_regression_metrics_match_mllib(spark):
    rows = [(1, 1.5), (2, 2.0), (3, 2.5), (4, 4.0)]
    df = create_local_dataframe(
        spark, [*rows, (None, 1.0), (5, None)], "label int, prediction double"
    )
    evaluator = RegressionEvaluator()
    r2, rmse = (
        evaluator.setMetricName(name).evaluate(df.dropna()) for name in ("r2", "rmse")
    )
    assert r2 == pytest.approx(0.9)
    assert_same_rows(
        regression_metrics(df, "label", "prediction"),
        [(4, 2.5, 2.5, 5.0, 0.5, r2, rmse)],
    )


def test_nan_counts_as_missing_but_empty_string_does_not(spark):
    df = create_local_dataframe(
        spark, [("", math.nan), (None, 1.0), ("a", None)], "`it's` string, x double"
    )
    assert_same_rows(
        missing_value_counts(df, df.columns), [("it's", 1, True), ("x", 2, True)]
    )
    expected = [
        ("it's", 1, "string", 3, 1, None, ""),
        ("x", 2, "double", 3, 2, None, None),
    ]
    assert_same_rows(column_profile(df), expected)
