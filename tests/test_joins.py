"""Tests for null-safe joins, broadcast size checks and hot key salting."""

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import joins
from shelfcast.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    estimate_hot_keys,
    lookup_join,
    filter_to_batch_key_range,
    salted_join,
)
from shelfcast.session import create_local_dataframe
from shelfcast.workspace import materialize
from tests.compare import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture
def skewed_rows(spark):
    """A third of the rows have key 7 and another third a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
    return spark.range(60_000).selectExpr("id", key_expr)


@pytest.fixture
def lookup(spark):
    rows = [(7, "a"), (7, "b"), (None, "c"), (1, "d"), (5000, "e")]
    return create_local_dataframe(spark, rows, "key bigint, tag string")


def test_lookup_join_is_null_safe_and_fans_out_on_duplicate_keys(spark, lookup):
    df = create_local_dataframe(spark, [(7,), (0,), (-1,), (None,)], "key bigint")
    expected = [(7, "a"), (7, "b"), (0, None), (-1, None), (None, "c")]
    assert_same_rows(lookup_join(df, lookup, ["key"]), expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed_rows, lookup, how):
    unsalted_df = skewed_rows.join(
        lookup.toDF("other", "tag"), F.expr("key <=> other"), how
    ).drop("other")
    assert_same_rows(
        salted_join(skewed_rows, lookup, ["key"], how, "id"), collect_rows(unsalted_df)
    )


def test_only_hot_keys_are_salted(skewed_rows):
    salt_counts = dict(collect_rows(estimate_hot_keys(skewed_rows, ["key"])))
    assert salt_counts.keys() == {7, None}
    assert min(salt_counts.values()) >= 8


def test_hot_key_is_split_across_partitions(
    skewed_rows, lookup, without_broadcasts, session_setting
):
    session_setting("spark.sql.adaptive.enabled", "false")
    joined = lookup_join(skewed_rows, lookup, ["key"], spread_by="id")
    null_key_df = joined.withColumn("task", F.spark_partition_id()).filter(
        "key IS NULL"
    )
    partition_sizes = [
        count for _, count in collect_rows(null_key_df.groupBy("task").count())
    ]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 10_000


def test_large_but_compressible_lookup_is_not_broadcast(
    spark, skewed_rows, session_setting
):
    session_setting(BROADCAST_LIMIT_SETTING, "100000")
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")

    def get_join_plan(text_length):
        lookup = spark.range(1000).selectExpr(
            "id AS key", f"repeat('x', {text_length}) AS text"
        )
        return get_physical_plan(lookup_join(skewed_rows, materialize(lookup), ["key"]))

    assert "BroadcastHashJoin" in get_join_plan(text_length=1)
    assert "BroadcastHashJoin" not in get_join_plan(text_length=500)


def test_batch_key_range_is_pushed_down_to_table_scan(spark):
    stored_df = materialize(spark.range(10).selectExpr("nullif(id, 0) AS key"))
    filtered_df = filter_to_batch_key_range(
        stored_df, create_local_dataframe(spark, [(4,), (6,)], "key bigint"), "key"
    )
    assert_same_rows(filtered_df.collect(), [(None,), (4,), (5,), (6,)])
    assert "GreaterThanOrEqual(key" in get_physical_plan(filtered_df, "formatted")


def test_lookup_join_rejects_full_outer_join(skewed_rows, lookup):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed_rows, lookup, ["key"], "full")


def test_small_heap_lowers_default_broadcast_limit_but_not_configured_limit(
    spark, monkeypatch, session_setting
):
    assert joins.broadcast_limit(spark) == joins.DEFAULT_BROADCAST_LIMIT
    monkeypatch.setattr(joins, "_smallest_heap", lambda _: 800)
    assert joins.broadcast_limit(spark) == 100
    session_setting(BROADCAST_LIMIT_SETTING, "500")
    assert joins.broadcast_limit(spark) == 500
