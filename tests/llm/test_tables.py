"""Tests that skewed joins distribute a hot key's duplicate rows across tasks."""

from shelfcast.llm.tables import join_to_duplicates
from shelfcast.session import changed_settings
from tests.compare import collect_rows


def test_identical_rows_are_distributed_across_partitions_without_aqe(
    spark, without_broadcasts
):
    skewed_df = spark.range(90_000).selectExpr("if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(90_000).selectExpr("id AS key", "-id AS value")
    with changed_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        joined_df = join_to_duplicates(skewed_df, lookup_df, "key").selectExpr(
            "*", "spark_partition_id() AS task"
        )
        partition_sizes = [
            count
            for _, count in collect_rows(
                joined_df.filter("value = -key").groupBy("task").count()
            )
        ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 12_000
