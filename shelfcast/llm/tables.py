"""Helpers for reading corpus tables, materializing intermediate results, and skew-tolerant joins and aggregations."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import salted_join
from shelfcast.session import changed_settings
from shelfcast.workspace import materialize_result

# Intermediate tables can be as large as the corpus, so use stronger compression than the default
# and clean up shuffle files as soon as the table has been written to shared storage.
COMPACT_STORAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the file or directory ``<table>.parquet`` from `data_dir`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` as a scratch table in shared storage and return that table."""
    return store_result(df.sparkSession, lambda: df)


def store_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build` and clean up the intermediate tables it stored."""
    with changed_settings(spark, COMPACT_STORAGE_CONF):
        return materialize_result(spark, build)


def whole_text(text: Column | str) -> Column:
    """Clean text for the operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def join_to_duplicates(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner-join a narrow `df` to `lookup_df` on `key`, salting to handle any number of duplicates per key.

    Row ids are assigned and materialized first, so that even identical rows are spread across tasks.
    """
    with_row_ids = store(df.withColumn("_row", F.monotonically_increasing_id()))
    return salted_join(with_row_ids, lookup_df, [key], "inner", "_row").drop("_row")


def exclusive_running_sum(
    value: Column, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Return the sum of `value` over the preceding rows of the window partition, or 0 for its first row."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def with_group_extreme(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    group_by: Sequence[str],
    salt_col: str,
) -> DataFrame:
    """Add `output_col` to every row, holding the `agg_func` (`F.min` or `F.max`) of `value` in its group.

    A plain window would send a whole group to one task. Instead, a hash of `salt_col` splits each group into
    two buckets per shuffle partition, and only the partial aggregates are combined. Keys must not be null.
    """
    keys = [*group_by, "_slice"]
    n_buckets = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_slice", F.pmod(F.xxhash64(salt_col), F.lit(n_buckets)))
    by_bucket = salted.groupBy(*keys).agg(agg_func(value).alias(output_col))
    by_group = by_bucket.withColumn(
        output_col, agg_func(F.col(output_col)).over(Window.partitionBy(*group_by))
    )
    return salted.join(by_group, keys).drop("_slice")
