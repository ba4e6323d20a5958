"""Null-safe joins with support for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from shelfcast.workspace import materialize

# Session config for the maximum in-memory size, in bytes, of a broadcast lookup table.
BROADCAST_LIMIT_SETTING = "spark.shelfcast.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024

# A broadcast is stored as rows, a hash table and blocks, so the default limit is capped at this heap fraction.
BROADCAST_HEAP_SHARE = 1 / 8

# Spark estimates sizes from compressed files, so only trust estimates below the limit by this factor.
ESTIMATE_MARGIN = 32
HASH_TABLE_BYTES_PER_ROW = 48
HOT_KEY_SAMPLE_RATE = 0.01


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the key columns of `left`.

    Spark chooses the join strategy, which suits inputs already aggregated by their join keys.
    """
    key_aliases = {key: f"_right_{key}" for key in on}
    types = dict(right.dtypes)
    eq_fn = (
        _null_safe_numeric_equal_sql
        if len(on) == 1 and types[on[0]] in ("int", "bigint")
        else _null_safe_equal_sql
    )
    condition = " AND ".join(
        eq_fn(f"`{key}`", f"`{alias}`") for key, alias in key_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined.drop(*key_aliases.values())


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread_by: str | None = None,
    reused: bool = False,
) -> DataFrame:
    """Join a large `df` to a lookup table of any size with few rows per key, using `null_safe_join`.

    The lookup is broadcast to avoid shuffling `df` only if it fits the broadcast limit. Unless
    Spark's size estimate is well below the limit, the lookup is first computed once and measured.

    Above the limit, both sides are shuffled. `spread_by` then names a column that varies within a
    hot key, such as a row ID, used to salt that key across tasks. If `reused` is set, the shuffled
    result is also materialized so that the shuffle runs only once.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup cannot add rows of its own, so {how!r} is not supported"
        )
    limit = broadcast_limit(df.sparkSession)
    can_broadcast = _estimated_bytes(lookup) * ESTIMATE_MARGIN <= limit
    if not can_broadcast:
        lookup = lookup if _is_plain_scan(lookup) else materialize(lookup)
        can_broadcast = (
            _estimated_bytes(lookup) <= limit and _measured_bytes(lookup) <= limit
        )
    if can_broadcast:
        return null_safe_join(df, F.broadcast(lookup), on, how)
    if spread_by is None:
        joined = null_safe_join(df, lookup, on, how)
    else:
        joined = salted_join(df, lookup, on, how, spread_by)
    return materialize(joined) if reused else joined


def broadcast_limit(spark: SparkSession) -> int:
    """Return the configured broadcast limit in bytes, or a default that is reduced for small JVM heaps."""
    if (configured_limit := spark.conf.get(BROADCAST_LIMIT_SETTING, None)) is not None:
        return int(configured_limit)
    return min(
        DEFAULT_BROADCAST_LIMIT, int(BROADCAST_HEAP_SHARE * _smallest_heap(spark))
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: str,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts each hot key and replicates its lookup rows to every salt bucket.

    The salt is a hash of `spread_by` rather than a random number, so a retried task sends each
    row to the same partition. Unless `hot_keys` is provided, `estimate_hot_keys` evaluates `df`
    one extra time.
    """
    hot_keys = F.broadcast(
        materialize(estimate_hot_keys(df, on)) if hot_keys is None else hot_keys
    )
    salted_df = null_safe_join(df, hot_keys, on).withColumn(
        "_slice", F.expr(f"int(pmod(xxhash64(`{spread_by}`), coalesce(_slices, 1)))")
    )
    salted_lookup = null_safe_join(lookup, hot_keys, on).withColumn(
        "_slice", F.expr("explode(sequence(0, coalesce(_slices, 1) - 1))")
    )
    join_keys = [*on, "_slice"]
    joined = null_safe_join(
        salted_df.drop("_slices"), salted_lookup.drop("_slices"), join_keys, how
    )
    return joined.drop("_slice")


def estimate_hot_keys(
    df: DataFrame, keys: Sequence[str], min_partitions: int = 1
) -> DataFrame:
    """Estimate which keys exceed a quarter of a shuffle partition, and their salt bucket counts (`_slices`).

    Key frequencies sum to one, so there are at most four hot keys per partition regardless of the size
    of `df`. Sampling affects only how work is distributed, never the join result.
    Pass the partition count as `min_partitions` if the shuffle uses more than the session configures.
    """
    conf = df.sparkSession.conf
    aqe_initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    n_buckets = 4 * max(
        int(aqe_initial_partitions or conf.get("spark.sql.shuffle.partitions")),
        min_partitions,
    )
    key_counts = (
        df.select(*keys).sample(HOT_KEY_SAMPLE_RATE, seed=0).groupBy(*keys).count()
    )
    key_fraction = F.col("count") / key_counts.select(F.sum("count")).scalar()
    buckets_per_key = F.ceil(key_fraction * n_buckets).cast("int").alias("_slices")
    return key_counts.select(*keys, buckets_per_key).filter("_slices > 1")


def filter_to_batch_key_range(
    existing: DataFrame, batch: DataFrame, key: str
) -> DataFrame:
    """Filter `existing` to rows whose `key` is null or within the batch's min/max range.

    The bounds are collected first so they can be pushed down to the Parquet scan as literals. When IDs
    are mostly ordered, only a few row groups are read instead of the whole table.
    """
    min_key, max_key = batch.select(F.min(key), F.max(key)).first()
    return existing.filter(F.col(key).between(min_key, max_key) | F.isnull(key))


def _null_safe_equal_sql(left: str, right: str) -> str:
    return f"{left} <=> {right}"


def _null_safe_numeric_equal_sql(left: str, right: str) -> str:
    """Build a condition equivalent to `_null_safe_equal_sql` that uses a single numeric join key.

    Lookups on such a key are about twice as fast. The second predicate distinguishes null from an actual -1.
    """
    both_or_neither_null = f"if({left} IS NULL, {right} IS NULL, {right} IS NOT NULL)"
    return f"coalesce({left}, -1) = coalesce({right}, -1) AND {both_or_neither_null}"


def _smallest_heap(spark: SparkSession) -> int:
    driver = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    executor = spark._jsc.sc().executorMemory() << 20
    return driver if spark._jsc.isLocal() else min(driver, executor)


def _estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by `explain("cost")`, without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _is_plain_scan(df: DataFrame) -> bool:
    """Return whether `df` is only a projection of a table scan, so materializing it has no benefit."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.children().isEmpty()


def _measured_bytes(df: DataFrame) -> int:
    row_bytes_sql = " + ".join(
        [str(HASH_TABLE_BYTES_PER_ROW), *map(_field_bytes_sql, df.schema)]
    )
    return df.selectExpr(f"coalesce(sum({row_bytes_sql}), 0)").first()[0]


def _field_bytes_sql(field: StructField) -> str:
    if isinstance(
        field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
    ):
        return f"16 + coalesce(octet_length(string(`{field.name}`)), 0)"
    return "8"
