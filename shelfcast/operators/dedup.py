"""Deduplication that keeps one entire row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep the row with the lowest `order_by` values per key. Null keys are treated as equal.

    Tied rows must be exact duplicates. `count_as` names an output column for each key's original row
    count. Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    return _deduplicate(df, keys, order_by, F.min_by, count_as)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Like `keep_first`, but keep the row with the highest `order_by` values."""
    return _deduplicate(df, keys, order_by, F.max_by, None)


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
    count_as: str | None,
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(F.struct(*value_columns), sort_key).alias("_kept"),
        F.count("*").alias("_copies"),
    )
    select_exprs = [
        f"`{name}`" if name in keys else f"_kept.`{name}`" for name in df.columns
    ]
    if count_as:
        select_exprs.append(f"_copies AS `{count_as}`")
    return deduplicated.selectExpr(*select_exprs)
