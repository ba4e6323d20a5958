"""Percent-of-total, ranking and row numbering operators.

Spark processes each window partition in a single task. That is fine for tables with one row per
category (`rank_categories`), whose size depends on the catalogue rather than on sales volume. For
tables that grow with the data, `with_share`, `top_n_rows` and `number_rows` avoid this bottleneck.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numbers import percent
from shelfcast.operators.joins import lookup_join
from shelfcast.workspace import materialize


def ascending_order(*columns: str) -> list[Column]:
    """Return ascending sort expressions, with nulls last and strings ordered by code point."""
    return [F.asc_nulls_last(name) for name in columns]


def descending_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Return sort expressions for `measure` descending, then the tie breakers ascending, nulls last."""
    return [F.desc_nulls_last(measure), *ascending_order(*tie_breakers)]


def category_share(measure: str, within: Sequence[str] = ()) -> Column:
    """Return each row's percentage of the total `measure`, for a table with one row per category."""
    return percent(F.col(measure), F.sum(measure).over(Window.partitionBy(*within)))


def category_rank(order_by: Sequence[Column], within: Sequence[str] = ()) -> Column:
    """Return the 1-based row number in `order_by` order, for a table with one row per category."""
    return F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))


def rank_categories(
    totals_df: DataFrame,
    category: str,
    measure: str,
    within: Sequence[str] = (),
    top: int | None = None,
) -> DataFrame:
    """Add `rank_no` and `pct` to per-category totals. Percentages are computed before the `top` filter."""
    ranked_df = totals_df.select(
        *within,
        category_rank(descending_order(measure, category), within).alias("rank_no"),
        category,
        measure,
        category_share(measure, within).alias("pct"),
    )
    return ranked_df if top is None else ranked_df.filter(F.col("rank_no") <= top)


def with_share(df: DataFrame, measure: str, within: Sequence[str] = ()) -> DataFrame:
    """Add `pct`, each row's percentage of the total `measure`, to a table of any size."""
    if not within:
        return df.withColumn(
            "pct", percent(F.col(measure), df.select(F.sum(measure)).scalar())
        )
    totals_df = df.groupBy(*within).agg(F.sum(measure).alias("_whole"))
    share = percent(F.col(measure), F.col("_whole"))
    return lookup_join(df, totals_df, within).withColumn("pct", share).drop("_whole")


def top_n_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows by `order_by`, with `rank_no` prepended. Each task emits at most `n` rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(category_rank(order_by).alias("rank_no"), "*")
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive 1-based row numbers per `within` group to a table of any size.

    `order_by` must have no ties. The sort is range-partitioned, so even a very large group is
    distributed across many tasks.
    """
    sorted_df = df.orderBy(*within, *order_by).withColumn(
        "_run", F.spark_partition_id()
    )
    return number_runs(
        with_partition_position(sorted_df), ["_run"], output_col, within
    ).drop("_run")


def with_partition_position(df: DataFrame, deterministic: bool = False) -> DataFrame:
    """Add each row's partition position as `_place`, materialized so task retries cannot change it after counting.

    Set `deterministic` to skip materialization if every scan yields the same partitioning and row order.
    """
    indexed_df = df.withColumn("_place", F.monotonically_increasing_id())
    return indexed_df if deterministic else materialize(indexed_df)


def count_runs(
    df: DataFrame,
    run_cols: Sequence[str],
    within: Sequence[str] = (),
    run_order: Sequence[Column] = (),
) -> DataFrame:
    """Return `first_place`, `n_rows` and `rows_before` for each run in the output of `with_partition_position`.

    `run_cols` identify runs of consecutive rows produced by a single task, such as file blocks.
    Runs are ordered by `run_order`, if given, and then by `run_cols`.
    """
    runs_df = df.groupBy(*within, *run_cols).agg(
        F.min("_place").alias("first_place"), F.count("*").alias("n_rows")
    )
    window = Window.partitionBy(*within).orderBy(*run_order, *run_cols)
    return runs_df.withColumn(
        "rows_before", F.sum("n_rows").over(window) - F.col("n_rows")
    )


def number_runs(
    df: DataFrame,
    run_cols: Sequence[str],
    output_col: str,
    within: Sequence[str] = (),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add row numbers to the output of `with_partition_position` in input order, without shuffling it.

    A row's number is its position in its run plus the row count of earlier runs, so entire runs can be
    filtered out beforehand. Pass the result of `count_runs` as `counts` to avoid an extra scan.
    """
    join_keys = [*within, *run_cols]
    counts = count_runs(df, run_cols, within) if counts is None else counts
    offsets_df = counts.select(
        *join_keys, F.expr("rows_before + 1 - first_place AS _shift")
    )
    numbered_df = lookup_join(df, offsets_df, join_keys).withColumn(
        output_col, F.expr("_place + _shift")
    )
    return numbered_df.drop("_place", "_shift")
