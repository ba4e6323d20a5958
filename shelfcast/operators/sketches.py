"""Statistics from sketches and histograms whose size does not grow with the row count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import null_safe_join

# Sketches have 2**14 slots, which gives a standard error of 0.8%.
SKETCH_PRECISION = 14


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate a column's non-null values into a mergeable HyperLogLog sketch of at most 16 KB."""
    return F.hll_sketch_agg(column, SKETCH_PRECISION)


def estimate_distinct_counts(
    df: DataFrame, keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate distinct counts for several named column combinations in one pass.

    Returns `(column_name, n_rows, approx_distinct)`. Null counts as a value. Theta sketches keep the
    lowest hashes, so unlike HyperLogLog their estimates are unaffected by row order or duplicates.
    """

    def estimate_distinct(columns: Sequence[str]) -> Column:
        # xxhash64 skips nulls, so (null, 5) and (5, null) would collide without the null flags.
        hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
        return F.expr(
            f"theta_sketch_estimate(theta_sketch_agg(xxhash64({hash_args}), {SKETCH_PRECISION}))"
        )

    estimates = [
        estimate_distinct(columns).alias(name) for name, columns in keys.items()
    ]
    wide_df = df.select(F.count("*").alias("n_rows"), *estimates)
    long_df = wide_df.unpivot("n_rows", list(keys), "column_name", "approx_distinct")
    return long_df.select("column_name", "n_rows", "approx_distinct")


def frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return the non-null values found in at least `min_support` of the non-null rows, with their `n_rows`.

    The first pass keeps 2 / `min_support` counters (Karp, Shenker and Papadimitriou, 2003) and has
    no false negatives. The second counts only those candidates, so the long tail of rare values
    is never shuffled, and the broadcast size is bounded by the number of counters.
    """
    values_df = df.select(column).dropna()
    freq_items_df = values_df.freqItems([column], min_support / 2).toDF("candidates")
    candidates_df = freq_items_df.selectExpr(
        f"explode(candidates) AS `{column}`", "true AS _candidate"
    )
    counts_df = (
        null_safe_join(values_df, F.broadcast(candidates_df), [column])
        .groupBy(F.expr(f"if(_candidate, `{column}`, NULL) AS `{column}`"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("_share", F.expr("n_rows / sum(n_rows) OVER ()"))
    )
    return (
        counts_df.filter(F.col("_share") >= min_support)
        .select(column, "n_rows")
        .dropna()
    )


def histogram_quantiles(
    df: DataFrame, column: str, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute `n_rows` and the named quantiles of a low-cardinality column for each group.

    Unit counts have so few distinct values that an exact histogram is smaller than a quantile
    sketch. Each quantile is the lowest value whose cumulative fraction reaches the given probability.
    """
    histogram_df = df.dropna(subset=column).groupBy(*by, column).count()
    window = Window.partitionBy(*by)
    cumulative_fraction = F.sum("count").over(window.orderBy(column)) / F.sum(
        "count"
    ).over(window)
    quantile_exprs = [
        F.min(F.when(F.col("_reached") >= probability, F.col(column))).alias(name)
        for name, probability in quantiles.items()
    ]
    grouped = histogram_df.withColumn("_reached", cumulative_fraction).groupBy(*by)
    return grouped.agg(F.sum("count").alias("n_rows"), *quantile_exprs)
