"""Additive effects of three ID columns on a label, estimated by backfitting.

Each update sets a value's effect to its mean partial residual: the centred label minus the other
two effects. Summed over rows, those other effects depend only on pairwise co-occurrence counts.
The input is therefore scanned once to aggregate pairs, and the sweeps run on those aggregates:

- the *grid* holds the pairs of the two outer (first and last) factors, both of low cardinality;
- the *links* hold the pairs of the middle factor with either outer factor, and may be very large.

A level is a value of an outer factor, keyed by `(factor, value)`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import lookup_join, null_safe_join
from shelfcast.session import iterative_partition_count
from shelfcast.workspace import materialize

LEVEL_KEYS = ["factor", "value"]


def fit_additive_effects(
    df: DataFrame, label: str, factors: tuple[str, str, str], n_sweeps: int
) -> DataFrame:
    """Return `(factor, factor_value, n_rows, adjusted_mean)` after `n_sweeps` backfitting iterations.

    Effects start at zero and are updated in the order of `factors`; `adjusted_mean` is the global
    mean plus the effect. The middle factor may have any cardinality: its links stay
    partitioned by it throughout, and its effects are never joined or shuffled.
    """
    if n_sweeps < 1:
        raise ValueError("At least one sweep is needed")
    first, middle, last = factors
    pairs = _aggregate_factor_pairs(df.dropna(subset=label), label, factors)
    n_pairs, global_mean = pairs.selectExpr("count(*)", "sum(total) / sum(n)").first()
    mean = F.lit(global_mean).cast("double")
    centred = pairs.withColumn("total", F.col("total") - F.col("n") * mean)
    grid = materialize(centred.filter(F.col("without") == middle).hint("rebalance"))
    links = _links(
        centred, factors, iterative_partition_count(df.sparkSession, n_pairs)
    ).persist()
    try:
        links.count()
        effects = materialize(_mean_per_level(_as_levels(grid, first)))
        for sweep in range(1, n_sweeps + 1):
            link_effects = _with_middle_effect(links, effects)
            middle_offsets = materialize(
                link_effects.groupBy(*LEVEL_KEYS).agg(
                    F.expr("-sum(n * effect) AS total")
                )
            )
            last_effects = _update_factor_effects(
                grid, last, middle_offsets, first, effects
            )
            if sweep < n_sweeps:
                first_effects = _update_factor_effects(
                    grid, first, middle_offsets, last, last_effects
                )
                effects = materialize(first_effects.unionByName(last_effects))
        middle_effects = link_effects.groupBy("middle").agg(
            F.expr("sum(n) DIV 2"), F.first("effect")
        )
        result = (
            effects.filter(F.col("factor") == first)
            .union(middle_effects.select(F.lit(middle), "*"))
            .union(last_effects)
            .withColumn("effect", F.col("effect") + mean)
        )
        return materialize(
            result.toDF("factor", "factor_value", "n_rows", "adjusted_mean")
        )
    finally:
        links.unpersist()


def _aggregate_factor_pairs(
    df: DataFrame, label: str, factors: tuple[str, str, str]
) -> DataFrame:
    """Compute `n` and `total` grouped by each pair of factors. `without` names the excluded factor."""
    ids = df.select(*(F.col(name).cast("bigint") for name in factors), label)
    grouping_sets = [
        [name for name in factors if name != excluded] for excluded in factors
    ]
    when_clauses = " ".join(
        f"WHEN grouping(`{name}`) = 1 THEN '{name}'" for name in factors
    )
    return materialize(
        ids.groupingSets(grouping_sets, *factors).agg(
            F.expr(f"CASE {when_clauses} END AS without"),
            F.count("*").alias("n"),
            F.sum(label).alias("total"),
        )
    )


def _links(
    pairs: DataFrame, factors: tuple[str, str, str], n_partitions: int
) -> DataFrame:
    """Return one row per observed (middle value, level) pair, so the level count bounds each value's rows."""
    first, middle, last = factors
    links = pairs.filter(F.col("without") != middle).selectExpr(
        f"`{middle}` AS middle",
        f"if(without = '{last}', '{first}', '{last}') AS factor",
        f"coalesce(`{first}`, `{last}`) AS value",
        "n",
        "total",
    )
    return links.repartition(n_partitions, "middle").sortWithinPartitions("middle")


def _with_middle_effect(links: DataFrame, effects: DataFrame) -> DataFrame:
    """Add the middle value's `effect` to each link. Links count each row twice, once per outer factor."""
    joined = lookup_join(links, effects.drop("n"), LEVEL_KEYS)
    window = Window.partitionBy("middle")
    residual_sum = F.sum(F.expr("total / 2 - n * coalesce(effect, 0)")).over(window)
    return joined.withColumn(
        "effect", residual_sum / F.sum(F.expr("n / 2")).over(window)
    )


def _update_factor_effects(
    grid: DataFrame,
    factor: str,
    middle_offsets: DataFrame,
    other_factor: str,
    other_effects: DataFrame,
) -> DataFrame:
    """Recompute one outer factor's effects, subtracting the other outer and middle factors' contributions."""
    lookup = other_effects.filter(F.col("factor") == other_factor).select(
        F.col("value").alias(other_factor), "effect"
    )
    residuals = null_safe_join(grid, lookup, [other_factor]).withColumn(
        "total", F.expr("total - n * effect")
    )
    factor_offsets = middle_offsets.filter(F.col("factor") == factor)
    return _mean_per_level(
        _as_levels(residuals, factor).unionByName(
            factor_offsets, allowMissingColumns=True
        )
    )


def _as_levels(pairs: DataFrame, factor: str) -> DataFrame:
    return pairs.selectExpr(
        f"'{factor}' AS factor", f"`{factor}` AS value", "n", "total"
    )


def _mean_per_level(levels: DataFrame) -> DataFrame:
    return levels.groupBy(*LEVEL_KEYS).agg(
        F.expr("sum(n) AS n"), F.expr("sum(total) / sum(n) AS effect")
    )
