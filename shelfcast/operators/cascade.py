"""Hierarchical lookups against historical data at several levels of granularity.

`levels` maps each level's name to its key columns, finest first; the finest includes all keys. The
history is aggregated once at that level, and coarser levels are rolled up from the result. The
first join is marked as reused, because later joins scan its output to detect hot keys.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import lookup_join
from shelfcast.workspace import materialize

Levels = Mapping[str, Sequence[str]]


def with_fallback_mean(
    df: DataFrame, history: DataFrame, label: str, levels: Levels, row_key: str
) -> DataFrame:
    """Add the mean label at the finest level with history as `prediction`, and that level as `basis`.

    Unmatched rows fall back to the global mean of the history, with `basis` set to ``overall``.
    """
    finest_keys = next(iter(levels.values()))
    group_totals = materialize(
        history.dropna(subset=label)
        .groupBy(*finest_keys)
        .agg(F.sum(label).alias("total"), F.count("*").alias("n"))
    )
    mean = F.expr("sum(total) / sum(n)")
    joined = df
    for level, keys in levels.items():
        if keys == finest_keys:
            means = group_totals.select(*keys, F.expr("total / n").alias(f"_{level}"))
        else:
            means = group_totals.groupBy(*keys).agg(mean.alias(f"_{level}"))
        joined = lookup_join(
            joined, means, keys, spread_by=row_key, reused=keys == finest_keys
        )
    prediction = F.coalesce(
        *(f"_{level}" for level in levels), group_totals.select(mean).scalar()
    )
    matched_levels_sql = ", ".join(
        f"nvl2(_{level}, '{level}', NULL)" for level in levels
    )
    basis = F.expr(f"coalesce({matched_levels_sql}, 'overall')")
    return joined.select(
        *df.columns, prediction.alias("prediction"), basis.alias("basis")
    )


def with_seen_flags(
    df: DataFrame, history: DataFrame, levels: Levels, row_key: str
) -> DataFrame:
    """Add a `<level>_seen` flag for each level, true if the row's keys appear in the history."""
    finest_keys = next(iter(levels.values()))
    distinct_keys = materialize(history.select(*finest_keys).distinct())
    for level, keys in levels.items():
        seen_keys = (
            distinct_keys
            if keys == finest_keys
            else distinct_keys.select(*keys).distinct()
        )
        flags = seen_keys.withColumn(f"{level}_seen", F.lit(True))
        df = lookup_join(df, flags, keys, spread_by=row_key, reused=keys == finest_keys)
    return df.fillna(False, subset=[f"{level}_seen" for level in levels])
