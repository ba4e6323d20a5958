"""Imputation of missing values with group means, from the finest grouping to the coarsest.

Fitting and imputing are separate steps, so new rows are imputed from historical means. The means
are aggregated and joined back, because a window would send a large group to a single task.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import round_to_tenth
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.stacking import union_tables


def fit_group_means(
    df: DataFrame, column: str, stages: Mapping[str, str], weight: str | None = None
) -> DataFrame:
    """Return `(stage, group_value, n_known, n_missing, fill_<column>)` for every group.

    `stages` maps each stage's name to its grouping column, in order. A stage's means include values
    imputed by earlier stages. Null keys form their own group, and means are rounded to one decimal.
    For pre-aggregated input, `weight` names the column holding the source row count.
    """
    means_by_stage = {}
    for stage_number, (stage, key) in enumerate(stages.items(), start=1):
        means_by_stage[stage] = _group_means(df, column, key, weight)
        if stage_number < len(stages):
            df = _fill(df, means_by_stage[stage], column, key)
    return union_tables(means_by_stage, "stage")


def fill_from_means(
    df: DataFrame, means: DataFrame, column: str, stages: Mapping[str, str]
) -> DataFrame:
    """Impute `column` from fitted means and round it to one decimal. Nulls remain where no mean exists."""
    for stage, key in stages.items():
        df = _fill(df, means.filter(F.col("stage") == stage), column, key)
    return df


def _group_means(df: DataFrame, column: str, key: str, weight: str | None) -> DataFrame:
    weight_sql = f"`{weight}`" if weight else "1"
    non_missing_filter = f"(WHERE NOT isnan(`{column}`) AND `{column}` IS NOT NULL)"
    # Sum rounded values as whole tenths. That sum is exact, so task completion order
    # cannot push a mean across a rounding boundary.
    tenths = f"`{column}` * 10"
    exact_tenths = f"if(rint({tenths}) / 10 = `{column}`, rint({tenths}), {tenths})"
    totals = df.groupBy(F.col(key).cast("string").alias("group_value")).agg(
        F.expr(f"sum({weight_sql}) AS n_rows"),
        F.expr(
            f"coalesce(sum({weight_sql}) FILTER {non_missing_filter}, 0) AS n_known"
        ),
        F.expr(
            f"sum({exact_tenths} * {weight_sql}) FILTER {non_missing_filter} AS tenths"
        ),
    )
    return totals.select(
        "group_value",
        "n_known",
        F.expr("n_rows - n_known AS n_missing"),
        round_to_tenth(F.expr("try_divide(tenths, 10 * n_known)")).alias(
            f"fill_{column}"
        ),
    )


def _fill(df: DataFrame, means: DataFrame, column: str, key: str) -> DataFrame:
    key_type = df.schema[key].dataType.simpleString()
    fill_values = means.selectExpr(
        f"cast(group_value AS {key_type}) AS `{key}`", f"`fill_{column}` _fill"
    )
    imputed = round_to_tenth(F.expr(f"coalesce(nanvl(`{column}`, NULL), _fill)"))
    return lookup_join(df, fill_values, [key]).withColumn(column, imputed).drop("_fill")
