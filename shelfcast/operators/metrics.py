"""Regression metrics for evaluating a prediction column against a label column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import round_to_tenth


def with_residuals(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Add `residual` (label minus prediction) and `squared_residual` columns."""
    residual = F.col(label_col) - F.col(prediction_col)
    return df.withColumns(
        {"residual": residual, "squared_residual": residual * residual}
    )


def rmse(label_col: str, prediction_col: str) -> Column:
    """Return an aggregate expression for the root mean squared error between two columns."""
    return F.expr(f"sqrt(avg(pow(`{label_col}` - `{prediction_col}`, 2)))")


def regression_metrics(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count, both means, `tss`, `rss`, `r2` and `rmse` where both columns are non-null.

    `r2` is 1 - rss / tss: negative for predictions worse than the mean, null for a constant label.
    """
    residuals_df = with_residuals(
        df.dropna(subset=[label_col, prediction_col]), label_col, prediction_col
    )
    stats_df = residuals_df.groupBy(*by).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"avg(`{label_col}`) AS `mean_{label_col}`"),
        F.expr(f"avg(`{prediction_col}`) AS `mean_{prediction_col}`"),
        F.expr(f"var_pop(`{label_col}`) * count(*) AS tss"),
        F.expr("sum(squared_residual) AS rss"),
    )
    return stats_df.selectExpr(
        "*", "1 - try_divide(rss, tss) AS r2", "sqrt(try_divide(rss, n_rows)) AS rmse"
    )


def compare_means(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str]
) -> DataFrame:
    """Return each group's mean label and prediction, first rounding predictions to one decimal as published."""
    return (
        df.dropna(subset=[label_col, prediction_col])
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(label_col).alias(f"mean_{label_col}"),
            F.avg(round_to_tenth(F.col(prediction_col))).alias("mean_prediction"),
        )
    )
