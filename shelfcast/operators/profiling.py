"""Exact data profiling: column metadata, distinct counts and missing value counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from shelfcast.functions.text import sql_literal
from shelfcast.operators.stacking import union_tables


def count_distinct_with_null(column: str) -> Column:
    """Return an aggregate expression for the exact distinct count, treating null as a value."""
    return F.expr(f"count(DISTINCT `{column}`) + int(count(`{column}`) < count(*))")


def distinct_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per `column_name`, with its `n_distinct` (including null) and the table's `n_rows`.

    Each column is aggregated separately: a columnar table is still read only once, and rows are not
    duplicated per column as they would be by multiple distinct counts in a single aggregation.
    """
    agg_exprs = ("count(*) AS n_distinct", "coalesce(sum(`count`), 0) AS n_rows")
    counts_by_column = {
        name: df.groupBy(name).count().selectExpr(*agg_exprs) for name in columns
    }
    return union_tables(counts_by_column, "column_name")


def missing_value_counts(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return one row per `column_name`, with `n_missing` (nulls and NaNs) and `any_missing`.

    For pre-aggregated input, `weight` names the column holding each row's source row count.
    """
    weight_sql = f"`{weight}`" if weight else "1"
    counts_df = df.selectExpr(
        *(
            f"coalesce(sum({weight_sql}) FILTER (WHERE {_is_missing_sql(df.schema[name])}), 0) AS `{name}`"
            for name in columns
        )
    )
    long_df = counts_df.unpivot([], list(columns), "column_name", "n_missing")
    return long_df.withColumn("any_missing", F.expr("n_missing > 0"))


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column of a flat table: position, type, row count, missing count and first value.

    The first row is the minimum when ordering by all columns, nulls last. Its value is returned
    in `first_number` or `first_text`, depending on the column's type.
    """
    sort_key = ", ".join(
        f"`{field.name}` IS NULL, if({_is_missing_sql(field)}, NULL, `{field.name}`) AS value_{index}"
        for index, field in enumerate(df.schema)
    )
    stats_df = df.selectExpr(
        "count(*) AS n_rows",
        f"array({', '.join(f'count_if({_is_missing_sql(field)})' for field in df.schema)}) AS gaps",
        f"min(struct({sort_key})) AS first_row",
    )
    profile_exprs = [
        _column_profile_sql(index, field) for index, field in enumerate(df.schema)
    ]
    return stats_df.selectExpr(f"inline(array({', '.join(profile_exprs)}))")


def _column_profile_sql(index: int, field: StructField) -> str:
    value = f"first_row.value_{index}"
    number, text = (
        (value, "NULL") if isinstance(field.dataType, NumericType) else ("NULL", value)
    )
    return f"""struct(
        {sql_literal(field.name)} AS column_name,
        {index + 1} AS column_no,
        '{field.dataType.simpleString()}' AS data_type,
        n_rows,
        gaps[{index}] AS n_missing,
        double({number}) AS first_number,
        string({text}) AS first_text)"""


def _is_missing_sql(field: StructField) -> str:
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return f"(`{field.name}` IS NULL OR isnan(`{field.name}`))"
    return f"`{field.name}` IS NULL"
