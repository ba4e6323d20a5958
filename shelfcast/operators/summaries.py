"""Apply caller-supplied aggregates to multiple columns per group in a single pass."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Aggregates = Mapping[str, Callable[[Column], Column]]


def summarise_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    """Return null-skipping and null-propagating results per group, `column_name` and `aggregate_name`.

    Columns are cast to double, with NaN treated as null. `known_value` skips the `n_missing` nulls
    among the group's `n_rows`; `strict_value` is null if any value is missing.
    """

    def build_summary(column: str, agg_name: str) -> Column:
        value = F.nanvl(F.col(column).cast("double"), F.lit(None))
        n_missing = F.count("*") - F.count(value)
        agg_value = F.when(F.count(value) > 0, aggregates[agg_name](value)).cast(
            "double"
        )
        return F.struct(
            F.lit(column).alias("column_name"),
            F.lit(agg_name).alias("aggregate_name"),
            F.count("*").alias("n_rows"),
            n_missing.alias("n_missing"),
            agg_value.alias("known_value"),
            F.when(n_missing == 0, agg_value).alias("strict_value"),
        )

    summaries = F.array(
        *(
            build_summary(column, agg_name)
            for column in columns
            for agg_name in aggregates
        )
    )
    return (
        df.groupBy(*keys)
        .agg(summaries.alias("_cells"))
        .select(*keys, F.inline("_cells"))
    )


def aggregate_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    aggregates: Aggregates,
    skip_missing: bool = True,
) -> DataFrame:
    """Run `summarise_columns` and return a single `value`. Missing inputs make it null unless `skip_missing`."""
    value = F.col("known_value" if skip_missing else "strict_value").alias("value")
    return summarise_columns(df, keys, columns, aggregates).select(
        *keys, "column_name", "aggregate_name", value
    )
