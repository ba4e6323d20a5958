"""Ordinal encoding of categories as the integers 1 to k, in sorted order.

MLlib's `StringIndexer` is unsuitable: it would sort week 10 before week 3, and it marks its output
as categorical, which tree estimators reject when there are more levels than bins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import lookup_join
from shelfcast.operators.ranking import category_rank, ascending_order


def fit_levels(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return `(feature, level_text, code, n_rows)` for each distinct non-null value of each column.

    Values are sorted using their column's native type. Columns should be categories, not IDs. For
    pre-aggregated input, `weight` names the column holding the source row count.
    """
    row_count = F.sum(weight) if weight else F.count("*")
    value_counts = df.groupingSets([[name] for name in columns], *columns).agg(
        row_count.alias("n_rows")
    )
    # Each grouping set leaves all other columns null, so the only non-null column is the feature.
    feature_sql = ", ".join(f"nvl2(`{name}`, '{name}', NULL)" for name in columns)
    level_text_sql = ", ".join(f"string(`{name}`)" for name in columns)
    levels = value_counts.withColumn(
        "feature", F.expr(f"coalesce({feature_sql})")
    ).dropna(subset="feature")
    return levels.select(
        "feature",
        F.expr(f"coalesce({level_text_sql}) AS level_text"),
        category_rank(ascending_order(*columns), ["feature"]).alias("code"),
        "n_rows",
    )


def encode_levels(
    df: DataFrame, levels: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add `<column>_code` for each column. Nulls and values unseen during fitting are encoded as null."""
    dtypes = dict(df.dtypes)
    for name in columns:
        codes = levels.filter(F.col("feature") == name).selectExpr(
            f"try_cast(level_text AS {dtypes[name]}) AS `{name}`",
            f"code AS `{name}_code`",
        )
        df = lookup_join(df, codes, [name])
    return df
