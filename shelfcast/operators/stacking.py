"""Union multiple DataFrames into one long-format table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tables(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union tables with matching column names, prepending `source_col` to identify each row's source."""
    tagged_dfs = (
        df.select(F.lit(name).alias(source_col), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)
