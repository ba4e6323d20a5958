"""Grouped summaries of the sales measures that show the effect of missing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.summaries import Aggregates, summarise_columns
from shelfcast.sources.inputs import Inputs

MEASURES = ("sold_units", "sold_amount", "returned_units", "returned_amount", "demand")

AGGREGATES: Aggregates = {
    "sum": F.sum,
    "mean": F.avg,
    "rms": lambda value: F.sqrt(F.avg(value * value)),
    "min": F.min,
    "max": F.max,
}


def grouped_measure_summary(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("week", "depot_id"),
    columns: Sequence[str] = MEASURES,
    aggregates: Sequence[str] = ("sum", "mean", "rms"),
) -> DataFrame:
    """Aggregate the sales measures per group, both ignoring and propagating nulls."""
    agg_functions = {name: AGGREGATES[name] for name in aggregates}
    return summarise_columns(
        Inputs(spark, data_dir).sales, keys, columns, agg_functions
    )
