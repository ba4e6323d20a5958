"""Profile the inputs: schemas, distinct counts and missing values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.profiling import (
    column_profile,
    distinct_value_counts,
    missing_value_counts,
)
from shelfcast.operators.sketches import estimate_distinct_counts
from shelfcast.operators.stacking import union_tables
from shelfcast.plans.prepare.dimensions import Lookups, enrich_sales
from shelfcast.plans.prepare.features import (
    ATTRIBUTES,
    WEIGHT_STAGES,
    fit_weight_means,
    impute,
)
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import CORE_TABLES, ID_COLUMNS
from shelfcast.workspace import materialize


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four inputs: type, row count, missing values and first value."""
    inputs = Inputs(spark, data_dir)
    profiles = {table: column_profile(inputs.read(table)) for table in CORE_TABLES}
    return union_tables(profiles, "table_name")


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of depots, channels, routes, clients and products with sales."""
    return distinct_value_counts(Inputs(spark, data_dir).sales, ID_COLUMNS)


def lookup_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cardinality of derived categories with that of the ids and names they replace."""
    lookups = Lookups.build(Inputs(spark, data_dir))
    clients = materialize(lookups.clients)
    counts = {
        "clients": distinct_value_counts(
            clients, ["client_id", "client_name", "client_type"]
        ),
        "products": distinct_value_counts(
            lookups.products, ["product_id", "short_name"]
        ),
        "depots": distinct_value_counts(lookups.depots, ["depot_id", "town", "state"]),
    }
    return union_tables(counts, "lookup_name")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of ids and client-product pairs in one pass over the sales."""
    keys = {name: [name] for name in ID_COLUMNS} | {
        "client_product": ["client_id", "product_id"]
    }
    return estimate_distinct_counts(Inputs(spark, data_dir).sales, keys)


def missing_values_by_stage(enriched: DataFrame) -> DataFrame:
    """Count missing values per training column after the joins and after each imputation stage.

    The sales are scanned once. Columns that imputation neither reads nor changes are reduced to
    presence flags before aggregation.
    """
    columns = (*ATTRIBUTES, "demand")
    flag_cols = ("week", "state", "demand")
    select_exprs = [
        f"nvl2({name}, true, NULL) AS {name}" if name in flag_cols else name
        for name in columns
    ]
    grouped = enriched.selectExpr(*select_exprs).groupBy(*columns)
    counts = materialize(grouped.agg(F.count("*").alias("n_rows")))
    means = materialize(fit_weight_means(counts))
    missing_counts = {"joined": missing_value_counts(counts, columns, weight="n_rows")}
    for stage, group_key in WEIGHT_STAGES.items():
        counts = impute(counts, means, {stage: group_key})
        missing_counts[stage] = missing_value_counts(counts, columns, weight="n_rows")
    return union_tables(missing_counts, "stage")


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing value counts per training column, before and after each imputation stage."""
    return missing_values_by_stage(enrich_sales(Inputs(spark, data_dir)))
