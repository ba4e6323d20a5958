"""Aggregate, sample, order and deduplicate the sales history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.dedup import keep_first
from shelfcast.operators.ranking import number_rows, ascending_order
from shelfcast.operators.sampling import sample_exact
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import SALE_KEY_COLUMNS

# Ratio of total sales to sampled sales.
DOWNSAMPLING_FACTOR = 74
SAMPLE_SEED = 42


def demand_totals(sales: DataFrame, *keys: str) -> DataFrame:
    """Aggregate `n_sales` and `total_demand` per key.

    Reports join the dimensions to these totals instead of to the raw sales. This shuffles far fewer
    rows and avoids skew: even a client with a third of all sales becomes a single row.
    """
    return sales.groupBy(*keys).agg(
        F.expr("count(*) AS n_sales"), F.expr("sum(demand) AS total_demand")
    )


def sample_sales(
    sales: DataFrame, one_in: int = DOWNSAMPLING_FACTOR, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample exactly `ceil(n_rows / one_in)` sales, selecting on `row_id` only."""
    n_rows = sales.count()
    return sample_exact(sales, (n_rows + one_in - 1) // one_in, "row_id", seed, n_rows)


def sample_reproducible(
    spark: SparkSession,
    data_dir: str,
    one_in: int = DOWNSAMPLING_FACTOR,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Draw a deterministic, exact-size sample of the sales."""
    return sample_sales(Inputs(spark, data_dir).sales, one_in, seed)


def sales_in_week_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequence numbers to sales in week order, preserving source order within a week."""
    sales = Inputs(spark, data_dir).sales
    columns = ("week", "client_id", "product_id", "demand")
    ordered = number_rows(
        sales.select("row_id", *columns), ascending_order("week", "row_id"), "seq_no"
    )
    return ordered.select("row_id", "seq_no", *columns)


def sales_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales, keeping the first full row per key and counting its occurrences."""
    sales = Inputs(spark, data_dir).sales
    return keep_first(sales, list(SALE_KEY_COLUMNS), ["row_id"], count_as="n_copies")
