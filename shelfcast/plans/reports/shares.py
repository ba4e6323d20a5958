"""Demand shares by product, client type, brand, state and client.

The helpers take a DataFrame with `total_demand` at any grain. The jobs aggregate the sales by id
first and join the dimensions to those totals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.joins import lookup_join, null_safe_join
from shelfcast.operators.ranking import (
    descending_order,
    number_rows,
    rank_categories,
    with_share,
)
from shelfcast.plans.prepare.dimensions import build_clients, build_products
from shelfcast.plans.prepare.history import demand_totals
from shelfcast.sources.inputs import Inputs

TOP_PRODUCTS = 15


def add_short_name(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add each product's `short_name`; duplicate ids in `products` duplicate the matching rows."""
    return lookup_join(df, products.select("product_id", "short_name"), ["product_id"])


def add_state(df: DataFrame, depots: DataFrame) -> DataFrame:
    """Add each depot's `state`; duplicate ids in `depots` duplicate the matching rows."""
    return lookup_join(df, depots.select("depot_id", "state"), ["depot_id"])


def add_client_type(totals: DataFrame, clients: DataFrame) -> DataFrame:
    """Add `client_type` to per-client totals; it is null for unmatched clients."""
    return null_safe_join(
        totals, clients.select("client_id", "client_type"), ["client_id"]
    )


def demand_shares(
    totals: DataFrame,
    category_col: str,
    partition_cols: tuple[str, ...] = (),
    top: int | None = None,
) -> DataFrame:
    """Rank `category_col` values by demand, with their shares within each `partition_cols` group."""
    category_totals = totals.groupBy(*partition_cols, category_col).agg(
        F.sum("total_demand").alias("total_demand")
    )
    return rank_categories(
        category_totals, category_col, "total_demand", partition_cols, top
    )


def demand_by_product(
    spark: SparkSession, data_dir: str, top: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top short product names by demand, with their ranks and shares."""
    inputs = Inputs(spark, data_dir)
    totals = demand_totals(inputs.sales, "product_id")
    totals_with_name = add_short_name(totals, build_products(inputs.product_list))
    return demand_shares(totals_with_name, "short_name", top=top)


def demand_by_client_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client type's total demand and share."""
    inputs = Inputs(spark, data_dir)
    totals = demand_totals(inputs.sales, "client_id")
    return demand_shares(
        add_client_type(totals, build_clients(inputs.client_list)), "client_type"
    )


def demand_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's total demand and share, attributing each sale to its depot's state."""
    inputs = Inputs(spark, data_dir)
    return demand_shares(
        add_state(demand_totals(inputs.sales, "depot_id"), inputs.depots), "state"
    )


def top_products_per_state_week(
    spark: SparkSession, data_dir: str, top: int = TOP_PRODUCTS
) -> DataFrame:
    """Rank the top short product names by demand within each state and week."""
    inputs = Inputs(spark, data_dir)
    # Join before aggregating here: grouping by state and short name gives each task 100x fewer
    # groups than grouping by depot and product, and shrinks the shuffle accordingly.
    sales_with_name = add_short_name(inputs.sales, build_products(inputs.product_list))
    totals = demand_totals(
        add_state(sales_with_name, inputs.depots), "state", "week", "short_name"
    )
    return rank_categories(totals, "short_name", "total_demand", ("state", "week"), top)


def client_demand_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every client by total demand and compute its share of overall demand."""
    totals = demand_totals(Inputs(spark, data_dir).sales, "client_id").drop("n_sales")
    ranked = number_rows(
        totals, descending_order("total_demand", "client_id"), "rank_no"
    )
    return with_share(ranked.select("rank_no", *totals.columns), "total_demand")
