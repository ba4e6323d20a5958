"""Brand demand reports. A product belongs to a brand if its short name contains the brand name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.joins import lookup_join, null_safe_join
from shelfcast.operators.ranking import category_share, top_n_rows, ascending_order
from shelfcast.plans.prepare.dimensions import (
    PRODUCT_ATTRIBUTES,
    build_clients,
    build_products,
)
from shelfcast.plans.prepare.history import demand_totals
from shelfcast.plans.reports.shares import add_client_type, demand_shares
from shelfcast.sources.inputs import Inputs
from shelfcast.workspace import materialize

LEADING_BRAND = "Nito"
DRILL_DOWN_ROWS = 20


def brand_products(products: DataFrame, brand: str) -> DataFrame:
    """Return the ids and attributes of a brand's products."""
    matching_products = products.filter(F.col("short_name").contains(brand))
    return matching_products.select("product_id", *PRODUCT_ATTRIBUTES)


def brand_rows(df: DataFrame, products: DataFrame, brand: str) -> DataFrame:
    """Inner join `df` to a brand's products, returning each row once per matching product row."""
    return lookup_join(df, brand_products(products, brand), ["product_id"], "inner")


def client_type_totals(inputs: Inputs, brand: str) -> DataFrame:
    """Aggregate total demand and brand demand per client type in one pass over the sales.

    `brand_sales` is null for a client type that never buys the brand.
    """
    grouped_products = brand_products(
        build_products(inputs.product_list), brand
    ).groupBy("product_id")
    sales = lookup_join(inputs.sales, grouped_products.count(), ["product_id"])
    client_totals = sales.groupBy("client_id").agg(
        F.expr("sum(demand) AS total_demand"),
        F.expr("sum(demand * `count`) AS brand_demand"),
        F.expr("sum(`count`) AS brand_sales"),
    )
    totals_with_type = add_client_type(client_totals, build_clients(inputs.client_list))
    measures = ("total_demand", "brand_demand", "brand_sales")
    return totals_with_type.groupBy("client_type").agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def brand_demand_by_client_type(
    spark: SparkSession, data_dir: str, brand: str = LEADING_BRAND
) -> DataFrame:
    """Return each client type's total demand and demand share for one brand."""
    inputs = Inputs(spark, data_dir)
    sales = brand_rows(inputs.sales, build_products(inputs.product_list), brand)
    totals_with_type = add_client_type(
        demand_totals(sales, "client_id"), build_clients(inputs.client_list)
    )
    return demand_shares(totals_with_type, "client_type")


def brand_mix_vs_overall(
    spark: SparkSession, data_dir: str, brand: str = LEADING_BRAND
) -> DataFrame:
    """Compare each client type's share of brand demand with its share of overall demand."""
    brand_pct = F.when(F.isnull("brand_sales"), 0.0).otherwise(
        category_share("brand_demand")
    )
    shares = client_type_totals(Inputs(spark, data_dir), brand).select(
        "client_type",
        category_share("total_demand").alias("overall_pct"),
        brand_pct.alias("brand_pct"),
    )
    return shares.withColumn("lift", F.try_divide("brand_pct", "overall_pct"))


def brand_drill_down(
    spark: SparkSession,
    data_dir: str,
    brand: str = LEADING_BRAND,
    n_rows: int = DRILL_DOWN_ROWS,
) -> DataFrame:
    """Return a brand's first `n_rows` sales with their product attributes and client type."""
    inputs = Inputs(spark, data_dir)
    sales = inputs.sales.select("row_id", "client_id", "product_id")
    brand_sales = brand_rows(sales, build_products(inputs.product_list), brand)
    first_sales = materialize(
        top_n_rows(brand_sales, ascending_order("row_id", *PRODUCT_ATTRIBUTES), n_rows)
    )
    # Semi-join first so that only the clients in these sales are deduplicated and classified.
    matching_clients = lookup_join(
        inputs.client_list, first_sales.select("client_id"), ["client_id"], "left_semi"
    )
    clients = build_clients(matching_clients).select("client_id", "client_type")
    return null_safe_join(first_sales, clients, ["client_id"]).drop("client_id")
