"""Report demand for products and clients whose names match regular expressions."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numbers import percent
from shelfcast.functions.text import find_matching_patterns
from shelfcast.operators.joins import lookup_join, null_safe_join
from shelfcast.plans.prepare.dimensions import build_products, deduplicate_clients
from shelfcast.plans.prepare.history import demand_totals
from shelfcast.session import create_local_dataframe
from shelfcast.sources.inputs import Inputs
from shelfcast.workspace import materialize

PRODUCT_PATTERNS = ("Nito|Atole", "^(Pan|Bollo) ", "Lim[oó]n")
CLIENT_PATTERNS = ("TIENDITA|ABARROTES", "^(LA|EL|LOS) ", "^OXXO", "SUPER[^#]*#[0-9]+")


def pattern_demand_search(
    spark: SparkSession,
    data_dir: str,
    product_patterns: Sequence[str] = PRODUCT_PATTERNS,
    client_patterns: Sequence[str] = CLIENT_PATTERNS,
) -> DataFrame:
    """Aggregate sales for each pair of product short name regex and client name regex.

    Pairs without sales are zero-filled. `pct` is the pair's share of the product pattern's demand.
    """
    inputs = Inputs(spark, data_dir)
    pattern_cols = ["product_pattern", "client_pattern"]
    products = build_products(inputs.product_list).select(
        "product_id",
        F.explode(find_matching_patterns(F.col("short_name"), product_patterns)).alias(
            "product_pattern"
        ),
    )
    clients = deduplicate_clients(inputs.client_list).select(
        "client_id",
        F.explode(find_matching_patterns(F.col("client_name"), client_patterns)).alias(
            "client_pattern"
        ),
    )
    matching_sales = lookup_join(inputs.sales, products, ["product_id"], "inner")
    client_totals = materialize(
        demand_totals(matching_sales, "product_pattern", "client_id")
    )
    pair_totals = (
        null_safe_join(client_totals, clients, ["client_id"], "inner")
        .groupBy(*pattern_cols)
        .agg(
            F.expr("sum(n_sales) AS n_sales"),
            F.expr("count(*) AS n_clients"),
            F.expr("sum(total_demand) AS total_demand"),
        )
    )
    product_pattern_totals = client_totals.groupBy("product_pattern").agg(
        F.sum("total_demand").alias("whole")
    )
    pattern_pairs = dict.fromkeys(product(product_patterns, client_patterns))
    return (
        create_local_dataframe(
            spark, pattern_pairs, "product_pattern string, client_pattern string"
        )
        .join(pair_totals, pattern_cols, "left")
        .join(product_pattern_totals, "product_pattern", "left")
        .fillna(0)
        .withColumn("pct", percent(F.col("total_demand"), F.col("whole")))
        .drop("whole")
    )
