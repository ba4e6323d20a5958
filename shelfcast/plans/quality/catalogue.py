"""Audit the product and depot tables for records that silently distort reports and features."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import null_safe_join
from shelfcast.operators.ranking import descending_order
from shelfcast.plans.prepare.dimensions import PRODUCT_ATTRIBUTES, build_products
from shelfcast.plans.prepare.history import demand_totals
from shelfcast.sources.inputs import Inputs

# SQL predicates on the parsed product that detect an incorrect or missing pack size.
PACK_SIZE_ISSUES = {
    "no_short_name": "coalesce(short_name, '') = ''",
    "zero_pieces": "pieces = 0",
    "unread_pieces": "pieces IS NULL AND product_name RLIKE '(?i)[0-9]p(?![a-z])'",
    "decimal_weight": "product_name RLIKE '[0-9][.,][0-9]+(Kg|g) '",
    "several_weights": "regexp_count(product_name, '[0-9](Kg|g) ') > 1",
    "unread_weight": "weight IS NULL AND product_name RLIKE '(?i)[0-9]k?g(?![a-z])'",
    "volume_only": "weight IS NULL AND product_name RLIKE '(?i)[0-9]ml(?![a-z])'",
}


def product_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products listed under multiple product ids, with their combined demand."""
    inputs = Inputs(spark, data_dir)
    products = build_products(
        inputs.product_list.dropna(subset=["product_id", "product_name"])
    )
    distinct_products = products.select(*PRODUCT_ATTRIBUTES, "product_id").distinct()
    return (
        distinct_products.join(
            demand_totals(inputs.sales, "product_id"), "product_id", "left"
        )
        .groupBy(*PRODUCT_ATTRIBUTES)
        .agg(
            F.expr("count(*) AS n_ids"),
            F.expr("min(product_id) AS lowest_id"),
            *_sales_sums(),
        )
        .filter("n_ids > 1")
    )


def pack_size_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List product names with pack size parsing issues, and the sales each one affects."""
    inputs = Inputs(spark, data_dir)
    checks_sql = ", ".join(
        f"if({predicate}, '{issue}', NULL)"
        for issue, predicate in PACK_SIZE_ISSUES.items()
    )
    issues = build_products(inputs.product_list.distinct()).selectExpr(
        f"explode(array_compact(array({checks_sql}))) AS issue",
        "product_id",
        "product_name",
    )
    issue_totals = null_safe_join(
        issues, demand_totals(inputs.sales, "product_id"), ["product_id"]
    )
    return issue_totals.fillna(0, subset=["n_sales", "total_demand"])


def state_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List state spelling variants, which the reports and the model treat as different states.

    Spellings are grouped if they differ only in case or whitespace. `usual_spelling` is the
    variant with the most depots.
    """
    inputs = Inputs(spark, data_dir)
    depots = inputs.depots.select("depot_id", "state").dropna(subset="state").distinct()
    spellings = (
        null_safe_join(depots, demand_totals(inputs.sales, "depot_id"), ["depot_id"])
        .groupBy("state")
        .agg(F.count("*").alias("n_depots"), *_sales_sums())
    )
    state_window = Window.partitionBy(
        F.lower(F.regexp_replace("state", "[ \t\r\n]+", ""))
    )
    most_common = F.first("state").over(
        state_window.orderBy(*descending_order("n_depots", "state"))
    )
    variants = spellings.select(
        most_common.alias("usual_spelling"),
        "*",
        F.count("*").over(state_window).alias("n"),
    )
    return variants.filter("n > 1").drop("n")


def _sales_sums() -> list[Column]:
    return [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("n_sales", "total_demand")
    ]
