"""Audit the inputs for duplicate keys, join coverage and inconsistent labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numbers import adjusted_demand
from shelfcast.operators.joins import lookup_join, null_safe_join
from shelfcast.operators.profiling import count_distinct_with_null
from shelfcast.operators.stacking import union_tables
from shelfcast.plans.prepare.dimensions import deduplicate_clients, with_client_type
from shelfcast.plans.prepare.history import demand_totals
from shelfcast.sources.inputs import Inputs


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count client rows, distinct ids and distinct names, before and after deduplication."""
    clients = Inputs(spark, data_dir).client_list
    metrics = [
        F.count("*").alias("n_rows"),
        count_distinct_with_null("client_id").alias("n_ids"),
        count_distinct_with_null("client_name").alias("n_names"),
    ]
    stages = {
        "before": clients.select(*metrics),
        "after": deduplicate_clients(clients).select(*metrics),
    }
    return union_tables(stages, "stage").withColumn(
        "surplus_rows", F.expr("n_rows - n_ids")
    )


def repeated_client_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate client ids and flag those whose names map to different client types."""
    clients = Inputs(spark, data_dir).client_list
    duplicate_ids = (
        clients.groupBy("client_id").count().filter("count > 1").select("client_id")
    )
    duplicate_rows = lookup_join(
        clients, duplicate_ids, ["client_id"], "left_semi", spread_by="row_id"
    )
    name_counts = duplicate_rows.groupBy("client_id", "client_name").agg(
        F.expr("count(*) AS n_rows"), F.expr("min(row_id) AS first_row")
    )
    return (
        with_client_type(name_counts)
        .groupBy("client_id")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("count(*) AS n_names"),
            F.expr("min_by(client_name, first_row) AS kept_name"),
            F.expr(
                "min(struct(client_type)) != max(struct(client_type)) AS type_conflict"
            ),
        )
    )


def adjusted_demand_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the demand label with units sold minus returned, counting outcomes per week."""
    derived_demand = adjusted_demand(F.col("sold_units"), F.col("returned_units"))
    outcome = F.expr("""CASE
        WHEN derived IS NULL OR demand IS NULL THEN 'unknown'
        WHEN derived = demand THEN 'equal'
        WHEN derived < 0 AND demand = 0 THEN 'floored'
        ELSE 'different' END""")
    sales = Inputs(spark, data_dir).sales.withColumn("derived", derived_demand)
    return sales.groupBy("week", outcome.alias("outcome")).agg(
        F.count("*").alias("n_rows"),
        F.sum("demand").alias("recorded_total"),
        F.sum("derived").alias("derived_total"),
    )


def join_coverage(sales: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Summarise unmatched sales and join fan-out in one row, using per-key counts on both sides."""
    match_counts = lookup.groupBy(join_key).agg(F.count("*").alias("n_matches"))
    return null_safe_join(
        demand_totals(sales, join_key), match_counts, [join_key]
    ).selectExpr(
        "coalesce(sum(n_sales) FILTER (WHERE n_matches IS NULL), 0) AS unmatched_sales",
        "count_if(n_matches IS NULL) AS unmatched_ids",
        "coalesce(sum(total_demand) FILTER (WHERE n_matches IS NULL), 0) AS unmatched_demand",
        "coalesce(sum(n_sales) FILTER (WHERE n_matches > 1), 0) AS multiplied_sales",
        "coalesce(sum(n_sales * (n_matches - 1)), 0) AS extra_rows",
    )


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales that a join to each raw lookup table would duplicate or leave unmatched."""
    inputs = Inputs(spark, data_dir)
    join_keys = {
        "client_list": "client_id",
        "products": "product_id",
        "depots": "depot_id",
    }
    audits = {
        name: join_coverage(inputs.sales, inputs.read(name), key)
        for name, key in join_keys.items()
    }
    return union_tables(audits, "lookup_name")
