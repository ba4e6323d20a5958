"""Product reports: demand distribution, return rates and client reach."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numbers import percent
from shelfcast.operators.cells import cell_mean, aggregate_to_cells, roll_up_cells
from shelfcast.operators.ranking import category_rank, category_share, ascending_order
from shelfcast.operators.sketches import distinct_sketch, histogram_quantiles
from shelfcast.plans.prepare.dimensions import build_products
from shelfcast.plans.prepare.history import demand_totals, sample_sales
from shelfcast.plans.reports.shares import add_short_name
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.stored import Outputs

DEMAND_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

RETURN_MEASURES = {
    "units_sold": "sold_units",
    "units_returned": "returned_units",
    "pesos_sold": "sold_amount",
    "pesos_returned": "returned_amount",
}


def product_level_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order all short product names by mean demand per sale, for use as ordered categories."""
    inputs = Inputs(spark, data_dir)
    product_cells = aggregate_to_cells(inputs.sales, ["product_id"], "demand")
    cells_with_name = add_short_name(product_cells, build_products(inputs.product_list))
    means_by_name = roll_up_cells(cells_with_name, ["short_name"]).withColumn(
        "mean_demand", cell_mean()
    )
    level_no = category_rank(ascending_order("mean_demand", "short_name"))
    return means_by_name.select(
        level_no.alias("level_no"), "short_name", "n_rows", "mean_demand"
    )


def return_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rates in units and pesos per short name and week, to measure overstock."""
    inputs = Inputs(spark, data_dir)
    product_totals = inputs.sales.groupBy("product_id", "week").agg(
        *(
            F.expr(f"sum({source_col}) AS {total_col}")
            for total_col, source_col in RETURN_MEASURES.items()
        )
    )
    totals_by_name = (
        add_short_name(product_totals, build_products(inputs.product_list))
        .groupBy("short_name", "week")
        .agg(
            *(
                F.expr(f"coalesce(sum({total_col}), 0) AS {total_col}")
                for total_col in RETURN_MEASURES
            )
        )
    )
    return totals_by_name.withColumns(
        {
            "unit_pct": percent(F.col("units_returned"), F.col("units_sold")),
            "peso_pct": percent(F.col("pesos_returned"), F.col("pesos_sold")),
        }
    )


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's median and tail quantiles of demand per sale, which the mean hides."""
    sales = Inputs(spark, data_dir).sales
    return histogram_quantiles(sales, "demand", ["product_id"], DEMAND_QUANTILES)


def approx_client_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each product's distinct client count, per week and across all weeks.

    One HyperLogLog sketch is stored per product and week. The all-weeks rows merge these sketches;
    any other range of weeks can be computed the same way without rescanning the sales.
    """
    sales = Inputs(spark, data_dir).sales.dropna(subset="client_id")
    sketches = sales.groupBy("product_id", "week").agg(
        F.count("*").alias("n_rows"), distinct_sketch("client_id").alias("clients")
    )
    weekly = Outputs(spark, out_dir).publish("client_reach_sketches", sketches)
    overall = weekly.groupBy("product_id").agg(
        F.sum("n_rows").alias("n_rows"), F.hll_union_agg("clients").alias("clients")
    )
    combined = weekly.withColumn("all_weeks", F.lit(False)).unionByName(
        overall.withColumn("all_weeks", F.lit(True)), allowMissingColumns=True
    )
    estimate = F.hll_sketch_estimate("clients").alias("approx_clients")
    return combined.select("product_id", "week", "all_weeks", "n_rows", estimate)


def sampled_demand_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare product demand shares in the sample with those in the full history."""
    inputs = Inputs(spark, data_dir)
    sales = inputs.sales.select("row_id", "product_id", "demand")
    sample_totals = demand_totals(sample_sales(sales), "product_id").withColumnsRenamed(
        {"n_sales": "n_sampled", "total_demand": "sampled_demand"}
    )
    combined = demand_totals(sales, "product_id").unionByName(
        sample_totals, allowMissingColumns=True
    )
    measures = ("n_sampled", "sampled_demand", "total_demand")
    totals_by_name = (
        add_short_name(combined, build_products(inputs.product_list))
        .groupBy("short_name")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures))
    )
    return totals_by_name.select(
        "short_name",
        "n_sampled",
        category_share("sampled_demand").alias("sample_pct"),
        category_share("total_demand").alias("full_pct"),
    )
