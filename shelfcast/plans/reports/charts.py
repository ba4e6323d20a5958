"""Chart data for the report: demand share bars, weekly mean demand and the correlation heat map."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numbers import null_outside_range
from shelfcast.operators.cells import cell_mean, aggregate_to_cells
from shelfcast.operators.correlation import correlate_cells
from shelfcast.operators.ranking import category_rank, ascending_order
from shelfcast.operators.stacking import union_tables
from shelfcast.plans.prepare.dimensions import PRODUCT_ATTRIBUTES, enrich_sales
from shelfcast.plans.prepare.features import fit_weight_means, impute
from shelfcast.plans.reports.brands import LEADING_BRAND, client_type_totals
from shelfcast.plans.reports.shares import demand_by_state, demand_shares
from shelfcast.sources.inputs import Inputs
from shelfcast.workspace import materialize

# Y-axis limits of the weekly mean demand chart.
AXIS_LOW, AXIS_HIGH = 6.0, 8.0

CORRELATED_ATTRIBUTES = ("pieces", "weight", "weight_per_piece")

# Sales aggregated to this grain can still be imputed and then correlated.
CORRELATION_GRAIN = (*PRODUCT_ATTRIBUTES, "client_type")


def weekly_line(
    weekly_cells: DataFrame, low: float = AXIS_LOW, high: float = AXIS_HIGH
) -> DataFrame:
    """Compute mean demand from weekly aggregates; `plotted` is null outside the axis limits."""
    plotted = null_outside_range(cell_mean(), low, high)
    return weekly_cells.select(
        "week", "n_rows", cell_mean().alias("mean_demand"), plotted.alias("plotted")
    )


def share_bars(shares_by_chart: Mapping[str, DataFrame]) -> DataFrame:
    """Union `demand_shares` results into bar series, numbered per chart by ascending share."""
    series_by_chart = {
        chart: shares.drop("rank_no", "total_demand").toDF("category", "pct")
        for chart, shares in shares_by_chart.items()
    }
    bar_no = category_rank(ascending_order("pct", "category"), within=["chart"])
    bars = union_tables(series_by_chart, "chart")
    return bars.select("chart", bar_no.alias("bar_no"), "category", "pct")


def heat_map(cells: DataFrame) -> DataFrame:
    """Correlate imputed pack sizes and demand, given sales aggregated to `CORRELATION_GRAIN`."""
    cells = materialize(cells)
    imputed = impute(cells, materialize(fit_weight_means(cells)))
    return correlate_cells(imputed, CORRELATED_ATTRIBUTES, "demand")


def weekly_mean_demand(
    spark: SparkSession, data_dir: str, low: float = AXIS_LOW, high: float = AXIS_HIGH
) -> DataFrame:
    """Return each week's mean demand per sale and the value to plot on the line chart."""
    return weekly_line(
        aggregate_to_cells(Inputs(spark, data_dir).sales, ["week"], "demand"), low, high
    )


def share_bar_series(
    spark: SparkSession, data_dir: str, brand: str = LEADING_BRAND
) -> DataFrame:
    """Return ordered demand share bars by client type, by client type for a brand, and by state."""
    type_totals = materialize(client_type_totals(Inputs(spark, data_dir), brand))
    brand_totals = type_totals.dropna(subset="brand_sales").withColumn(
        "total_demand", F.col("brand_demand")
    )
    return share_bars(
        {
            "client_type": demand_shares(type_totals, "client_type"),
            "brand_client_type": demand_shares(brand_totals, "client_type"),
            "state": demand_by_state(spark, data_dir),
        }
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate pieces, weight, weight per piece and demand over the imputed sales."""
    return heat_map(
        aggregate_to_cells(
            enrich_sales(Inputs(spark, data_dir)), CORRELATION_GRAIN, "demand"
        )
    )
