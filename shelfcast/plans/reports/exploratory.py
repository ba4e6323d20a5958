"""Build the full exploratory report in one pass over the sales."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.cells import aggregate_to_cells, roll_up_cells
from shelfcast.operators.ranking import category_rank, ascending_order
from shelfcast.operators.stacking import union_tables
from shelfcast.plans.clients.names import (
    clients_by_type,
    most_common_names,
    names_by_term,
)
from shelfcast.plans.prepare.dimensions import Lookups, build_clients, build_products
from shelfcast.plans.reports.brands import LEADING_BRAND, brand_rows
from shelfcast.plans.reports.charts import (
    CORRELATION_GRAIN,
    heat_map,
    share_bars,
    weekly_line,
)
from shelfcast.plans.reports.shares import (
    TOP_PRODUCTS,
    add_short_name,
    add_state,
    demand_shares,
)
from shelfcast.session import run_concurrently
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.stored import Outputs
from shelfcast.workspace import materialize

# Maps each overview section to its (category column, amount column).
OVERVIEW_SECTIONS = {
    "client_name_frequency": ("client_name", "n_clients"),
    "client_type_frequency": ("client_type", "n_clients"),
    "demand_by_product": ("short_name", "total_demand"),
    "demand_by_client_type": ("client_type", "total_demand"),
    "brand_demand_by_client_type": ("client_type", "total_demand"),
    "demand_by_state": ("state", "total_demand"),
    "weekly_mean_demand": ("week", "mean_demand"),
}

BAR_CHARTS = {
    "client_type": "demand_by_client_type",
    "brand_client_type": "brand_demand_by_client_type",
    "state": "demand_by_state",
}


def demand_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    brand: str = LEADING_BRAND,
) -> DataFrame:
    """Publish every table and chart series of the exploratory report, and return its overview.

    The sales are aggregated once by week, depot, product and client type, and all demand sections
    are derived from that aggregate. Rerunning publishes new versions of the tables.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    clients = materialize(build_clients(inputs.client_list))
    lookups = Lookups(clients, build_products(inputs.product_list), inputs.depots)
    grain = ("week", "depot_id", "product_id", "client_type")
    cells = materialize(
        aggregate_to_cells(lookups.add_client(inputs.sales), grain, "demand")
    )
    totals = cells.withColumnRenamed("total", "total_demand")

    builders = {
        "correlation_matrix": lambda: heat_map(
            roll_up_cells(lookups.add_product_and_state(cells), CORRELATION_GRAIN)
        ),
        "keyword_name_frequency": lambda: names_by_term(clients),
        "client_name_frequency": lambda: most_common_names(clients),
        "client_type_frequency": lambda: clients_by_type(clients),
        "demand_by_product": lambda: demand_shares(
            add_short_name(totals, lookups.products), "short_name", top=TOP_PRODUCTS
        ),
        "demand_by_client_type": lambda: demand_shares(totals, "client_type"),
        "brand_demand_by_client_type": lambda: demand_shares(
            brand_rows(totals, lookups.products, brand), "client_type"
        ),
        "demand_by_state": lambda: demand_shares(
            add_state(totals, lookups.depots), "state"
        ),
        "weekly_mean_demand": lambda: weekly_line(roll_up_cells(cells, ["week"])),
    }

    def publish_section(name: str) -> DataFrame:
        return outputs.publish(name, builders[name]())

    published = run_concurrently(
        spark, [partial(publish_section, name) for name in builders]
    )
    sections = dict(zip(builders, published, strict=True))
    bars = share_bars({chart: sections[name] for chart, name in BAR_CHARTS.items()})
    outputs.publish("share_bar_series", bars)
    return _build_overview(sections)


def _build_overview(sections: dict[str, DataFrame]) -> DataFrame:
    """Union the ranked sections into one table of `(section, rank_no, category, amount, pct)`."""
    weekly_means = sections["weekly_mean_demand"].selectExpr("*", "double(NULL) AS pct")
    ranked_sections = sections | {
        "weekly_mean_demand": weekly_means.withColumn(
            "rank_no", category_rank(ascending_order("week"))
        )
    }
    overview_tables = {
        name: ranked_sections[name].selectExpr(
            "rank_no",
            f"string({category_col}) AS category",
            f"double({amount_col}) AS amount",
            "pct",
        )
        for name, (category_col, amount_col) in OVERVIEW_SECTIONS.items()
    }
    return union_tables(overview_tables, "section")
