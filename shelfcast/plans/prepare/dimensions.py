"""Client and product dimensions, and the joins that enrich sales with them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import product_names
from shelfcast.functions.client_types import client_type
from shelfcast.operators.dedup import keep_first
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.profiling import count_distinct_with_null
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.stored import Outputs

PRODUCT_ATTRIBUTES = ("short_name", "pieces", "weight")
ADDED_COLUMNS = (
    *PRODUCT_ATTRIBUTES,
    "weight_per_piece",
    "client_name",
    "client_type",
    "state",
)


def deduplicate_clients(client_list: DataFrame) -> DataFrame:
    """Keep the first row for each client id, treating null as a single id."""
    clients = client_list.select("client_id", "row_id", "client_name")
    return keep_first(clients, ["client_id"], ["row_id"])


def with_client_type(clients: DataFrame) -> DataFrame:
    """Add the standardized `client_type` derived from `client_name`."""
    return clients.withColumn("client_type", client_type("client_name"))


def build_clients(client_list: DataFrame) -> DataFrame:
    """Build the client dimension: one row per client, with its `client_type`."""
    return with_client_type(deduplicate_clients(client_list))


def build_products(product_list: DataFrame) -> DataFrame:
    """Build the product dimension by parsing product names. Duplicate and null ids are preserved."""
    name = F.col("product_name")
    return product_list.select(
        "product_id",
        "product_name",
        product_names.short_name(name).alias("short_name"),
        product_names.pieces(name).alias("pieces"),
        product_names.weight_token(name).alias("weight_token"),
        product_names.weight_grams(name).alias("weight"),
    )


def with_weight_per_piece(df: DataFrame) -> DataFrame:
    """Add or recompute `weight_per_piece` from `weight` and `pieces`."""
    ratio = product_names.weight_per_piece(F.col("weight"), F.col("pieces"))
    return df.withColumn("weight_per_piece", ratio)


def require_unique_clients(clients: DataFrame) -> None:
    """Raise ValueError on duplicate client ids, which would fan out those clients' sales in every join."""
    n_rows, n_ids = clients.select(
        F.count("*"), count_distinct_with_null("client_id")
    ).first()
    if n_rows != n_ids:
        raise ValueError(f"The client table has {n_rows} rows for {n_ids} ids")


@dataclass(frozen=True)
class Lookups:
    """The three dimension tables used to enrich sales and forecast requests."""

    clients: DataFrame
    products: DataFrame
    depots: DataFrame

    @classmethod
    def build(cls, inputs: Inputs) -> "Lookups":
        """Derive the dimensions from the raw inputs, so names are parsed per id, not per sale."""
        return cls(
            build_clients(inputs.client_list),
            build_products(inputs.product_list),
            inputs.depots,
        )

    def enrich(
        self,
        df: DataFrame,
        row_key: str = "row_id",
        names: bool = False,
        reused: bool = False,
    ) -> DataFrame:
        """Add product, client and depot attributes, including `client_name` if `names` is set.

        Uses null-safe left joins, so unmatched rows are kept with null attributes. Duplicate product
        or depot ids produce one output row per match.
        """
        joined = self.add_product_and_state(self.add_client(df, row_key, names, reused))
        return joined.select(
            *df.columns, *(c for c in ADDED_COLUMNS if c in joined.columns)
        )

    def add_client(
        self,
        df: DataFrame,
        row_key: str = "row_id",
        names: bool = False,
        reused: bool = False,
    ) -> DataFrame:
        """Join the client attributes for `enrich`.

        The client dimension grows with the sales and may be too large to broadcast. The join key may
        also be skewed, in which case `row_key` is used to salt the hot keys; see `lookup_join`.
        """
        attributes = ["client_name", "client_type"] if names else ["client_type"]
        clients = self.clients.select("client_id", *attributes)
        return lookup_join(df, clients, ["client_id"], spread_by=row_key, reused=reused)

    def add_product_and_state(self, df: DataFrame) -> DataFrame:
        """Join the product attributes and the depot's state for `enrich`."""
        products = self.products.select("product_id", *PRODUCT_ATTRIBUTES)
        df = lookup_join(df, with_weight_per_piece(products), ["product_id"])
        return lookup_join(df, self.depots.select("depot_id", "state"), ["depot_id"])


def enrich_sales(inputs: Inputs, reused: bool = False) -> DataFrame:
    """Return each sale's label and model attributes. Set `reused` if the result is scanned more than once."""
    sales = inputs.sales.select(
        "row_id", "week", "depot_id", "client_id", "product_id", "demand"
    )
    return Lookups.build(inputs).enrich(sales, reused=reused)


def client_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep each client's first row, classify it by the keywords in its name and write the table."""
    clients = build_clients(Inputs(spark, data_dir).client_list)
    published = Outputs(spark, out_dir).publish("client_dimension", clients)
    require_unique_clients(published)
    return published


def product_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each product name into short name, piece count and weight in grams, and write the table."""
    products = build_products(Inputs(spark, data_dir).product_list)
    return Outputs(spark, out_dir).publish("product_dimension", products)


def enriched_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add product, client and depot attributes to every sale and write the table partitioned by week."""
    inputs = Inputs(spark, data_dir)
    enriched = Lookups.build(inputs).enrich(inputs.sales, names=True)
    return Outputs(spark, out_dir).publish(
        "enriched_sales", enriched, partition_by=["week"]
    )
