"""Frequency reports for client names, name terms and client types.

Name cardinality grows with the client list, so names are never ranked or totalled in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.client_types import CATCH_ALL_TYPES
from shelfcast.functions.numbers import percent
from shelfcast.functions.text import distinct_words, find_keywords
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.ranking import (
    top_n_rows,
    descending_order,
    number_rows,
    rank_categories,
    with_share,
)
from shelfcast.operators.sketches import frequent_values
from shelfcast.plans.prepare.dimensions import build_clients, deduplicate_clients
from shelfcast.sources.inputs import Inputs
from shelfcast.workspace import materialize

TOP_NAMES = 20

# Default search terms for the name report, each indicating a kind of shop.
SEARCH_TERMS = ("TIENDITA", "OXXO", "ABARROTES", "SUPER")

# A name that appears in at least this fraction of rows is most likely a placeholder.
FREQUENT_NAME_SHARE = 0.0015


def _count_clients(clients: DataFrame, *group_cols: str) -> DataFrame:
    return clients.groupBy(*group_cols).agg(F.count("*").alias("n_clients"))


def most_common_names(clients: DataFrame, top: int = TOP_NAMES) -> DataFrame:
    """Return the `top` names among deduplicated clients, with their share of all clients."""
    name_counts = with_share(_count_clients(clients, "client_name"), "n_clients")
    return top_n_rows(name_counts, descending_order("n_clients", "client_name"), top)


def names_by_term(clients: DataFrame, terms: Sequence[str] = SEARCH_TERMS) -> DataFrame:
    """Rank all names that contain each term, with their share of the clients matching that term."""
    matches = clients.withColumn(
        "term", F.explode(find_keywords(F.col("client_name"), terms))
    )
    name_counts = _count_clients(matches, "term", "client_name")
    ranked = number_rows(
        name_counts, descending_order("n_clients", "client_name"), "rank_no", ["term"]
    )
    return with_share(ranked, "n_clients", ["term"]).select(
        *name_counts.columns, "pct", "rank_no"
    )


def clients_by_type(clients: DataFrame) -> DataFrame:
    """Rank client types by client count."""
    return rank_categories(
        _count_clients(clients, "client_type"), "client_type", "n_clients"
    )


def client_name_frequency(
    spark: SparkSession, data_dir: str, top: int = TOP_NAMES
) -> DataFrame:
    """List the most common client names and their share of all clients."""
    return most_common_names(
        deduplicate_clients(Inputs(spark, data_dir).client_list), top
    )


def keyword_name_frequency(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = SEARCH_TERMS
) -> DataFrame:
    """For each search term, list the client names that contain it and their share of the matches."""
    return names_by_term(
        deduplicate_clients(Inputs(spark, data_dir).client_list), terms
    )


def client_type_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of clients for each type."""
    return clients_by_type(build_clients(Inputs(spark, data_dir).client_list))


def unclassified_name_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in client names for the two catch-all types, as candidates for new keywords."""
    clients = build_clients(Inputs(spark, data_dir).client_list)
    # Append a null sentinel term per client so that the same pass also counts the clients of each type.
    terms = F.array_append(distinct_words(F.col("client_name")), F.lit(None))
    catch_all_terms = F.explode(
        F.when(F.col("client_type").isin(*CATCH_ALL_TYPES), terms)
    )
    counts = materialize(
        _count_clients(
            clients.withColumn("term", catch_all_terms), "client_type", "term"
        )
    )
    type_sizes = counts.filter("term IS NULL").selectExpr(
        "client_type", "n_clients AS type_size"
    )
    return (
        lookup_join(counts.filter("term IS NOT NULL"), type_sizes, ["client_type"])
        .withColumn("pct", percent(F.col("n_clients"), F.col("type_size")))
        .drop("type_size")
    )


def approx_frequent_names(
    spark: SparkSession, data_dir: str, min_share: float = FREQUENT_NAME_SHARE
) -> DataFrame:
    """Detect placeholders and other frequent names in the raw client list without shuffling it."""
    frequent_names = frequent_values(
        Inputs(spark, data_dir).client_list, "client_name", min_share
    )
    return frequent_names.withColumnRenamed("n_rows", "approx_rows")
