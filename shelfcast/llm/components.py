"""Distributed connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The edge count never increases, and long chains shrink geometrically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.tables import store, with_group_extreme


def connected_components(links: DataFrame) -> DataFrame:
    """Compute a materialised table of `node` and `root` from an edge list with two id columns.

    The root is the smallest node in its component. Roots and isolated nodes have no row of their own.
    """
    endpoints = links.toDF("one", "other").filter("one != other")
    edges = store(
        endpoints.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        )
    )
    while not _is_forest_of_stars(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add `component`: the node's root from `connected_components`, defaulting to the node itself."""
    joined = df.join(components.toDF(node_col, "component"), node_col, "left")
    return joined.withColumn("component", F.coalesce("component", node_col))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (centre, neighbour)"
    )
    min_endpoint = F.least("centre", "neighbour")
    stars = with_group_extreme(
        symmetric_edges, "root", F.min, min_endpoint, ["centre"], "neighbour"
    )
    return stars.filter("neighbour > centre").selectExpr("neighbour AS node", "root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    stars = with_group_extreme(
        edges, "smallest", F.min, F.col("root"), ["node"], "root"
    )
    return stars.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots, and no root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, node, false, root, true) AS (id, as_root)")
    is_unconverged = F.expr(
        "count_if(NOT as_root) + int(bool_or(as_root)) > 1 AS tangled"
    )
    return endpoints.groupBy("id").agg(is_unconverged).filter("tangled").count() == 0
