"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from wardlight.operators.joins import salted_lookup_join
from wardlight.session import materialize_as_parquet


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return ``(node, root)`` for every node except the minimum (root) of each component.

    The edge count never grows, and the number of iterations is logarithmic in component size. Neighbours of
    high-degree nodes are only aggregated to a minimum or joined, never collected into one row.
    """
    edges = materialize_as_parquet(
        input_edges.filter("a != b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root"
        )
    )
    while not _has_converged(edges):
        edges = materialize_as_parquet(
            _small_star(materialize_as_parquet(_large_star(edges)))
        )
    return edges


def _min_neighbors(edges: DataFrame, key_column: str) -> DataFrame:
    return (
        edges.groupBy(col("node").alias(key_column))
        .agg(F.min("root").alias("least"))
        .hint("merge")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour. Roots become hot keys, so the join is salted."""
    joined = salted_lookup_join(edges, _min_neighbors(edges, "root"), ["root"])
    return joined.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbors(edges, "node"), "node")
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, has_root)"
    )
    vertex_status = endpoints.groupBy("vertex").agg(
        (bool_or("has_root") & (count("*") > 1)).alias("tangled")
    )
    return vertex_status.filter("tangled").count() == 0
