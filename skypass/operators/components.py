"""Connected components by alternating star contraction (Kiveris et al., *Connected Components in MapReduce and
Beyond*, 2014). Long chains shorten geometrically, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skypass.operators.joins import skew_join
from skypass.sources.scratch import materialize

_EDGES_PER_TILE = 1_000_000


def _get_min_neighbours(edges: DataFrame, node: str) -> DataFrame:
    """Return the minimum neighbour of each node that has a smaller one, with the node in the column named ``node``."""
    return edges.groupBy(F.col("high").alias(node)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Relink each node's larger neighbours to its minimum neighbour. A skew join spreads hub nodes across tasks."""
    min_neighbours = _get_min_neighbours(edges, "low")
    joined = skew_join(
        edges,
        min_neighbours,
        ["low"],
        by=["high"],
        tile_rows=_EDGES_PER_TILE,
        how="left",
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = edges.join(_get_min_neighbours(edges, "high"), "high")
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(is_leaf) AND count(*) > 1 AS open"))
        .where("open")
        .isEmpty()
    )


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node of its component."""
    edges = links.select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    ).where("high > low")
    edges = materialize(edges.distinct(), "edges")
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.toDF("node", "root")
