"""Connected components of an undirected graph.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of edges never grows, and the number of
iterations is logarithmic in the length of a chain.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.joins import Lookup
from cohortloom.sources.locations import materialise


def connected_components(raw_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``. The input is read twice."""
    edges = materialise(
        raw_edges.where(F.col(src_col) != F.col(dst_col))
        .select(F.greatest(src_col, dst_col), F.least(src_col, dst_col))
        .toDF("high", "low")
        .distinct()
    )
    for step in cycle((_large_star, _small_star)):
        if _is_star_forest(edges):
            break
        edges = materialise(step(edges).distinct())
    nodes = raw_edges.select(F.explode(F.array(src_col, dst_col)).alias("high"))
    return (
        edges.unionByName(nodes.withColumn("low", F.col("high")))
        .groupBy(F.col("high").alias("node"))
        .agg(F.min("low").alias("component"))
    )


def _build_min_neighbour_lookup(edges: DataFrame, join_key: str) -> Lookup:
    """Map each node that has a smaller neighbour to its minimum neighbour, keyed by ``join_key``."""
    return Lookup(
        edges.groupBy(F.col("high").alias(join_key)).agg(F.min("low").alias("least")),
        [join_key],
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = _build_min_neighbour_lookup(edges, "low").join_to(
        edges, "left", spread_by="high"
    )
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its minimum neighbour."""
    joined = _build_min_neighbour_lookup(edges, "high").join_to(
        edges, "inner", spread_by="low"
    )
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
    is_unconverged = (F.count("*") > 1) & (F.min("end") == 0)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
