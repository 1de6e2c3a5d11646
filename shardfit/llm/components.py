"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from shardfit.llm.staging import skew_join, staged


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component. Roots are omitted.

    Uses only aggregations and equi-joins, so adjacency lists are never collected. Each iteration is materialised, and
    the number of iterations grows logarithmically with component size.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("root"),
    )
    edges = staged(edges.where(col("node") != col("root")).distinct())
    while not _is_forest_of_stars(edges):
        edges = staged(_small_star(_large_star(edges)))
    return edges


def with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``."""
    return df.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    rewired = skew_join(
        edges, _min_neighbors(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return rewired.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    rewired = skew_join(edges, _min_neighbors(edges), "node")
    rewired = rewired.select(explode(array("node", "root")).alias("node"), "lowest")
    return (
        rewired.where(col("node") != col("lowest"))
        .withColumnRenamed("lowest", "root")
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return True if every node that has a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_leaf", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("degree")
    )
    return degrees.where((col("is_leaf") == 1) & (col("degree") > 1)).count() == 0
