"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and in practice the iteration count is logarithmic in the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.operators.merge import prepare_skew_join_lookup
from quotemart.storage.scratch import materialize


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return prepare_skew_join_lookup(
        edges.groupBy("child").agg(F.min("parent").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's minimum parent."""
    grandparents = _get_min_parents(edges).withColumnRenamed("child", "parent")
    return edges.join(grandparents, "parent", "left").select(
        "child", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and all its other parents to its minimum parent."""
    child = F.col("child")
    parent = F.col("parent")
    min_parent = F.col("lowest")
    return edges.join(_get_min_parents(edges), "child").select(
        F.when(parent == min_parent, child).otherwise(parent).alias("child"),
        min_parent.alias("parent"),
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "node")
    )
    is_non_leaf_child = (F.max("is_child") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_non_leaf_child.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of an undirected ``source``-``target`` edge list with its ``component``.

    A component is identified by its minimum node, which is itself omitted from the output.
    """
    endpoint_columns = ("source", "target")
    edges = links.filter(F.col("source") != F.col("target")).select(
        F.greatest(*endpoint_columns).alias("child"),
        F.least(*endpoint_columns).alias("parent"),
    )
    while True:
        edges = materialize(edges.distinct(), "edges")
        if _is_star_forest(edges):
            return edges.select(
                F.col("child").alias("node"), F.col("parent").alias("component")
            )
        edges = _small_star(_large_star(edges))
