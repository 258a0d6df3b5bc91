"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least, when

from shelfcast.llm.skew import salted_left_join, with_group_totals
from shelfcast.sources.staging import Materializer


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(expr("stack(2, node, 1, parent, 0) AS (node, is_child)"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined = salted_left_join(edges, grandparents, "parent", "node")
    return joined.select("node", coalesce("grandparent", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach every node and all its other parents to its smallest parent."""
    edges = with_group_totals(edges, ["node"], "parent", smallest=(F.min, "parent"))
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return edges.select(child.alias("node"), col("smallest").alias("parent")).distinct()


def connected_components(links: DataFrame, store: Materializer) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node reachable from it.

    ``links`` is a two-column edge list. The smallest node of a component has no output row. The
    number of iterations is logarithmic in the longest path, and the edge count never increases.
    """
    endpoint_cols = links.columns
    edges = links.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    edges = store(edges.filter("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges))))
    return edges.withColumnRenamed("parent", "component")
