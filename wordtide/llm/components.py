"""Connected components of a graph given as an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.corpus import settle


def components(input_edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), label each non-root `node` with the minimum node id in its `component`.

    Each iteration hooks a node to its smallest neighbour, shortcuts the parent pointers and redirects
    all other edges to the parents (Liu and Tarjan, 2019). The edge count never grows, and long paths
    halve every iteration. High-degree nodes are only aggregated or joined against a materialized
    table, where Spark can split skewed partitions.
    """
    edges = settle(
        _canonicalize_edges(input_edges, F.col("a"), F.col("b"), F.lit(True)), "links"
    )
    while not edges.filter("moved").isEmpty():
        parents = settle(
            edges.groupBy("high").agg(F.min("low").alias("parent")), "parents"
        )
        low_parents = parents.toDF("low", "low_parent")
        joined = edges.join(parents, "high").join(low_parents, "low", "left")
        is_parent_edge = F.col("low") == F.col("parent")
        changed = ~is_parent_edge | F.col("low_parent").isNotNull()
        endpoints = F.when(is_parent_edge, F.col("high")).otherwise(
            F.col("parent")
        ), F.coalesce("low_parent", "low")
        edges = settle(_canonicalize_edges(joined, *endpoints, changed), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _canonicalize_edges(
    df: DataFrame, a: Column, b: Column, changed: Column
) -> DataFrame:
    edges = df.filter(a != b).select(
        F.greatest(a, b).alias("high"),
        F.least(a, b).alias("low"),
        changed.alias("moved"),
    )
    return edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
