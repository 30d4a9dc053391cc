"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesline.sources.sinks import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to ``node, component``, the smallest node that links reach.

    Alternates two steps that hang each node's neighbours on its smallest neighbour, until every
    node hangs on the smallest of its component. The rounds grow with the logarithm of the
    component's size, and no node's neighbours are gathered in one place. Links with a null end
    or of a node to itself add nothing.
    """
    def hang(edges: DataFrame, larger: bool) -> DataFrame:
        """For each node, hang its larger neighbours, or itself and its smaller ones, on the smallest."""
        both = edges.union(edges.select("b", "a")) if larger else edges
        least = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
        near = both.join(least, both["a"] == least["node"])
        if larger:
            out = near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            out = near.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        return out.where(F.col("a") != F.col("b")).distinct()

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where((F.col("a") != F.col("b")) & links["a"].isNotNull() & links["b"].isNotNull())
                        .distinct(), "links")
    before = state(edges)
    while before[0]:
        edges = materialize(hang(hang(edges, True), False), "links")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
