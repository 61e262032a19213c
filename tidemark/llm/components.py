"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` holds node pairs in columns ``a`` and ``b`` (longs). The result
    is ``(node, root)`` for each node in a link to a smaller one; roots and
    unlinked nodes are left out. Links with a null end or two equal ends
    mean nothing. Each step points nodes at the smallest neighbour they know
    of, first from the larger side and then from the smaller, until every
    component is one star. Steps are hash aggregates and joins, so no task
    holds a component, and the number of steps grows with the logarithm of
    the number of nodes.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = stored(edges, "component_links"), None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        smaller = smaller.select("a", F.col("least").alias("b")).union(smaller.select("b", "least")).where("a <> b")
        edges = stored(smaller.distinct(), "component_links")
