"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.llm.common import landed


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the (a, b) edges; root is the smallest node reachable.

    Large and small stars alternate: each node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows, until every edge points at a root. Each round is a
    grouped minimum and a join, and is written out, so neither lineage nor any group grows.
    Without edges the result is empty.
    """

    def larger_first(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()

    edges = landed(larger_first(edges), "components")
    before = None
    while not edges.isEmpty():
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = landed(larger_first(large), "components-large")

        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = landed(larger_first(small.unionAll(least.select("a", F.col("least").alias("b")))), "components-small")

        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
