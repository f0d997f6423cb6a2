"""Connected components of a large graph by rounds of aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.common import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge.

    ``edges`` has two long columns ``a`` and ``b``; the result has ``node`` and ``root``. Every round hangs
    each node's neighbours on the smallest node around it, first the larger neighbours, then the smaller
    ones, until nothing but stars is left, which takes about log(n) rounds. Only minima are gathered per
    node, so a node with very many neighbours is no burden. An empty graph gives no rows.
    """
    edges = cut_lineage(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
        larger = (both.filter("b > a").join(least, F.col("a") == F.col("u"))
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        smaller = larger.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), "m")
        joined = larger.join(smaller, F.col("a") == F.col("u"))
        edges = cut_lineage(joined.select("a", F.col("m").alias("b")).union(
            joined.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct())
