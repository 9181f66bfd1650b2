"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with an
    edge to another in ``a`` and ``b``. Edges are redrawn to ever smaller neighbours
    until each component is a star; every round's table is stored, and rounds grow
    with the logarithm of a component's size. Hot nodes are summed before they are
    shuffled and joined, never gathered."""
    pair = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    edges = stored(edges.where("a != b").select(*pair).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = (both.join(least, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        joined = larger.join(least, "a")
        smaller = (joined.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .union(joined.select("a", F.col("least").alias("b"))).distinct())
        edges = stored(smaller, "edges")
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
