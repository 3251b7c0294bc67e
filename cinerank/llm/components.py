"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.lineage import written


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Each node passes the least node it knows to its larger (or its smaller) neighbours.

    ``links`` holds rows ``a > b``. Only the least neighbour per node is gathered, never the list.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = both.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("a", "least").alias("least"))
    told = both.join(least, F.col("a") == F.col("node"))
    passed = told.filter("b > a") if larger else told.filter("b > least")
    out = passed.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        out = out.unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return out.distinct()


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Rows ``(node, root)`` for every node of ``links`` (columns ``a``, ``b``): root is the least
    node of its component.

    Alternates large-star and small-star rounds, which keep components and flatten each to a star
    in a number of rounds that grows with the logarithm of its size. Every round is written, so a
    lost executor costs at most one round.
    """
    current = written(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct(), "components")
    state = None
    for _ in range(max_rounds):
        current = written(_star(_star(current, larger=True), larger=False), "components")
        # The set of links is a fixed point exactly when its size and checksum stay the same.
        after = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == state:
            roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        state = after
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
