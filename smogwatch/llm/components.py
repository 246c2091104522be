"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_least(pairs: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node itself, to the least among them."""
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    joined = pairs.join(least, "a")
    return joined.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                                           F.struct("a", F.col("m").alias("b")))).alias("p")).select("p.*").where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """From links (a, b): each linked node ``a`` with ``b``, the least node of its component (itself left out).

    Alternates between linking larger neighbours and smaller neighbours to
    the least neighbour until every component is a star; the number of rounds
    grows with the logarithm of the longest path. Each round is checkpointed.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = _to_least(larger.where("a != b").distinct()).checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links
        state = now
