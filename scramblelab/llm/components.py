"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import kept


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def _downward(edges: DataFrame) -> DataFrame:
    return edges.where("a > b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has the columns ``a`` and ``b``; rows with a null or with equal
    ends link nothing.  Returns ``node`` and ``root`` for every node that isn't
    itself the smallest of its component.  Each pass links a node's neighbours to
    the smallest of them, so the number of passes grows with the logarithm of a
    component's width.  A node with very many links is a skewed join key, which
    adaptive execution splits; its minimum is taken before the shuffle.
    """
    edges = kept(_downward(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                           .where("a is not null and b is not null")))
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = mark
        both = edges.union(edges.select("b", "a"))
        large = _downward(both.join(_lowest(both), "a").where("b > a")
                          .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        lows = _lowest(large)
        small = large.join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = kept(_downward(small.union(lows)))
