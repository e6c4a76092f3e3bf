"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescout.llm.text import cut


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node that it reaches.

    ``links`` has long columns ``a`` and ``b``; direction, repeats, loops and nulls don't
    matter.  Returns ``(node, component)`` for all nodes that aren't the smallest of their
    own component.  Each round hangs a node's larger neighbours, then its smaller ones, on
    the smallest of them, so the longest path shrinks by a constant factor and links never
    outnumber those given.  No node's links meet in one task: the minimum is aggregated
    first and joined back, and skewed joins can be split.
    """
    stars = cut(_downward(links, "a", "b"))
    seen = _signature(stars)
    while True:
        both = stars.union(stars.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _downward(both.join(low, "a").where("b > a"), "b", "m")
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        hung = large.join(low, "a")
        stars = cut(_downward(hung.select("b", "m").union(hung.select("a", "m")), "b", "m"))
        now = _signature(stars)
        if now == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now


def _downward(df: DataFrame, x: str, y: str) -> DataFrame:
    """Distinct links from the larger node ``a`` to the smaller node ``b``."""
    return (df.where(F.col(x) != F.col(y))
            .select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct())


def _signature(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
