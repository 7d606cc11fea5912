"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstock.session import materialize


def _lowest(links: DataFrame) -> DataFrame:
    """``links`` with the lowest end that each upper end is linked to; a node with very many links may be split."""
    lowest = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))
    return links.join(lowest, F.col("high") == F.col("node")).select("high", "low", "lowest")


def components(links: DataFrame) -> DataFrame:
    """``node, component``: the lowest node that each linked node reaches; those lowest ones have no row.

    ``links`` has two columns of one type, in any direction; links of a node to
    itself are ignored, null ends aren't allowed. Each round hangs a node's
    upper neighbours below its lowest one, then does the same with its lower
    neighbours, until every node hangs directly below the lowest of its
    component. The number of rounds grows with the logarithm of the longest
    path. Each round is written to the shared folder.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high != low").distinct()
    edges = materialize(edges, "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        upper = _lowest(both).where("low > high").select(F.col("low").alias("high"), F.least("high", "lowest").alias("low"))
        upper = _lowest(upper.distinct())
        lower = upper.where("low != lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
        edges = materialize(upper.select("high", F.col("lowest").alias("low")).unionByName(lower).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state
