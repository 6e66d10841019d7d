"""Connected components of a graph given as pairs of linked nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import saved


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root) for every node that has a link to another; root is its component's least node.

    Alternates between tying every node's larger neighbours and its smaller neighbours to
    the least of them until nothing changes, which takes a number of steps that grows with
    the logarithm of the component size. Every step is written to shared storage. Links of
    a node to itself, nulls and repeated links change nothing.
    """
    pairs = links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
    pairs = saved(pairs.where("high <> low").distinct(), "links")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                pairs.select("low", "low").distinct()
            )
        before = state
        both = pairs.select(F.col("high").alias("x"), F.col("low").alias("y")).union(pairs.select("low", "high"))
        least = both.groupBy("x").agg(F.least("x", F.min("y")).alias("least"))
        larger = both.where("y > x").join(least, "x").select(F.col("y").alias("high"), F.col("least").alias("low"))
        larger = larger.where("high <> low").distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        pairs = saved(smaller.where("high <> low").union(least).distinct(), "links")
