"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHELF = 64  # products of one basket that are paired with as many others in one place


def basket_products(lines: DataFrame, valid_orders: DataFrame) -> DataFrame:
    """order_id and product_id, once for every product of a valid order."""
    return lines.select("order_id", "product_id").distinct().join(valid_orders.select("order_id"), "order_id", "left_semi")


def products_bought_together(baskets: DataFrame, shelf: int = SHELF) -> DataFrame:
    """Every pair of products that share a basket, with how much more often than by chance.

    A basket's products are dealt onto shelves of about `shelf` products by their hash, and
    each pair of shelves meets under a key of its own. A small basket has one shelf; one with
    very many products is spread over many tasks, none of which pairs more than two shelves.
    Pairs are counted before they are shuffled.
    """
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / shelf).cast("int").alias("shelves"))
    placed = baskets.join(sizes, "order_id").withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("shelves")).cast("int"))
    others = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shelves") - 1)))
    meeting = F.struct("order_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    met = others.select(meeting.alias("place"), "own", "product_id")
    left, right = (met.select("place", F.col("own").alias(f"own_{s}"), F.col("product_id").alias(f"product_{s}")) for s in "ab")
    # On one shelf each pair is taken once; between two, the lower shelf's products come first.
    once = "(place.low = place.high and product_a < product_b) or (own_a = place.low and own_b = place.high and own_a < own_b)"
    pairs = left.join(right, "place").where(once)
    pairs = pairs.groupBy(F.least("product_a", "product_b").alias("product_a"), F.greatest("product_a", "product_b").alias("product_b"))
    together = pairs.agg(F.count(F.lit(1)).alias("orders_together"))

    held = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    for side in "ab":
        own = held.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
        together = together.join(own, f"product_{side}")
    n = sizes.agg(F.count(F.lit(1))).scalar()
    lift = F.col("orders_together").cast("double") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return together.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
