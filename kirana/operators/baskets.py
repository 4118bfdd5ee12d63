"""Which products are bought in the same order, and how much more often than
by chance.

Every pair of an order's products counts, so an order of *n* products makes
about n² / 2 pairs. Ordinary orders are joined to themselves as they are. An
order with more than :data:`BLOCK_PRODUCTS` products is dealt into blocks, and
each pair of blocks is a join key of its own, so the pairs of one huge order
are made by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.session import materialize

#: Products of one order that are paired under one join key, on average.
BLOCK_PRODUCTS = 256


def product_pairs(listed: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Each pair (``product_a`` < ``product_b`` in binary order) of each order.

    ``listed`` holds each (``order_id``, ``product_id``) once. NULL ids pair
    with nothing.
    """
    sizes = listed.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block_products).alias("_blocks"))
    split = listed.join(sizes.where("_blocks > 1"), "order_id", "left")
    split = split.withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("product_id"), F.col("_blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    first = split.select("order_id", own.alias("_row"), every.alias("_column"), F.col("product_id").alias("product_a"))
    second = split.select("order_id", every.alias("_row"), own.alias("_column"), F.col("product_id").alias("product_b"))
    pairs = first.join(second, ["order_id", "_row", "_column"]).where("product_a < product_b")
    return pairs.select("order_id", "product_a", "product_b")


def products_bought_together(lines: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """One row for each pair of products that share an order: the orders with
    both, with either one, and the lift (orders with both, over the number
    expected if products were bought independently)."""
    listed = materialize(lines.select("order_id", "product_id").distinct())
    together = product_pairs(listed, block_products).groupBy("product_a", "product_b")
    together = together.agg(F.count(F.lit(1)).alias("orders_together"))
    per_product = listed.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    for side in ("a", "b"):
        counts = per_product.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
        together = together.join(counts, f"product_{side}")
    all_orders = listed.select("order_id").distinct().agg(F.count(F.lit(1))).scalar()
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return together.select(
        "product_a",
        "product_b",
        "orders_together",
        "orders_a",
        "orders_b",
        (F.col("orders_together").cast("double") * all_orders / expected).alias("lift"),
    )
