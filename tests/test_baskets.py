"""Products bought in the same order, on invented orders."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from kirana.operators import baskets


def test_pairs_and_lift_by_hand(spark):
    lines = [("O1", "p"), ("O1", "p"), ("O1", "q"), ("O2", "q"), ("O2", "p"), ("O2", "Z"), ("O3", "q"), ("O4", "r")]
    found = baskets.products_bought_together(spark.createDataFrame(lines, "order_id string, product_id string"))
    # Upper case sorts before lower case.
    assert {tuple(r) for r in found.collect()} == {
        ("p", "q", 2, 2, 3, 2 * 4 / 6),
        ("Z", "p", 1, 1, 2, 1 * 4 / 2),
        ("Z", "q", 1, 1, 3, 1 * 4 / 3),
    }


def test_a_huge_order_is_paired_in_blocks(spark):
    orders = {"huge": range(300), "small": range(3), "single": range(1)}
    listed = spark.createDataFrame([(o, f"p{i:03}") for o, ids in orders.items() for i in ids], "order_id string, product_id string")
    pairs = baskets.product_pairs(listed, block_products=20)
    want = Counter((o, f"p{a:03}", f"p{b:03}") for o, ids in orders.items() for a, b in combinations(ids, 2))
    assert Counter(tuple(r) for r in pairs.collect()) == want
    # With 15 blocks there are 225 keys; no task makes a large share of the pairs.
    before = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        tasks = baskets.product_pairs(listed, block_products=20).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert max(r["count"] for r in tasks) < 0.4 * sum(want.values())
