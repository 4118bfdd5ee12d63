"""Connected components of a table of links, by alternating star operations.

Each pass links every node's neighbours to the smallest of them, so chains
shorten quickly, and a node with very many links is only ever aggregated or
joined, never gathered. Passes are stored, so their plans do not pile up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.session import materialize


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connect(links: DataFrame) -> DataFrame:
    """id and component (its smallest id) of every id in the links' columns `a` and `b`, but for the smallest itself.

    Links from an id to itself or with a null end are ignored; repeated links count once.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    links = materialize(links.filter("a <> b").select(high, low).distinct())
    state = _fingerprint(links)
    least = F.min("low").over(Window.partitionBy("high"))
    while state[0]:
        both = links.union(links.select("low", "high")).withColumn("least", F.least("high", least))
        large = both.select(F.greatest("high", "low").alias("high"), F.col("least").alias("low"))
        # Dealt by one column, so the smallest neighbour is found where the copies are dropped.
        small = large.repartition("high").distinct().withColumn("least", least)
        small = small.select(F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"), F.col("least").alias("low"))
        links = materialize(small.distinct())
        before, state = state, _fingerprint(links)
        if state == before:
            break
    return links.select(F.col("high").alias("id"), F.col("low").alias("component"))
