"""Skew-safe ranking and numbering against plain single-partition windows."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from kirana.operators.ranking import number_within, rank_desc, rows_before, top_rank_desc


def _values(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if rnd.random() < 0.4 else f"g{rnd.randrange(30)}"
        if rnd.random() < 0.1:
            group = None
        value = None if rnd.random() < 0.05 else float(rnd.randrange(50))
        rows.append((i, group, value, f"o{rnd.randrange(5)}"))
    return rows


def test_rank_desc_equals_plain_rank(spark):
    df = spark.createDataFrame(_values(1, 3000), "id long, g string, v double, o string").withColumn(
        "v", F.col("v").cast("decimal(18,4)")
    )
    plain = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())))
    want = {r["id"]: r["r"] for r in plain.collect()}
    for levels in (1, 2):
        got = {r["id"]: r["r"] for r in rank_desc(df, "v", "r", buckets=4, levels=levels).collect()}
        assert got == want, levels


def test_number_within_equals_row_number(spark):
    df = spark.createDataFrame(_values(2, 4000), "id long, g string, v double, o string")
    got = Counter(tuple(r) for r in number_within(df, ["g"], "v", "o", "n", ranges=8).collect())
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), F.col("o").asc())
    plain = df.select("g", "v", "o", F.row_number().over(w).alias("n"))
    assert got == Counter(tuple(r) for r in plain.collect())


def test_rows_before_with_fixed_blocks(spark):
    df = spark.createDataFrame([("f", i, i % 3) for i in range(1, 2001)], "f string, k long, w long")
    got = {r["k"]: r["_before"] for r in rows_before(df, ["f"], "k", ["k"], "w", 0, block_size=64).collect()}
    running, want = 0, {}
    for i in range(1, 2001):
        want[i] = running
        running += i % 3
    assert got == want


def test_a_group_of_equal_values_is_numbered_by_several_tasks(spark):
    rows = [("hot", 1.0, f"o{i:05}") for i in range(6000)] + [(f"g{i % 50}", float(i), "o") for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double, o string")
    numbered = number_within(df, ["g"], "v", "o", "n", ranges=16)
    got = {(r.o, r.n) for r in numbered.where("g = 'hot'").collect()}
    assert got == {(f"o{i:05}", i + 1) for i in range(6000)}
    before = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        tasks = number_within(df, ["g"], "v", "o", "n", ranges=16).where("g = 'hot'").groupBy(F.spark_partition_id())
        sizes = [r["count"] for r in tasks.count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert sum(sizes) == 6000
    assert max(sizes) < 3000


def test_top_rank_keeps_ties_and_nulls(spark):
    rows = [(i, v) for i, v in enumerate([5, 5, 5, 4, 3, None, None])]
    df = spark.createDataFrame(rows, "id long, v long")
    for k in range(0, 9):
        got = {r["id"]: r["r"] for r in top_rank_desc(df, "v", "r", k).collect()}
        plain = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())))
        want = {r["id"]: r["r"] for r in plain.collect() if r["r"] <= k}
        assert got == want, k


def test_name_with_a_third_of_all_rows_is_numbered_right(spark):
    rnd = random.Random(5)
    rows = [("hot" if i % 3 == 0 else f"n{i % 97}", float(rnd.randrange(10000)), f"o{i}") for i in range(9000)]
    df = spark.createDataFrame(rows, "g string, v double, o string")
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), F.col("o").asc())
    plain = Counter(tuple(r) for r in df.select("g", "v", "o", F.row_number().over(w).alias("n")).collect())
    for ranges in (None, 1, 16):
        assert Counter(tuple(r) for r in number_within(df, ["g"], "v", "o", "n", ranges=ranges).collect()) == plain
