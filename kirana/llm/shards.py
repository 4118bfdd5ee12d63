"""Contiguous shards of near-equal byte size, from global prefix sums.

Rows are put in document order in ranges; each range's total gives the next
one's starting offset, so a row's place in the whole corpus is known without
bringing all rows together. Shards are cut at equal steps of the total.

A null text counts as empty. Rows with a null or repeated doc_id are kept;
equal ids follow one another. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.session import materialize
from kirana.sources.tables import read_table


def shard_by_bytes(docs: DataFrame, shards: int = 16) -> DataFrame:
    """doc_id, size, text_crc32, shard and the row's slot in its shard.

    A row belongs to the shard in which its middle byte falls, so a shard's
    size differs from an equal share by less than one text at either end.
    """
    text = F.coalesce("text", F.lit(""))
    order = ["doc_id", "text_crc32", "size"]
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    # Ranges are drawn from a sample, so they are stored once and not drawn again by later reads.
    ranged = materialize(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))

    totals = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "range",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    here = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        ranged.withColumns({"bytes_here": F.sum("size").over(here), "rows_here": F.count("*").over(here)})
        .join(F.broadcast(offsets), "range")  # one row for each partition
        .withColumn("middle", 2 * (F.col("bytes_before") + F.col("bytes_here")) - F.col("size"))
        .withColumn("shard", F.expr(f"int(middle * {shards} div (2 * all_bytes))"))
        .withColumn("place", F.col("rows_before") + F.col("rows_here") - 1)
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first_place"))
    return placed.join(F.broadcast(first), "shard").select(  # one row for each shard
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first_place")).alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal size."""
    placed = shard_by_bytes(read_table(spark, folder, "documents"), 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
