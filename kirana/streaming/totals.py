"""Running totals kept current as order lines are ingested.

The totals streams read the deduplicated sales table written by
:mod:`kirana.streaming.ingest` as a file stream: every stored file holds
order lines that are new to the table, so each line is counted once however
often it was delivered, and a late line is counted whenever it lands (no
watermark ever drops a group). The streaming state holds one entry per
group (month, region, customer), not per line. Two ways to keep the table:

- :func:`start_running_totals` (complete mode) replaces the totals table
  with the full result each micro-batch; right for few groups such as
  months or regions.
- :func:`start_merged_totals` (update mode) merges only the groups that
  changed into a table partitioned by a hash of the key and rewrites only
  the touched partitions; right for many groups such as customers.

Both make a replayed micro-batch harmless: it writes the same values again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kirana.functions.dates import calendar_month
from kirana.functions.money import exact_sum
from kirana.operators.ranking import null_safe_join
from kirana.streaming.ingest import BLOCK_COLUMN, path_exists

#: Partition column of merged totals tables: a hash bucket of the key.
KEY_BUCKET = "key_bucket"


def sales_table_stream(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """The sales table as a stream of newly stored order lines."""
    full = StructType([*schema.fields]).add(BLOCK_COLUMN, "long")
    return spark.readStream.schema(full).parquet(table_path).drop(BLOCK_COLUMN)


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per calendar month (every landed date style read)."""
    return lines.groupBy(calendar_month("order_date").alias("Month")).agg(exact_sum("sales").alias("Revenue"))


def sales_by_region(lines: DataFrame) -> DataFrame:
    """Total sales per region."""
    return lines.groupBy("region").agg(exact_sum("sales").alias("Total_Sales"))


def customer_totals(lines: DataFrame) -> DataFrame:
    """Total sales per customer id and name."""
    return lines.groupBy("customer_id", "customer_name").agg(exact_sum("sales").alias("Total_Sales"))


def required_field_check(lines: DataFrame) -> DataFrame:
    """Lines missing a customer name, a product name or a sales amount."""
    return lines.groupBy().agg(
        F.count_if(F.col("customer_name").isNull()).alias("missing_customer_names"),
        F.count_if(F.col("product_name").isNull()).alias("missing_product_names"),
        F.count_if(F.col("sales").isNull()).alias("missing_sales"),
    )


def start_running_totals(
    lines: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    target_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``aggregate(lines)`` current in the table at ``target_path``."""
    totals = aggregate(lines)

    def replace(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(target_path)

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(replace)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def merge_totals(batch: DataFrame, keys: Sequence[str], target_path: str, buckets: int) -> None:
    """Merge updated groups into the totals table at ``target_path``.

    Only the partitions (hash buckets of ``keys``) that hold an updated
    group are read and rewritten. The merged partitions are checkpointed to
    ``spark.checkpoint.dir`` before the overwrite, so the old rows are never
    read from files that the overwrite replaces.
    """
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")
    updated = batch.withColumn(KEY_BUCKET, bucket).persist()  # read by each step below
    merged = updated
    if path_exists(spark, target_path):
        touched = [r[0] for r in updated.select(KEY_BUCKET).distinct().collect()]
        old = spark.read.schema(updated.schema).parquet(target_path).where(F.col(KEY_BUCKET).isin(touched))
        kept = null_safe_join(old, updated.select(*keys), list(keys), "left_anti")
        merged = kept.unionByName(updated).checkpoint(eager=True)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(KEY_BUCKET)
        .parquet(target_path)
    )
    updated.unpersist()


def start_merged_totals(
    lines: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    target_path: str,
    checkpoint: str,
    buckets: int = 64,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``aggregate(lines)`` current in the table at ``target_path`` by
    merging the groups each micro-batch changes (update mode)."""
    totals = aggregate(lines)
    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, _epoch: merge_totals(batch, keys, target_path, buckets))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_totals(spark: SparkSession, target_path: str, amounts: tuple[str, ...] = ()) -> DataFrame:
    """The current totals, exact amounts returned as doubles."""
    df = spark.read.parquet(target_path).drop(KEY_BUCKET)
    return df.select(*[F.col(c).cast("double").alias(c) if c in amounts else F.col(c) for c in df.columns])
