"""The data-quality summary of the order lines, kept current as they land.

Three running results make up the one-row report:

- the delivered rows, copies included, counted from the landing stream;
- the lines and their missing fields, counted from the ingested sales table;
- the orders with more than one line. Streaming state holds each order's
  number of lines, so an order is stored once its second line lands, however
  late, and is not counted again for later ones.

Each resumes from a checkpoint of its own, and a replayed micro-batch writes
the same values again.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kirana.streaming.ingest import path_exists
from kirana.streaming.totals import start_merged_totals, start_running_totals

#: Fields whose absence is reported, with the name of each count.
REPORTED_FIELDS = {
    "customer_name": "missing_customer_names",
    "product_name": "missing_product_names",
    "sales": "missing_sales",
    "order_date": "missing_order_dates",
}


def delivered_rows(landing: DataFrame) -> DataFrame:
    """All rows that landed."""
    return landing.groupBy().agg(F.count(F.lit(1)).alias("total_rows"))


def line_counts(lines: DataFrame) -> DataFrame:
    """The order lines, and those with a reported field missing."""
    missing = [F.count_if(F.col(field).isNull()).alias(name) for field, name in REPORTED_FIELDS.items()]
    return lines.groupBy().agg(F.count(F.lit(1)).alias("distinct_lines"), *missing)


def multi_line_orders(lines: DataFrame) -> DataFrame:
    """Orders with more than one line so far."""
    return lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1")


def start_quality_report(
    landing: DataFrame, lines: DataFrame, target: str, checkpoint: str, buckets: int = 64, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the streams that keep the report under ``target`` current.

    ``landing`` streams the landed rows and ``lines`` the ingested sales table
    (:func:`kirana.streaming.totals.sales_table_stream`).
    """

    def places(name: str) -> tuple[str, str]:
        return posixpath.join(target, name), posixpath.join(checkpoint, name)

    return [
        start_running_totals(landing, delivered_rows, *places("delivered"), available_now),
        start_running_totals(lines, line_counts, *places("lines"), available_now),
        start_merged_totals(lines, multi_line_orders, ["order_id"], *places("orders"), buckets, available_now),
    ]


def read_quality_report(spark: SparkSession, target: str) -> DataFrame:
    """The current report, one row; its columns are those of the batch report."""
    delivered = spark.read.parquet(posixpath.join(target, "delivered"))
    lines = spark.read.parquet(posixpath.join(target, "lines"))
    orders = F.lit(0)
    # No order may have had a second line yet.
    path = posixpath.join(target, "orders")
    if path_exists(spark, path):
        stored = spark.read.schema("order_id string, lines long, key_bucket int").parquet(path)
        orders = stored.agg(F.count(F.lit(1))).scalar()
    total = delivered.agg(F.max("total_rows")).scalar()
    return lines.select(
        total.alias("total_rows"),
        "distinct_lines",
        (total - F.col("distinct_lines")).alias("repeated_rows"),
        "missing_customer_names",
        "missing_product_names",
        "missing_sales",
        orders.cast("long").alias("multi_line_orders"),
        "missing_order_dates",
    )
