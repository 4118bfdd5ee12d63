"""Customers grouped by the month of their first order and followed over the
months after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.dates import parse_order_date
from kirana.functions.money import as_double, exact_sum


def cohort_retention(lines: DataFrame) -> DataFrame:
    """One row for each starting month and number of months since in which
    its customers bought, in that order.

    Lines are first summed per customer and month. A customer then has at most
    one row for each month, however many lines it holds, and the window that
    finds its first month stays small. Lines without a readable date are left
    out.
    """
    month = F.trunc(parse_order_date("order_date"), "month")
    monthly = (
        lines.select("customer_id", month.alias("_month"), "sales")
        .where("_month is not null")
        .groupBy("customer_id", "_month")
        .agg(exact_sum("sales").alias("_sales"))
    )
    since_first = monthly.withColumn("_first", F.min("_month").over(Window.partitionBy("customer_id")))
    months_since = (F.year("_month") - F.year("_first")) * 12 + F.month("_month") - F.month("_first")
    active = since_first.groupBy("_first", months_since.cast("long").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("_sales").alias("_revenue")
    )
    # Every customer of a cohort is active in its first month.
    started = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("_first"))
    return (
        active.withColumn("cohort_customers", started)
        .select(
            F.date_format("_first", "yyyy-MM").alias("cohort_month"),
            "months_since",
            "cohort_customers",
            "active_customers",
            (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
            as_double("_revenue").alias("Revenue"),
        )
        .orderBy("cohort_month", "months_since")
    )
