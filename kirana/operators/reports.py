"""Sales reports over order lines (see :mod:`kirana.operators.lines`).

Each function takes order lines and returns a small report DataFrame; the
amount columns are exact sums returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.functions.dates import calendar_month, sliced_month
from kirana.functions.money import as_double, exact_amount
from kirana.operators.aggregates import exceeds_mean, rows_at_group_max, top_k, totals


def sales_by(lines: DataFrame, key: str, out: str = "Total_Sales") -> DataFrame:
    """Total sales per ``key`` value, largest first (NULL totals last)."""
    t = totals(lines, [key], out=out)
    return t.orderBy(F.col(out).desc_nulls_last()).select(key, as_double(out).alias(out))


def category_average_and_units(lines: DataFrame) -> DataFrame:
    """Mean line amount and total units per category."""
    return lines.groupBy("category").agg(
        as_double(F.avg(exact_amount("sales"))).alias("Average_Sales"),
        F.sum("quantity").cast("long").alias("Total_Quantity"),
    )


def with_month_key(lines: DataFrame, parse: bool = False) -> DataFrame:
    """Add ``Month``: sliced from the date text by default, or the calendar
    month of the parsed date with ``parse=True``."""
    month = calendar_month("order_date") if parse else sliced_month("order_date")
    return lines.withColumn("Month", month)


def monthly_revenue(lines: DataFrame, parse: bool = False) -> DataFrame:
    """Revenue per month key, in month order; months without lines are absent."""
    t = totals(with_month_key(lines, parse).select("Month", "sales"), ["Month"], out="Revenue")
    return t.orderBy(F.col("Month").asc_nulls_first()).select("Month", as_double("Revenue").alias("Revenue"))


def month_key(lines: DataFrame) -> DataFrame:
    """The sliced month key of every order line."""
    return lines.select("row_id", "order_date", sliced_month("order_date").alias("Month"))


def top_by_total(lines: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` values of ``key`` with the highest total sales; ties go to
    the smaller key, NULL key first."""
    t = totals(lines, [key])
    order = [F.col("Total_Sales").desc_nulls_last(), F.col(key).asc_nulls_first()]
    return top_k(t, order, k).select(key, as_double("Total_Sales").alias("Total_Sales"))


def bottom_by_total(lines: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` values of ``key`` with the lowest total sales; NULL totals
    first, ties to the smaller key, NULL key first."""
    t = totals(lines, [key])
    order = [F.col("Total_Sales").asc_nulls_first(), F.col(key).asc_nulls_first()]
    return top_k(t, order, k).select(key, as_double("Total_Sales").alias("Total_Sales"))


def lines_above_average(lines: DataFrame, amounts: DataFrame | None = None) -> DataFrame:
    """Lines whose amount is strictly above the mean line amount.

    ``amounts`` (one ``sales`` row per line, defaults to ``lines``) feeds the
    mean; passing a narrow projection keeps the mean's pass to one column.
    """
    source = lines if amounts is None else amounts
    return lines.where(exceeds_mean(exact_amount("sales"), source))


def top_line_per_customer(lines: DataFrame) -> DataFrame:
    """Lines equal to their customer's largest line amount; ties all stay."""
    return rows_at_group_max(lines, "customer_id", "sales")


def duplicate_keys(lines: DataFrame, key: str = "order_id", out: str = "duplicate_count") -> DataFrame:
    """Values of ``key`` found on more than one line, with their line counts.

    For ``order_id`` these are multi-line orders, not faults.
    """
    counts = lines.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    return counts.where(F.col(out) > 1)


def required_field_check(lines: DataFrame) -> DataFrame:
    """Lines missing a customer name, a product name or an amount, in one scan."""
    return lines.agg(
        F.count_if(F.col("customer_name").isNull()).alias("missing_customer_names"),
        F.count_if(F.col("product_name").isNull()).alias("missing_product_names"),
        F.count_if(F.col("sales").isNull()).alias("missing_sales"),
    )
