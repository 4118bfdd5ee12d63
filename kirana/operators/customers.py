"""Customer analytics over order lines: totals, above-average customers,
order counts, rankings and leaderboards.

Grouping keys differ by report and are part of each report's definition:
some reports group by (customer_id, customer_name), others by the name
alone, which merges namesakes. Names compare by exact text and a NULL name
is a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.functions.money import as_double, exact_sum
from kirana.operators.aggregates import exceeds_mean, totals
from kirana.operators.ranking import number_within, rank_desc, top_rank_desc

ID_AND_NAME = ("customer_id", "customer_name")
NAME = ("customer_name",)

#: Columns of the customers entity table.
CUSTOMER_COLUMNS = ("customer_id", "customer_name", "segment", "country", "city", "state", "region")


def customer_totals(lines: DataFrame, keys: Sequence[str] = ID_AND_NAME) -> DataFrame:
    """Exact total sales per customer key (still a decimal)."""
    return totals(lines, keys)


def _doubled(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*[as_double(c).alias(c) if c in ("Total_Sales",) else F.col(c) for c in cols])


def totals_report(lines: DataFrame, keys: Sequence[str] = ID_AND_NAME) -> DataFrame:
    """Total sales per customer key, as doubles."""
    return _doubled(customer_totals(lines, keys), [*keys, "Total_Sales"])


def above_average_customers(lines: DataFrame, keys: Sequence[str] = ID_AND_NAME) -> DataFrame:
    """Customers whose total is strictly above the mean of the non-NULL
    customer totals (the mean of totals, not of lines)."""
    t = customer_totals(lines, keys)
    out = t.where(exceeds_mean("Total_Sales", t))
    return _doubled(out, [*keys, "Total_Sales"])


def single_order_customers(lines: DataFrame, key: str = "customer_name") -> DataFrame:
    """Customers whose lines carry exactly one distinct order id."""
    orders = lines.groupBy(key).agg(F.count_distinct("order_id").alias("Total_Orders"))
    return orders.where(F.col("Total_Orders") == 1).select(key, F.col("Total_Orders").cast("long"))


def max_line_per_customer(lines: DataFrame, key: str = "customer_name") -> DataFrame:
    """Largest single line amount per customer (a line, not an order total)."""
    return lines.groupBy(key).agg(F.max("sales").alias("Highest_Order_Value"))


def ranked_customers(lines: DataFrame, keys: Sequence[str] = NAME, rank_col: str = "Sales_Rank") -> DataFrame:
    """Every customer with its total and SQL ``RANK`` by total, descending,
    NULL totals last; exact for any number of customers (see
    :func:`kirana.operators.ranking.rank_desc`)."""
    ranked = rank_desc(customer_totals(lines, keys), "Total_Sales", rank_col)
    return _doubled(ranked, [*keys, "Total_Sales", rank_col])


def top_ranked_customers(lines: DataFrame, max_rank: int = 3, key: str = "customer_name") -> DataFrame:
    """Customers ranked ``max_rank`` or better; ties can give more rows."""
    ranked = top_rank_desc(customer_totals(lines, [key]), "Total_Sales", "Sales_Rank", max_rank)
    return _doubled(ranked, [key, "Total_Sales", "Sales_Rank"])


def number_customer_lines(lines: DataFrame, key: str = "customer_name") -> DataFrame:
    """Number each customer's lines 1, 2, 3... from the largest amount down
    (NULL amounts last, ties by order id); counts lines, not orders."""
    numbered = number_within(lines, [key], "sales", "order_id", "Order_Number")
    return numbered.select(key, "order_id", "sales", "Order_Number")


def leaderboard(lines: DataFrame) -> DataFrame:
    """Rank (customer_id, customer_name) pairs by total; shown by name, so
    namesakes give separate rows with the same name."""
    ranked = ranked_customers(lines, ID_AND_NAME, "Customer_Rank")
    return ranked.select("customer_name", "Total_Sales", "Customer_Rank")


def joined_customer_totals(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Totals of the customers table joined to the lines on customer id,
    grouped by the customers row's (customer_id, customer_name).

    The join inflates by design: a customer with *m* rows in the customers
    table has every line counted *m* times, and a name
    variant receives the lines of all its id's names. The join is rewritten
    as aggregate-then-join: lines are summed per id and customers rows are
    counted per (id, name) before the two small results meet, which gives
    the same totals without materialising *m* copies of a hot customer's
    lines. Prefer :func:`leaderboard` for true totals. ``customers`` is the
    customers entity table (:func:`kirana.operators.entities.extract_customers`).
    """
    per_id = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        exact_sum("sales").alias("_id_sales")
    )
    rows = customers.where(F.col("customer_id").isNotNull()).groupBy(*ID_AND_NAME).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    joined = rows.join(per_id, "customer_id")
    return joined.select(*ID_AND_NAME, (F.col("_id_sales") * F.col("_rows")).alias("Total_Sales"))


def joined_leaderboard(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Rank the joined (inflated) customer totals, sorted by rank."""
    t = joined_customer_totals(customers, lines)
    ranked = rank_desc(t, "Total_Sales", "Customer_Rank")
    out = ranked.orderBy("Customer_Rank", F.col("customer_name").asc_nulls_first())
    return _doubled(out, ["customer_name", "Total_Sales", "Customer_Rank"])


def customer_master(deliveries: DataFrame) -> DataFrame:
    """One record for each ``customer_id``, so that joining lines to it keeps
    every line once.

    ``customer_name`` is the spelling on most of the customer's lines (ties to
    the smallest in binary order; NULL only if no line has a name). Segment and
    address are those of the line that landed last (ties to the largest
    ``row_id``), taken together. ``deliveries`` holds each line once, with its
    ``row_id`` and ``loaded_at``. Lines are counted per customer and name
    first, so a hot customer is a few rows by the second aggregate.
    """
    address = [c for c in CUSTOMER_COLUMNS if c not in ID_AND_NAME]
    per_name = deliveries.groupBy(*ID_AND_NAME).agg(
        F.count(F.lit(1)).alias("_lines"), F.max(F.struct("loaded_at", "row_id", *address)).alias("_last")
    )
    most = F.min(F.when(F.col("customer_name").isNotNull(), F.struct((-F.col("_lines")).alias("n"), "customer_name")))
    merged = per_name.groupBy("customer_id").agg(most.alias("_most"), F.max("_last").alias("_last"))
    return merged.select("customer_id", "_most.customer_name", *[f"_last.{c}" for c in address])


def name_summary(lines: DataFrame) -> DataFrame:
    """One insight row per customer name: total, distinct orders, largest
    line, rank by total and whether the total is above the mean name total."""
    per_name = lines.groupBy("customer_name").agg(
        exact_sum("sales").alias("Total_Sales"),
        F.count_distinct("order_id").cast("long").alias("Total_Orders"),
        F.max("sales").alias("Highest_Order_Value"),
    )
    ranked = rank_desc(per_name, "Total_Sales", "Sales_Rank")
    out = ranked.withColumn("above_average", exceeds_mean("Total_Sales", per_name))
    return _doubled(
        out,
        ["customer_name", "Total_Sales", "Total_Orders", "Highest_Order_Value", "Sales_Rank", "above_average"],
    )


__all__ = [
    "above_average_customers",
    "customer_master",
    "customer_totals",
    "joined_customer_totals",
    "joined_leaderboard",
    "leaderboard",
    "max_line_per_customer",
    "name_summary",
    "number_customer_lines",
    "ranked_customers",
    "single_order_customers",
    "top_ranked_customers",
    "totals_report",
]
