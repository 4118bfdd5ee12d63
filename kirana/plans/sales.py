"""Sales and customer report jobs over the landed store lines.

Every job is a function of ``(spark, folder)``: it reads ``store_lines`` from
``folder``, reduces it to order lines (one per ``row_id``) and returns the
report. Next to each job, ``<NAME>_SQL`` states the same result in DuckDB SQL
over a view named ``store_lines``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.money import exact_amount
from kirana.operators import baskets, cohorts, reports
from kirana.operators import customers as cust
from kirana.operators.aggregates import exceeds_mean
from kirana.operators.lines import order_lines_of, order_lines_where
from kirana.operators.ranking import GLOBAL_BUCKETS, rank_desc
from kirana.plans._common import LINES_CTE, ORDER_DAY, lines
from kirana.sources.tables import store_lines

_NAME_SALES = ("customer_name", "sales")
_ID_NAME_SALES = ("customer_id", "customer_name", "sales")

# Exact total of 4-decimal amounts, as DuckDB SQL.
_TOTAL = "CAST(SUM(CAST(sales AS DECIMAL(18,4))) AS DOUBLE)"


def sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per region, largest first."""
    return reports.sales_by(lines(spark, folder, "region", "sales"), "region")


SALES_BY_REGION_SQL = f"""
WITH {LINES_CTE}
SELECT region, {_TOTAL} AS Total_Sales FROM lines GROUP BY region ORDER BY Total_Sales DESC
"""


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per category, largest first."""
    return reports.sales_by(lines(spark, folder, "category", "sales"), "category")


SALES_BY_CATEGORY_SQL = f"""
WITH {LINES_CTE}
SELECT category, {_TOTAL} AS Total_Sales FROM lines GROUP BY category ORDER BY Total_Sales DESC
"""


def category_average_and_units(spark: SparkSession, folder: str) -> DataFrame:
    """Mean line amount and total units per category."""
    return reports.category_average_and_units(lines(spark, folder, "category", "sales", "quantity"))


CATEGORY_AVERAGE_AND_UNITS_SQL = f"""
WITH {LINES_CTE}
SELECT category, AVG(sales) AS Average_Sales, CAST(SUM(quantity) AS BIGINT) AS Total_Quantity
FROM lines GROUP BY category
"""


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per month key sliced from the order date text."""
    return reports.monthly_revenue(lines(spark, folder, "order_date", "sales"), parse=False)


MONTHLY_REVENUE_SQL = f"""
WITH {LINES_CTE}
SELECT substr(order_date, 7, 4) || '-' || substr(order_date, 1, 2) AS Month, {_TOTAL} AS Revenue
FROM lines GROUP BY Month ORDER BY Month NULLS FIRST
"""


def monthly_revenue_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per calendar month, reading every landed date style."""
    return reports.monthly_revenue(lines(spark, folder, "order_date", "sales"), parse=True)


MONTHLY_REVENUE_PARSED_SQL = f"""
WITH {LINES_CTE},
dated AS (SELECT sales, {ORDER_DAY} AS d FROM lines)
SELECT strftime(d, '%Y-%m') AS Month, {_TOTAL} AS Revenue
FROM dated GROUP BY Month ORDER BY Month NULLS FIRST
"""


def month_key(spark: SparkSession, folder: str) -> DataFrame:
    """The sliced year-month key of every order line."""
    return reports.month_key(lines(spark, folder, "row_id", "order_date"))


MONTH_KEY_SQL = f"""
WITH {LINES_CTE}
SELECT row_id, order_date, substr(order_date, 7, 4) || '-' || substr(order_date, 1, 2) AS Month FROM lines
"""


def customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per customer id and name."""
    return cust.totals_report(lines(spark, folder, *_ID_NAME_SALES))


CUSTOMER_TOTALS_SQL = f"""
WITH {LINES_CTE}
SELECT customer_id, customer_name, {_TOTAL} AS Total_Sales FROM lines GROUP BY customer_id, customer_name
"""


def single_order_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer names with exactly one distinct order."""
    return cust.single_order_customers(lines(spark, folder, "customer_name", "order_id"))


SINGLE_ORDER_CUSTOMERS_SQL = f"""
WITH {LINES_CTE}
SELECT customer_name, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS Total_Orders
FROM lines GROUP BY customer_name HAVING COUNT(DISTINCT order_id) = 1
"""


def max_sale_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Largest single line amount per customer name."""
    return cust.max_line_per_customer(lines(spark, folder, *_NAME_SALES))


MAX_SALE_PER_CUSTOMER_SQL = f"""
WITH {LINES_CTE}
SELECT customer_name, MAX(sales) AS Highest_Order_Value FROM lines GROUP BY customer_name
"""


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten product names with the highest total sales."""
    return reports.top_by_total(lines(spark, folder, "product_name", "sales"), "product_name", 10)


TOP_PRODUCTS_SQL = f"""
WITH {LINES_CTE}
SELECT product_name, {_TOTAL} AS Total_Sales FROM lines GROUP BY product_name
ORDER BY SUM(CAST(sales AS DECIMAL(18,4))) DESC NULLS LAST, product_name ASC NULLS FIRST LIMIT 10
"""


def top_customers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` customer names with the highest total sales (the mini
    report uses five)."""
    return reports.top_by_total(lines(spark, folder, *_NAME_SALES), "customer_name", k)


TOP_CUSTOMERS_SQL = f"""
WITH {LINES_CTE}
SELECT customer_name, {_TOTAL} AS Total_Sales FROM lines GROUP BY customer_name
ORDER BY SUM(CAST(sales AS DECIMAL(18,4))) DESC NULLS LAST, customer_name ASC NULLS FIRST LIMIT 10
"""


def bottom_customers(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` customer names with the lowest total sales, NULL totals first."""
    return reports.bottom_by_total(lines(spark, folder, *_NAME_SALES), "customer_name", k)


BOTTOM_CUSTOMERS_SQL = f"""
WITH {LINES_CTE}
SELECT customer_name, {_TOTAL} AS Total_Sales FROM lines GROUP BY customer_name
ORDER BY SUM(CAST(sales AS DECIMAL(18,4))) ASC NULLS FIRST, customer_name ASC NULLS FIRST LIMIT 5
"""


def filter_region(spark: SparkSession, folder: str, region: str = "West") -> DataFrame:
    """Order lines in one region (exact, case-sensitive)."""
    return order_lines_where(store_lines(spark, folder), lambda c: c("region") == region, ["region"])


FILTER_REGION_SQL = f"WITH {LINES_CTE} SELECT * FROM lines WHERE region = 'West'"


def filter_category(spark: SparkSession, folder: str, category: str = "Technology") -> DataFrame:
    """Order lines in one category (exact, case-sensitive)."""
    return order_lines_where(store_lines(spark, folder), lambda c: c("category") == category, ["category"])


FILTER_CATEGORY_SQL = f"WITH {LINES_CTE} SELECT * FROM lines WHERE category = 'Technology'"


def filter_sales_above(spark: SparkSession, folder: str, amount: float = 1000.0) -> DataFrame:
    """Order lines with an amount strictly above ``amount``."""
    return order_lines_where(store_lines(spark, folder), lambda c: c("sales") > amount, ["sales"])


FILTER_SALES_ABOVE_SQL = f"WITH {LINES_CTE} SELECT * FROM lines WHERE sales > 1000"


def lines_above_average(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines above the mean line amount; the mean takes a narrow pass,
    and only landed rows above it are then read in full."""
    amounts = lines(spark, folder, "sales")

    def above(column) -> Column:
        return exceeds_mean(exact_amount(column("sales")), amounts, exact_amount("sales"))

    return order_lines_where(store_lines(spark, folder), above, ["sales"])


LINES_ABOVE_AVERAGE_SQL = f"""
WITH {LINES_CTE}
SELECT * FROM lines WHERE CAST(sales AS DECIMAL(18,4)) > (SELECT AVG(CAST(sales AS DECIMAL(18,4))) FROM lines)
"""


def top_line_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Every line equal to its customer's largest line amount, ties kept."""
    narrow = lines(spark, folder, "row_id", "customer_id", "sales")
    return order_lines_of(store_lines(spark, folder), reports.top_line_per_customer(narrow))


TOP_LINE_PER_CUSTOMER_SQL = f"""
WITH {LINES_CTE}
SELECT * FROM lines s
WHERE s.sales = (SELECT MAX(sales) FROM lines t WHERE t.customer_id = s.customer_id)
"""


def customers_above_average(spark: SparkSession, folder: str) -> DataFrame:
    """Customers (id and name) whose total exceeds the mean customer total."""
    return cust.above_average_customers(lines(spark, folder, *_ID_NAME_SALES), cust.ID_AND_NAME)


CUSTOMERS_ABOVE_AVERAGE_SQL = f"""
WITH {LINES_CTE},
t AS (SELECT customer_id, customer_name, SUM(CAST(sales AS DECIMAL(18,4))) AS s
      FROM lines GROUP BY customer_id, customer_name)
SELECT customer_id, customer_name, CAST(s AS DOUBLE) AS Total_Sales FROM t WHERE s > (SELECT AVG(s) FROM t)
"""


def customer_names_above_average(spark: SparkSession, folder: str) -> DataFrame:
    """Customer names whose total exceeds the mean per-name total."""
    return cust.above_average_customers(lines(spark, folder, *_NAME_SALES), cust.NAME)


CUSTOMER_NAMES_ABOVE_AVERAGE_SQL = f"""
WITH {LINES_CTE},
t AS (SELECT customer_name, SUM(CAST(sales AS DECIMAL(18,4))) AS s FROM lines GROUP BY customer_name)
SELECT customer_name, CAST(s AS DOUBLE) AS Total_Sales FROM t WHERE s > (SELECT AVG(s) FROM t)
"""


def rank_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer names ranked by total sales, ties sharing a rank."""
    return cust.ranked_customers(lines(spark, folder, *_NAME_SALES), cust.NAME, "Sales_Rank")


RANK_CUSTOMERS_SQL = f"""
WITH {LINES_CTE},
t AS (SELECT customer_name, SUM(CAST(sales AS DECIMAL(18,4))) AS s FROM lines GROUP BY customer_name)
SELECT customer_name, CAST(s AS DOUBLE) AS Total_Sales,
       CAST(RANK() OVER (ORDER BY s DESC NULLS LAST) AS BIGINT) AS Sales_Rank
FROM t
"""


def rank_customers_at_scale(spark: SparkSession, folder: str) -> DataFrame:
    """The same ranking with two levels of value ranges (up to 128 x 128),
    for name counts far beyond what one window task should sort; the result
    is exact either way."""
    t = cust.customer_totals(lines(spark, folder, *_NAME_SALES), cust.NAME)
    ranked = rank_desc(t, "Total_Sales", "Sales_Rank", buckets=GLOBAL_BUCKETS, levels=2)
    return ranked.select("customer_name", F.col("Total_Sales").cast("double"), "Sales_Rank")


RANK_CUSTOMERS_AT_SCALE_SQL = RANK_CUSTOMERS_SQL


def top_ranked_customers(spark: SparkSession, folder: str, max_rank: int = 3) -> DataFrame:
    """Customer names ranked ``max_rank`` or better; ties can add rows."""
    return cust.top_ranked_customers(lines(spark, folder, *_NAME_SALES), max_rank)


TOP_RANKED_CUSTOMERS_SQL = f"""
SELECT * FROM ({RANK_CUSTOMERS_SQL}) WHERE Sales_Rank <= 3
"""


def number_customer_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer name's lines numbered from the largest amount down."""
    return cust.number_customer_lines(lines(spark, folder, "customer_name", "order_id", "sales"))


NUMBER_CUSTOMER_LINES_SQL = f"""
WITH {LINES_CTE}
SELECT customer_name, order_id, sales,
       CAST(ROW_NUMBER() OVER (PARTITION BY customer_name ORDER BY sales DESC NULLS LAST, order_id ASC)
            AS BIGINT) AS Order_Number
FROM lines
"""


def customer_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Customer totals by id and name, ranked, shown by name."""
    return cust.leaderboard(lines(spark, folder, *_ID_NAME_SALES))


CUSTOMER_LEADERBOARD_SQL = f"""
WITH {LINES_CTE},
t AS (SELECT customer_id, customer_name, SUM(CAST(sales AS DECIMAL(18,4))) AS s
      FROM lines GROUP BY customer_id, customer_name)
SELECT customer_name, CAST(s AS DOUBLE) AS Total_Sales,
       CAST(RANK() OVER (ORDER BY s DESC NULLS LAST) AS BIGINT) AS Customer_Rank
FROM t
"""


def customer_name_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One insight row per customer name."""
    return cust.name_summary(lines(spark, folder, "customer_name", "order_id", "sales"))


CUSTOMER_NAME_SUMMARY_SQL = f"""
WITH {LINES_CTE},
t AS (SELECT customer_name, SUM(CAST(sales AS DECIMAL(18,4))) AS s,
             CAST(COUNT(DISTINCT order_id) AS BIGINT) AS Total_Orders, MAX(sales) AS Highest_Order_Value
      FROM lines GROUP BY customer_name)
SELECT customer_name, CAST(s AS DOUBLE) AS Total_Sales, Total_Orders, Highest_Order_Value,
       CAST(RANK() OVER (ORDER BY s DESC NULLS LAST) AS BIGINT) AS Sales_Rank,
       s > (SELECT AVG(s) FROM t) AS above_average
FROM t
"""


def duplicate_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids found on more than one line, with their line counts."""
    return reports.duplicate_keys(lines(spark, folder, "order_id"), "order_id", "duplicate_count")


DUPLICATE_ORDER_IDS_SQL = f"""
WITH {LINES_CTE}
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS duplicate_count FROM lines GROUP BY order_id HAVING COUNT(*) > 1
"""


def required_field_check(spark: SparkSession, folder: str) -> DataFrame:
    """Lines missing a customer name, a product name or a sales amount."""
    return reports.required_field_check(lines(spark, folder, "customer_name", "product_name", "sales"))


REQUIRED_FIELD_CHECK_SQL = f"""
WITH {LINES_CTE}
SELECT CAST(COUNT(*) FILTER (WHERE customer_name IS NULL) AS BIGINT) AS missing_customer_names,
       CAST(COUNT(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS missing_product_names,
       CAST(COUNT(*) FILTER (WHERE sales IS NULL) AS BIGINT) AS missing_sales
FROM lines
"""


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of products that share an order, with its lift."""
    return baskets.products_bought_together(lines(spark, folder, "order_id", "product_id"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {LINES_CTE},
listed AS (SELECT DISTINCT order_id, product_id FROM lines),
sold AS (SELECT product_id, COUNT(*) AS orders FROM listed GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
          FROM listed a JOIN listed b ON a.order_id = b.order_id AND a.product_id < b.product_id
          GROUP BY ALL)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together * (SELECT COUNT(DISTINCT order_id) FROM listed) / (a.orders * b.orders) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
"""


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each starting month buy again in later months."""
    return cohorts.cohort_retention(lines(spark, folder, "customer_id", "order_date", "sales"))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {LINES_CTE},
dated AS (SELECT customer_id, date_trunc('month', {ORDER_DAY}) AS m, sales FROM lines),
starts AS (SELECT customer_id, MIN(m) AS s FROM dated WHERE m IS NOT NULL GROUP BY customer_id)
SELECT strftime(s, '%Y-%m') AS cohort_month, datediff('month', s, m) AS months_since,
       (SELECT COUNT(*) FROM starts t WHERE t.s = starts.s) AS cohort_customers,
       COUNT(DISTINCT customer_id) AS active_customers,
       COUNT(DISTINCT customer_id) / (SELECT COUNT(*) FROM starts t WHERE t.s = starts.s) AS retention,
       {_TOTAL} AS Revenue
FROM dated JOIN starts USING (customer_id) WHERE m IS NOT NULL
GROUP BY s, m ORDER BY s, m
"""
