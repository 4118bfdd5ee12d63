"""Entity tables split out of the flat sales lines.

The customers, orders and products tables are distinct projections of the
lines (``SELECT DISTINCT``). They are not keyed: a customer seen in several
cities or spellings has several customers rows, and a product with two name
variants has two products rows.
``distinct`` is a hash aggregate over the projected columns with a partial
step, so repeated values collapse inside each map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kirana.operators.customers import CUSTOMER_COLUMNS

ORDER_COLUMNS = ("order_id", "order_date", "ship_date", "ship_mode", "customer_id")
PRODUCT_COLUMNS = ("product_id", "category", "sub_category", "product_name")

ENTITY_COLUMNS = {
    "customers": CUSTOMER_COLUMNS,
    "orders": ORDER_COLUMNS,
    "products": PRODUCT_COLUMNS,
}


def extract(lines: DataFrame, entity: str) -> DataFrame:
    """Distinct records of ``entity`` ('customers', 'orders' or 'products')."""
    return lines.select(*ENTITY_COLUMNS[entity]).distinct()


def extract_customers(lines: DataFrame) -> DataFrame:
    return extract(lines, "customers")


def extract_orders(lines: DataFrame) -> DataFrame:
    return extract(lines, "orders")


def extract_products(lines: DataFrame) -> DataFrame:
    return extract(lines, "products")
