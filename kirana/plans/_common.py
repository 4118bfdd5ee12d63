"""Shared pieces of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kirana.operators.lines import order_lines
from kirana.sources.tables import store_lines

#: DuckDB SQL for the order lines: landed rows without the landing columns,
#: once per row_id, from its earliest delivery.
LINES_CTE = (
    "lines AS (SELECT * EXCLUDE (loaded_at, source_file) FROM store_lines "
    "QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at) = 1)"
)

#: DuckDB SQL for a line's order date, in every style the lines use.
ORDER_DAY = """COALESCE(
    CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN try_strptime(order_date, '%m/%d/%Y') END,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(order_date, '%Y-%m-%d') END)"""


def lines(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Order lines of the store lines stored in ``folder``; with ``columns``,
    only those columns are carried."""
    return order_lines(store_lines(spark, folder), list(columns) or None)
