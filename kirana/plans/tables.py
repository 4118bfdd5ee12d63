"""Table jobs: loading the store lines into named tables, rebuilding the
entity tables, the deduplicated sales table, data-quality reports over the
raw tables, previews and the analyst's SQL report.

Every job is a function of ``(spark, folder)`` reading the raw tables from
``folder``; jobs that store tables write them into the ``retail`` database
under the session's warehouse folder. ``<NAME>_SQL`` constants state the
results in DuckDB SQL over views named like the raw tables.
"""

from __future__ import annotations

import os
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators import customers as cust
from kirana.operators import deliveries, entities, profiling, rules
from kirana.operators.lines import (
    LANDING_COLUMNS,
    LINE_COLUMNS,
    earliest_delivery,
    earliest_delivery_by_copies,
    order_lines,
)
from kirana.plans._common import LINES_CTE, ORDER_DAY, lines
from kirana.session import materialize
from kirana.sources.tables import RAW_TABLES, read_table, store_lines
from kirana.sources.warehouse import DATABASE, check_load, replace_table

#: Name of the table holding the store lines as loaded.
SALES_TABLE = "sales"

#: Name of the table holding one row per order line.
DEDUPLICATED_TABLE = "sales_lines"

#: Database for the working tables of jobs that load their own inputs (the
#: analyst report, the joined leaderboard), so they never replace the tables
#: the load and rebuild jobs maintain in the main database.
WORK_DATABASE = "retail_work"

_ENTITY_SQL = {
    "customers": "customer_id, customer_name, segment, country, city, state, region",
    "orders": "order_id, order_date, ship_date, ship_mode, customer_id",
    "products": "product_id, category, sub_category, product_name",
}


def _raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in RAW_TABLES}


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of each raw table."""
    return profiling.table_shape(_raw_tables(spark, folder))


TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS total_rows, "
    f"CAST((SELECT COUNT(*) FROM (DESCRIBE {t})) AS BIGINT) AS column_count FROM {t}"
    for t in RAW_TABLES
)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, type and non-NULL count of every raw column."""
    return profiling.column_profile(_raw_tables(spark, folder))


def first_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` stored store lines by (row_id, loaded_at)."""
    return profiling.first_rows(store_lines(spark, folder), [F.col("row_id"), F.col("loaded_at")], n)


FIRST_ROWS_SQL = "SELECT * FROM store_lines ORDER BY row_id, loaded_at LIMIT 5"


def last_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The last ``n`` stored store lines by (row_id, loaded_at), ascending."""
    return profiling.last_rows(store_lines(spark, folder), [F.col("row_id"), F.col("loaded_at")], n)


LAST_ROWS_SQL = (
    "SELECT * FROM (SELECT * FROM store_lines ORDER BY row_id DESC, loaded_at DESC LIMIT 5) "
    "ORDER BY row_id, loaded_at"
)


def sales_table_load(spark: SparkSession, folder: str, database: str = DATABASE) -> DataFrame:
    """Replace the ``sales`` table with the store lines as given (schema and
    rows), check the stored count and schema, and return the table."""
    source = store_lines(spark, folder)
    stored = replace_table(source, SALES_TABLE, database)
    check_load(source, stored)
    return stored


SALES_TABLE_LOAD_SQL = "SELECT * FROM store_lines"


def _store_entity(spark: SparkSession, folder: str, entity: str, database: str = DATABASE) -> DataFrame:
    return replace_table(entities.extract(store_lines(spark, folder), entity), entity, database)


def extract_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customer records, stored as table ``customers``."""
    return _store_entity(spark, folder, "customers")


EXTRACT_CUSTOMERS_SQL = f"SELECT DISTINCT {_ENTITY_SQL['customers']} FROM store_lines"


def extract_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order records, stored as table ``orders``."""
    return _store_entity(spark, folder, "orders")


EXTRACT_ORDERS_SQL = f"SELECT DISTINCT {_ENTITY_SQL['orders']} FROM store_lines"


def extract_products(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct product records, stored as table ``products``."""
    return _store_entity(spark, folder, "products")


EXTRACT_PRODUCTS_SQL = f"SELECT DISTINCT {_ENTITY_SQL['products']} FROM store_lines"


def entity_tables_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Drop and recreate the customers, orders and products tables; return
    each table's row count. Safe to rerun."""
    counts = [
        _store_entity(spark, folder, entity).agg(
            F.lit(entity).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        for entity in ("customers", "orders", "products")
    ]
    return reduce(DataFrame.unionByName, counts)


ENTITY_TABLES_REBUILD_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM (SELECT DISTINCT {c} FROM store_lines)"
    for e, c in _ENTITY_SQL.items()
)


def store_lines_dedup(spark: SparkSession, folder: str, database: str = DATABASE) -> DataFrame:
    """Write the sales table with one row per order line (landing columns
    from the earliest delivery), replacing any earlier one; return it."""
    return replace_table(earliest_delivery_by_copies(store_lines(spark, folder)), DEDUPLICATED_TABLE, database)


STORE_LINES_DEDUP_SQL = (
    "SELECT * FROM store_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at) = 1"
)


def customer_sales_join(spark: SparkSession, folder: str) -> DataFrame:
    """Totals through the customers-table join, with the join's inflation
    (see :func:`kirana.operators.customers.joined_customer_totals`)."""
    ls = lines(spark, folder, *cust.CUSTOMER_COLUMNS, "sales")
    t = cust.joined_customer_totals(entities.extract_customers(ls), ls)
    return t.select(*cust.ID_AND_NAME, F.col("Total_Sales").cast("double"))


CUSTOMER_SALES_JOIN_SQL = f"""
WITH {LINES_CTE},
customers AS (SELECT DISTINCT {_ENTITY_SQL['customers']} FROM lines)
SELECT c.customer_id, c.customer_name, CAST(SUM(CAST(s.sales AS DECIMAL(18,4))) AS DOUBLE) AS Total_Sales
FROM customers c JOIN lines s ON c.customer_id = s.customer_id
GROUP BY c.customer_id, c.customer_name
"""


def customer_leaderboard_joined(spark: SparkSession, folder: str) -> DataFrame:
    """Store the customers table built from the order lines (in the working
    database), then rank the inflated join totals through it, sorted by
    rank."""
    ls = lines(spark, folder, *cust.CUSTOMER_COLUMNS, "sales")
    stored = replace_table(entities.extract_customers(ls), "customers", WORK_DATABASE)
    return cust.joined_leaderboard(stored, ls)


CUSTOMER_LEADERBOARD_JOINED_SQL = f"""
WITH {LINES_CTE},
customers AS (SELECT DISTINCT {_ENTITY_SQL['customers']} FROM lines),
t AS (SELECT c.customer_id, c.customer_name, SUM(CAST(s.sales AS DECIMAL(18,4))) AS s
      FROM customers c JOIN lines s ON c.customer_id = s.customer_id
      GROUP BY c.customer_id, c.customer_name)
SELECT customer_name, CAST(s AS DOUBLE) AS Total_Sales,
       CAST(RANK() OVER (ORDER BY s DESC NULLS LAST) AS BIGINT) AS Customer_Rank
FROM t ORDER BY Customer_Rank
"""


def sales_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-row data-quality summary of the store lines."""
    raw = store_lines(spark, folder)
    ls = order_lines(raw, ["order_id", "order_date", "customer_name", "product_name", "sales"])
    total = raw.agg(F.count(F.lit(1))).scalar()
    multi = ls.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").agg(F.count(F.lit(1)))
    base = ls.agg(
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(F.col("customer_name").isNull()).alias("missing_customer_names"),
        F.count_if(F.col("product_name").isNull()).alias("missing_product_names"),
        F.count_if(F.col("sales").isNull()).alias("missing_sales"),
        F.count_if(F.col("order_date").isNull()).alias("missing_order_dates"),
    )
    return base.select(
        total.cast("long").alias("total_rows"),
        F.col("distinct_lines").cast("long"),
        (total - F.col("distinct_lines")).cast("long").alias("repeated_rows"),
        F.col("missing_customer_names").cast("long"),
        F.col("missing_product_names").cast("long"),
        F.col("missing_sales").cast("long"),
        multi.scalar().cast("long").alias("multi_line_orders"),
        F.col("missing_order_dates").cast("long"),
    )


SALES_QUALITY_REPORT_SQL = f"""
WITH {LINES_CTE}
SELECT CAST((SELECT COUNT(*) FROM store_lines) AS BIGINT) AS total_rows,
       CAST(COUNT(*) AS BIGINT) AS distinct_lines,
       CAST((SELECT COUNT(*) FROM store_lines) - COUNT(*) AS BIGINT) AS repeated_rows,
       CAST(COUNT(*) FILTER (WHERE customer_name IS NULL) AS BIGINT) AS missing_customer_names,
       CAST(COUNT(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS missing_product_names,
       CAST(COUNT(*) FILTER (WHERE sales IS NULL) AS BIGINT) AS missing_sales,
       CAST((SELECT COUNT(*) FROM (SELECT order_id FROM lines GROUP BY order_id HAVING COUNT(*) > 1)) AS BIGINT)
         AS multi_line_orders,
       CAST(COUNT(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS missing_order_dates
FROM lines
"""


def customer_master(spark: SparkSession, folder: str, database: str = DATABASE) -> DataFrame:
    """Replace the ``customer_master`` table, which has one record for each
    customer, check that it holds no id twice, and return it."""
    columns = ("row_id", "loaded_at", *cust.CUSTOMER_COLUMNS)
    landed = earliest_delivery(store_lines(spark, folder).select(*columns))
    stored = replace_table(cust.customer_master(landed), "customer_master", database)
    twice = stored.groupBy("customer_id").count().where("count > 1").count()
    if twice:
        raise ValueError(f"{twice} customers have more than one record")
    return stored


CUSTOMER_MASTER_SQL = f"""
WITH landed AS ({STORE_LINES_DEDUP_SQL}),
names AS (SELECT customer_id, customer_name FROM landed WHERE customer_name IS NOT NULL
          GROUP BY customer_id, customer_name
          QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY COUNT(*) DESC, customer_name) = 1),
places AS (SELECT customer_id, segment, country, city, state, region FROM landed
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC, row_id DESC) = 1)
SELECT customer_id, customer_name, segment, country, city, state, region
FROM places LEFT JOIN names USING (customer_id)
"""


def validated_sales_load(spark: SparkSession, folder: str, database: str = DATABASE) -> DataFrame:
    """Load the lines that keep every rule into ``validated_sales``, with real
    dates, and all others unchanged into ``quarantined_sales``, with the rules
    they break; return the first table.

    Both replace earlier ones. The load fails if the two tables together don't
    hold exactly as many lines as have landed.
    """
    landed = store_lines(spark, folder)
    judged = materialize(rules.judge(earliest_delivery(landed), rules.sales_line_rules()))
    good = judged.where(F.size(rules.BROKEN_RULES) == 0).drop(rules.BROKEN_RULES)
    valid = replace_table(rules.with_real_dates(good), "validated_sales", database)
    quarantined = replace_table(judged.where(F.size(rules.BROKEN_RULES) > 0), "quarantined_sales", database)
    counts = valid.count(), quarantined.count()
    expected = landed.select("row_id").distinct().count()
    if sum(counts) != expected:
        raise ValueError(f"{counts[0]} valid and {counts[1]} quarantined lines of {expected} that landed")
    return valid


VALIDATED_SALES_LOAD_SQL = f"""
WITH landed AS ({STORE_LINES_DEDUP_SQL})
SELECT * REPLACE (CAST({ORDER_DAY} AS DATE) AS order_date,
                  CAST({ORDER_DAY.replace("order_date", "ship_date")} AS DATE) AS ship_date),
       strftime({ORDER_DAY}, '%Y-%m') AS order_month
FROM landed
WHERE customer_name IS NOT NULL AND product_name IS NOT NULL AND sales IS NOT NULL AND {ORDER_DAY} IS NOT NULL
"""


def landing_file_audit(spark: SparkSession, folder: str, database: str = DATABASE) -> DataFrame:
    """What each landing file delivered, what of it was new, and which lines
    it changed. The changed rows are kept in ``changed_redeliveries`` for
    review, replacing earlier ones."""
    landed = store_lines(spark, folder)
    changed = replace_table(deliveries.changed_redeliveries(landed), "changed_redeliveries", database)
    return deliveries.file_audit(landed, changed)


_COMPARED = [c for c in LINE_COLUMNS if c != "row_id"]
LANDING_FILE_AUDIT_SQL = f"""
WITH first AS ({STORE_LINES_DEDUP_SQL}),
changed AS (SELECT s.source_file, COUNT(DISTINCT s.row_id) AS n FROM store_lines s JOIN first f USING (row_id)
            WHERE {" OR ".join(f"s.{c} IS DISTINCT FROM f.{c}" for c in _COMPARED)} GROUP BY ALL)
SELECT source_file, COUNT(*) AS delivered_rows, COUNT(DISTINCT row_id) AS delivered_lines,
       (SELECT COUNT(*) FROM first f WHERE f.source_file = s.source_file) AS new_lines,
       COALESCE((SELECT n FROM changed c WHERE c.source_file = s.source_file), 0) AS changed_lines
FROM store_lines s GROUP BY source_file
"""

ANALYST_REPORT_FILE = os.path.join(os.path.dirname(__file__), "analyst_report.sql")


def analyst_statements(path: str = ANALYST_REPORT_FILE) -> dict[str, str]:
    """The named statements of an analyst SQL file (``-- name:`` markers)."""
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    parts = re.split(r"^-- name: *(\w+) *$", text, flags=re.MULTILINE)
    return {name: body.strip().rstrip(";").strip() for name, body in zip(parts[1::2], parts[2::2])}


def run_sql_report(
    spark: SparkSession, statements: dict[str, str], tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Run each named statement with Spark SQL; ``{name}`` in a statement
    refers to ``tables[name]``. Results stay lazy, and no view outlives the
    call."""
    return {name: spark.sql(sql, **tables) for name, sql in statements.items()}


def stack_results(results: dict[str, DataFrame]) -> DataFrame:
    """All results in one table: the statement name and each result row as
    JSON."""
    frames = []
    for name, df in results.items():
        indexed = df.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"}).alias("row"))
        frames.append(indexed.select(F.lit(name).alias("statement"), "row"))
    return reduce(DataFrame.unionByName, frames)


def sales_sql_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load the deduplicated order-line table and the entity tables (in the
    working database), run the analyst's statements over them and return every
    result row, tagged with its statement. Statements read the stored tables,
    so the copies of a line are collapsed once, not per statement. Ranks and
    line numbers are prepared for them, as a window over all customers would
    be one task."""
    deduplicated = store_lines_dedup(spark, folder, WORK_DATABASE).drop(*LANDING_COLUMNS)
    inputs = {
        "sales": store_lines(spark, folder),
        "order_lines": deduplicated,
        "ranked_customers": cust.ranked_customers(deduplicated),
        "numbered_lines": cust.number_customer_lines(deduplicated),
    }
    for entity in ("customers", "orders", "products"):
        inputs[entity] = _store_entity(spark, folder, entity, WORK_DATABASE)
    return stack_results(run_sql_report(spark, analyst_statements(), inputs))
