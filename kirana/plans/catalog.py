"""Catalog cleaning and profiling jobs over the scraped listings.

Every job is a function of ``(spark, folder)`` reading ``catalog_listings``
from ``folder``. Next to each job, ``<NAME>_SQL`` states the same result in
DuckDB SQL over a view named ``catalog_listings``; the tests compare the two.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions import prices
from kirana.operators import cleaning, latest, profiling
from kirana.operators.cleaning import CATALOG_MEASURES, CATALOG_SELECTION
from kirana.session import materialize
from kirana.sources.csv import read_csv_with_schema, write_csv
from kirana.sources.tables import catalog_listings
from kirana.sources.warehouse import DATABASE, output_location, replace_table

log = logging.getLogger(__name__)

#: Text columns of the listings, in stored order.
CATALOG_TEXT = ("title", "brand", "category", "initial_price", "final_price", "availability", "seller")

#: Numeric columns of the listings, in stored order.
CATALOG_NUMERIC = ("product_id", "rating", "reviews_count", "discount_pct")

#: Columns of the listings, in stored order.
CATALOG_COLUMNS = (
    "product_id",
    "title",
    "brand",
    "category",
    "initial_price",
    "final_price",
    "rating",
    "reviews_count",
    "discount_pct",
    "availability",
    "seller",
    "scraped_at",
)

#: Schema of the cleaned catalog, as written to and read back from CSV.
CLEANED_SCHEMA = (
    "product_id bigint, title string, brand string, category string, initial_price string, "
    "final_price double, rating double, reviews_count double, discount_pct double, availability string, "
    "seller string, scraped_at timestamp, quantity bigint, total_amount double"
)


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_listings(spark, folder)


# DuckDB building blocks shared by the SQL statements below.
_PRICE_TEXT = "replace(replace(replace(final_price, '\"', ''), '₹', ''), ',', '')"
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _sql_parse(text: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({text}, ' '), '{_NUMBER}') THEN CAST(trim({text}, ' ') AS DOUBLE) END"


def _sql_mode(c: str) -> str:
    return (
        f"(SELECT {c} FROM catalog_listings WHERE {c} IS NOT NULL GROUP BY {c} "
        f"ORDER BY count(*) DESC, {c} ASC LIMIT 1)"
    )


def _sql_imputed() -> str:
    cols = []
    for c in CATALOG_COLUMNS:
        if c in CATALOG_MEASURES:
            cols.append(f"COALESCE(CAST({c} AS DOUBLE), (SELECT AVG({c}) FROM catalog_listings)) AS {c}")
        elif c in CATALOG_TEXT:
            cols.append(f"COALESCE({c}, {_sql_mode(c)}) AS {c}")
        else:
            cols.append(c)
    return "imputed AS (SELECT " + ", ".join(cols) + " FROM catalog_listings)"


_IMPUTED_CTE = _sql_imputed()
_PARSED_CTE = (
    "parsed AS (SELECT * REPLACE ("
    + _sql_parse("replace(replace(replace(final_price, '\"', ''), '₹', ''), ',', '')")
    + " AS final_price) FROM imputed)"
)


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps in the numeric measures filled with the column mean."""
    return cleaning.impute_mean(_catalog(spark, folder), CATALOG_MEASURES)


IMPUTE_MEAN_SQL = "SELECT " + ", ".join(
    f"COALESCE(CAST({c} AS DOUBLE), (SELECT AVG({c}) FROM catalog_listings)) AS {c}" if c in CATALOG_MEASURES else c
    for c in CATALOG_COLUMNS
) + " FROM catalog_listings"


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps in every text column filled with its most frequent value."""
    return cleaning.impute_mode(_catalog(spark, folder))


IMPUTE_MODE_SQL = "SELECT " + ", ".join(
    f"COALESCE({c}, {_sql_mode(c)}) AS {c}" if c in CATALOG_TEXT else c for c in CATALOG_COLUMNS
) + " FROM catalog_listings"


def drop_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of listings equal in every column."""
    return cleaning.drop_duplicate_rows(_catalog(spark, folder))


DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM catalog_listings"


def strip_price_text(spark: SparkSession, folder: str) -> DataFrame:
    """Price text without quote, rupee and comma characters."""
    text = prices.strip_price_text("final_price").alias("price_text")
    return _catalog(spark, folder).select("product_id", "final_price", text)


STRIP_PRICE_TEXT_SQL = f"SELECT product_id, final_price, {_PRICE_TEXT} AS price_text FROM catalog_listings"


def parse_price(spark: SparkSession, folder: str) -> DataFrame:
    """Price text as a number; unparseable text becomes NULL."""
    price = prices.parse_price("final_price").alias("price")
    return _catalog(spark, folder).select("product_id", "final_price", price)


PARSE_PRICE_SQL = f"SELECT product_id, final_price, {_sql_parse(_PRICE_TEXT)} AS price FROM catalog_listings"


def select_catalog_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog projected to product id, title, category and price."""
    return _catalog(spark, folder).select(*CATALOG_SELECTION)


SELECT_CATALOG_COLUMNS_SQL = "SELECT product_id, title, category, final_price FROM catalog_listings"


def select_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Only the numeric columns of the catalog."""
    return cleaning.select_by_type(_catalog(spark, folder), "numeric")


SELECT_BY_TYPE_SQL = "SELECT product_id, rating, reviews_count, discount_pct FROM catalog_listings"


def filter_price_above(spark: SparkSession, folder: str, amount: float = 1000.0) -> DataFrame:
    """Listings priced above ``amount`` after imputation and parsing, before
    deduplication."""
    return cleaning.priced_above(cleaning.imputed_and_parsed(_catalog(spark, folder)), amount)


FILTER_PRICE_ABOVE_SQL = f"WITH {_IMPUTED_CTE}, {_PARSED_CTE} SELECT * FROM parsed WHERE final_price > 1000"


def catalog_cleaning(spark: SparkSession, folder: str, export_path: str | None = None) -> DataFrame:
    """The whole cleaning flow, with its side reports and the CSV export.

    Logs the gap counts before and after imputation and the row counts
    around deduplication, writes the projection and the listings priced above
    1000 (before deduplication) as CSV folders beside the cleaned rows, writes those as a CSV folder (replacing earlier
    output) and returns the cleaned rows.
    """
    catalog = _catalog(spark, folder)
    # The imputed table feeds three reports and the export: compute it once.
    imputed = materialize(cleaning.impute(catalog))
    before = profiling.null_counts(catalog)
    after = profiling.null_counts(imputed)
    for label, report in (("before imputation", before), ("after imputation", after)):
        gaps = {r["column_name"]: r["null_count"] for r in report.collect()}
        log.info("catalog gaps %s: %s", label, gaps)
    staged = cleaning.with_parsed_price(imputed)
    counts = profiling.dedup_report(staged).first()
    log.info("catalog rows before/after deduplication: %s/%s", counts["rows_before"], counts["rows_after"])
    cleaned = cleaning.with_amount(cleaning.drop_duplicate_rows(staged))
    write_csv(catalog.select(*CATALOG_SELECTION), output_location(spark, "catalog_selection"))
    write_csv(cleaning.priced_above(staged, 1000.0), output_location(spark, "catalog_priced_above_1000"))
    write_csv(cleaned, export_path or output_location(spark, "cleaned_catalog"))
    return cleaned


CATALOG_CLEANING_SQL = (
    f"WITH {_IMPUTED_CTE}, {_PARSED_CTE} "
    "SELECT DISTINCT *, CAST(1 AS BIGINT) AS quantity, final_price AS total_amount FROM parsed"
)


def _digest(rows: DataFrame) -> tuple:
    """Row count and a hash of all values, in any order of the rows."""
    return tuple(rows.agg(F.count("*"), F.bit_xor(F.xxhash64(*rows.columns))).first())


def cleaned_catalog_export(spark: SparkSession, folder: str, export_path: str | None = None) -> DataFrame:
    """Write the cleaned catalog as CSV (replacing earlier output) and return
    the rows read back with the cleaned schema, after comparing them with those written."""
    path = export_path or output_location(spark, "cleaned_catalog_export")
    cleaned = materialize(cleaning.clean_catalog(_catalog(spark, folder)))
    write_csv(cleaned, path)
    stored = read_csv_with_schema(spark, path, CLEANED_SCHEMA)
    if _digest(cleaned) != _digest(stored):
        raise ValueError(f"the rows read back from {path} differ from those written")
    return stored


CLEANED_CATALOG_EXPORT_SQL = CATALOG_CLEANING_SQL


def dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts before and after deduplication, at the cleaning step where
    it happens (after imputation and price parsing)."""
    return profiling.dedup_report(cleaning.imputed_and_parsed(_catalog(spark, folder)))


DEDUP_REPORT_SQL = (
    f"WITH {_IMPUTED_CTE}, {_PARSED_CTE} "
    "SELECT CAST((SELECT COUNT(*) FROM parsed) AS BIGINT) AS rows_before, "
    "CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM parsed)) AS BIGINT) AS rows_after"
)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per catalog column before cleaning."""
    return profiling.null_counts(_catalog(spark, folder))


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count "
    "FROM catalog_listings"
    for c in CATALOG_COLUMNS
)


def null_counts_after_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per catalog column after mean and mode imputation."""
    return profiling.null_counts(cleaning.impute(_catalog(spark, folder)))


NULL_COUNTS_AFTER_IMPUTATION_SQL = f"WITH {_IMPUTED_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM imputed"
    for c in CATALOG_COLUMNS
)


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of each numeric column, exact quartiles."""
    return profiling.describe_numeric(_catalog(spark, folder))


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT({c}) AS BIGINT) AS count, AVG({c}) AS mean, "
    f"STDDEV_SAMP({c}) AS std, CAST(MIN({c}) AS DOUBLE) AS min, "
    f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, "
    f"CAST(MAX({c}) AS DOUBLE) AS max FROM catalog_listings"
    for c in CATALOG_NUMERIC
)


def describe_numeric_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of each numeric column, approximate quartiles."""
    return profiling.describe_numeric(_catalog(spark, folder), approximate=True)


def describe_text(spark: SparkSession, folder: str) -> DataFrame:
    """Count, distinct count, most frequent value and its frequency of each
    text column."""
    return profiling.describe_text(_catalog(spark, folder))


DESCRIBE_TEXT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT({c}) AS BIGINT) AS count, "
    f"CAST(COUNT(DISTINCT {c}) AS BIGINT) AS unique, {_sql_mode(c)} AS top, "
    f"(SELECT CAST(COUNT(*) AS BIGINT) FROM catalog_listings WHERE {c} IS NOT NULL GROUP BY {c} "
    f"ORDER BY COUNT(*) DESC LIMIT 1) AS freq FROM catalog_listings"
    for c in CATALOG_TEXT
)


def catalog_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-row quality summary of the listings: gaps, unreadable prices,
    exact duplicates and distinct products."""
    catalog = _catalog(spark, folder)
    groups = catalog.groupBy(*catalog.columns).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long")

    return groups.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("total_rows"),
        rows_where(F.col("title").isNull()).alias("missing_titles"),
        rows_where(F.col("category").isNull()).alias("missing_categories"),
        rows_where(F.col("final_price").isNull()).alias("missing_prices"),
        rows_where(prices.is_unreadable_price("final_price")).alias("unreadable_prices"),
        (F.coalesce(F.sum(n), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("exact_duplicate_rows"),
        F.count_distinct("product_id").cast("long").alias("distinct_products"),
    )


CATALOG_QUALITY_REPORT_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(COUNT(*) FILTER (WHERE title IS NULL) AS BIGINT) AS missing_titles,
       CAST(COUNT(*) FILTER (WHERE category IS NULL) AS BIGINT) AS missing_categories,
       CAST(COUNT(*) FILTER (WHERE final_price IS NULL) AS BIGINT) AS missing_prices,
       CAST(COUNT(*) FILTER (WHERE final_price IS NOT NULL AND {_sql_parse(_PRICE_TEXT)} IS NULL) AS BIGINT)
         AS unreadable_prices,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM catalog_listings)) AS BIGINT)
         AS exact_duplicate_rows,
       CAST(COUNT(DISTINCT product_id) AS BIGINT) AS distinct_products
FROM catalog_listings
"""


def current_catalog(spark: SparkSession, folder: str, database: str = DATABASE) -> DataFrame:
    """Merge all scrapes into one record for each product, stored as table
    ``current_catalog``. Prices are numbers; unreadable ones count as gaps."""
    values = {c: F.col(c) for c in CATALOG_COLUMNS if c not in ("product_id", "scraped_at")}
    values |= {c: prices.parse_price(c) for c in ("initial_price", "final_price")}
    merged = latest.current_records(_catalog(spark, folder), "product_id", "scraped_at", values)
    return replace_table(merged.withColumnRenamed("times_seen", "scrapes"), "current_catalog", database)


def _sql_latest(c: str) -> str:
    value = _sql_parse(_PRICE_TEXT.replace("final_price", c)) if c in ("initial_price", "final_price") else c
    return f"first({value} ORDER BY scraped_at DESC, {value}) FILTER (WHERE {value} IS NOT NULL) AS {c}"


CURRENT_CATALOG_SQL = (
    f"SELECT product_id, {', '.join(_sql_latest(c) for c in CATALOG_COLUMNS[1:-1])}, "
    "MAX(scraped_at) AS last_scraped_at, COUNT(DISTINCT scraped_at) AS scrapes "
    "FROM catalog_listings GROUP BY product_id"
)
