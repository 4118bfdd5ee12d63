"""Cleaning scraped catalog listings.

The cleaning order is part of the result: impute gaps (numeric means, text
modes), then parse prices, then drop rows equal in every column, then derive
quantity and amount. So a missing price receives the most frequent price
*text* before parsing, an unreadable price becomes missing after imputation
and stays missing, and rows that differ only in price formatting collapse in
the deduplication.

Column statistics are computed in one pass each and reach the rows as
scalar subqueries, evaluated once; nothing is collected to the Python
driver and no join is planned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from kirana.functions.prices import parse_price

#: Numeric catalog columns that hold measurements (product_id is a key).
CATALOG_MEASURES = ("rating", "reviews_count", "discount_pct")

#: The projection shown as a side result of the cleaning.
CATALOG_SELECTION = ("product_id", "title", "category", "final_price")


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns, in stored order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def text_columns(df: DataFrame) -> list[str]:
    """Names of the string columns, in stored order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def select_by_type(df: DataFrame, kind: str = "numeric") -> DataFrame:
    """Keep only the numeric (``kind="numeric"``) or text columns."""
    cols = numeric_columns(df) if kind == "numeric" else text_columns(df)
    return df.select(*cols)


def impute_mean(df: DataFrame, columns: Sequence[str] = CATALOG_MEASURES) -> DataFrame:
    """Fill NULLs in ``columns`` with the mean of their non-NULL values.

    The columns become double, so a fractional mean is not truncated and the
    output schema does not depend on where the gaps are. A column without
    any value stays NULL.
    """
    columns = list(columns)
    if not columns:
        return df
    means = df.agg(F.struct(*[F.avg(F.col(c)).alias(c) for c in columns])).scalar()
    staged = df.withColumn("_means", means)
    filled = [
        F.coalesce(F.col(c).cast("double"), F.col("_means").getField(c)).alias(c) if c in columns else F.col(c)
        for c in df.columns
    ]
    return staged.select(*filled)


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Most frequent non-NULL value of each text column, ties to the
    smallest value in binary order: one row per column (column_name, mode).

    Values are counted per (column, value) with a partial aggregate, so a
    value that fills a large share of a column is counted inside each map
    task before the shuffle; no single task ever holds all distinct values.
    """
    long = df.select(*columns).unpivot([], list(columns), "column_name", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    pick = F.min_by(F.col("value"), F.struct((-F.col("_n")).alias("n"), F.col("value").alias("v")))
    return counts.groupBy("column_name").agg(pick.alias("mode"))


def impute_mode(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill NULLs in every text column (or ``columns``) with its most
    frequent value; a column without any value stays NULL."""
    columns = text_columns(df) if columns is None else list(columns)
    if not columns:
        return df
    modes = column_modes(df, columns)
    row = modes.agg(
        F.struct(*[F.max(F.when(F.col("column_name") == c, F.col("mode"))).alias(c) for c in columns])
    ).scalar()
    staged = df.withColumn("_modes", row)
    filled = [
        F.coalesce(F.col(c), F.col("_modes").getField(c)).alias(c) if c in columns else F.col(c) for c in df.columns
    ]
    return staged.select(*filled)


def impute(df: DataFrame, measures: Sequence[str] = CATALOG_MEASURES) -> DataFrame:
    """Mean imputation of ``measures`` then mode imputation of the text columns."""
    return impute_mode(impute_mean(df, measures))


def with_parsed_price(df: DataFrame, column: str = "final_price") -> DataFrame:
    """Replace price text with its number (unreadable text becomes NULL)."""
    return df.withColumn(column, parse_price(column))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One copy of rows equal in every column (NULL equals NULL)."""
    return df.dropDuplicates()


def with_amount(df: DataFrame, price: str = "final_price") -> DataFrame:
    """Add ``quantity`` = 1 and ``total_amount`` = price x quantity."""
    return df.withColumn("quantity", F.lit(1).cast("long")).withColumn(
        "total_amount", F.col(price) * F.col("quantity")
    )


def imputed_and_parsed(catalog: DataFrame) -> DataFrame:
    """The catalog after imputation and price parsing, duplicates kept."""
    return with_parsed_price(impute(catalog))


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """The whole cleaning flow: impute, parse prices, deduplicate, add
    quantity and amount."""
    return with_amount(drop_duplicate_rows(imputed_and_parsed(catalog)))


def priced_above(df: DataFrame, amount: float = 1000.0, price: str = "final_price") -> DataFrame:
    """Rows whose parsed price is strictly above ``amount``."""
    return df.where(F.col(price) > amount)
