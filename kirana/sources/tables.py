"""Reading the raw retail tables.

Each raw table is stored as Parquet under a folder as ``<name>.parquet``.
The readers return lazy DataFrames: Catalyst prunes the columns a job does
not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

STORE_LINES = "store_lines"
CATALOG_LISTINGS = "catalog_listings"
EXPORT_LINES = "export_lines"

RAW_TABLES = (STORE_LINES, CATALOG_LISTINGS, EXPORT_LINES)


def table_path(folder: str, name: str) -> str:
    """Location of the raw table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the raw table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def store_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed store order lines, as delivered (copies included)."""
    return read_table(spark, folder, STORE_LINES)


def catalog_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Scraped product listings, as scraped (duplicates and gaps included)."""
    return read_table(spark, folder, CATALOG_LISTINGS)


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV export files kept line by line."""
    return read_table(spark, folder, EXPORT_LINES)
