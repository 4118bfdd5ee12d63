"""Named tables: loading a dataset into a table and rebuilding derived
tables, both safe to repeat.

Tables live in their own database (``retail`` by default) so that names
such as ``orders`` never clash with other tables of the session. Each table
is stored as Parquet at an explicit location under the session's warehouse
folder.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

DATABASE = "retail"


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir")


def table_location(spark: SparkSession, table: str, database: str = DATABASE) -> str:
    """Where the library stores ``database.table``."""
    return posixpath.join(warehouse_root(spark), f"{database}.db", table)


def output_location(spark: SparkSession, name: str) -> str:
    """Where the library writes the export folder ``name``."""
    return posixpath.join(warehouse_root(spark), "exports", name)


def ensure_database(spark: SparkSession, database: str = DATABASE) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def replace_table(df: DataFrame, table: str, database: str = DATABASE, location: str | None = None) -> DataFrame:
    """Replace ``database.table`` with the rows and columns of ``df`` and
    return the stored table.

    The old schema is dropped with the old rows, so a dataset whose columns
    changed loads cleanly; running it twice leaves the same table. The rows
    are written to a folder of their own before the table switches to it, so a
    failed write leaves the old table, and results that still read the old
    files stay readable. Old folders are left for the owner to remove.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    name = f"`{database}`.`{table}`"
    path = posixpath.join(location or table_location(spark, table, database), str(uuid.uuid4()))
    df.write.parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def check_load(source: DataFrame, stored: DataFrame) -> None:
    """Raise when a stored table differs from its source in row count,
    column names or column types."""
    want = [(f.name, f.dataType.simpleString()) for f in source.schema.fields]
    got = [(f.name, f.dataType.simpleString()) for f in stored.schema.fields]
    if want != got:
        raise ValueError(f"stored schema {got} differs from source schema {want}")
    n_source, n_stored = source.count(), stored.count()
    if n_source != n_stored:
        raise ValueError(f"stored table has {n_stored} rows, source has {n_source}")
