"""Shared fixtures: one local Spark session and small hand-made tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

STORE_SCHEMA = (
    "row_id bigint, order_id string, order_date string, ship_date string, ship_mode string, "
    "customer_id string, customer_name string, segment string, country string, city string, state string, "
    "postal_code string, region string, product_id string, category string, sub_category string, "
    "product_name string, sales double, quantity bigint, discount double, profit double, "
    "loaded_at timestamp, source_file string"
)

CATALOG_SCHEMA = (
    "product_id bigint, title string, brand string, category string, initial_price string, "
    "final_price string, rating double, reviews_count bigint, discount_pct bigint, availability string, "
    "seller string, scraped_at timestamp"
)


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("kirana-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    """The small copy of the tables with NULLs, repeated rows and repeated
    keys, beside the scale folders."""
    return os.path.join(data_root(), "odd")


T0 = dt.datetime(2020, 3, 1, 8, 0, 0)


def store_row(row_id, order_id, order_date, customer_id, customer_name, city, sales, **over):
    """A store line with constant values in the columns a test does not use."""
    row = {
        "row_id": row_id,
        "order_id": order_id,
        "order_date": order_date,
        "ship_date": order_date,
        "ship_mode": "Standard Class",
        "customer_id": customer_id,
        "customer_name": customer_name,
        "segment": "Consumer",
        "country": "United States",
        "city": city,
        "state": "S",
        "postal_code": "01234",
        "region": "West",
        "product_id": "OFF-PA-001000001",
        "category": "Office Supplies",
        "sub_category": "Paper",
        "product_name": "Paper",
        "sales": sales,
        "quantity": 1,
        "discount": 0.0,
        "profit": 1.0,
        "loaded_at": T0 + dt.timedelta(hours=row_id),
        "source_file": "orders_20200301_00.csv",
    }
    row.update(over)
    return row


def store_table(spark, rows):
    """Rows made by :func:`store_row` as landed store lines."""
    columns = [c.split()[0] for c in STORE_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], STORE_SCHEMA)


@pytest.fixture(scope="session")
def tiny_store(spark):
    """Eight order lines covering ties, NULL names and amounts, unpadded
    dates, a customer in two cities and namesakes with different ids, plus a
    later redelivery of line 4 from another city (invented values)."""
    rows = [
        store_row(1, "O1", "01/05/2020", "C1", "Ann", "X", 100.0),
        store_row(2, "O1", "01/05/2020", "C1", "Ann", "X", 100.0),
        store_row(3, "O2", "2/7/2020", "C1", "Ann", "Y", 50.0),
        store_row(4, "O3", "02/10/2020", "C2", "Bo", "X", 250.0),
        store_row(5, "O4", "02/11/2020", "C3", "Cy", "X", 300.0),
        store_row(6, "O5", "03/01/2020", "C4", "Cy", "Z", 20.0),
        store_row(7, "O6", "03/02/2020", "C5", "Di", "X", None),
        store_row(8, "O7", None, "C6", None, "X", 250.0),
        store_row(
            4,
            "O3",
            "02/10/2020",
            "C2",
            "Bo",
            "Q",
            250.0,
            loaded_at=T0 + dt.timedelta(days=9),
            source_file="redelivery_20200310_00.csv",
        ),
    ]
    return store_table(spark, rows)


@pytest.fixture(scope="session")
def tiny_catalog(spark):
    """Six listings: an exact pair differing only in price format, a gap in
    category and rating, a missing and an unreadable price (invented)."""
    t = dt.datetime(2024, 5, 1, 12, 0, 0)
    base = ("b", "x", 1, 0, "In Stock", "s", t)

    def row(pid, title, category, rating, price):
        b, ip, rc, dp, av, se, ts = base
        return (pid, title, b, category, ip, price, rating, rc, dp, av, se, ts)

    rows = [
        row(1, "Lamp", "home", 4.0, '"₹1,200.00"'),
        row(1, "Lamp", "home", 4.0, "1200"),
        row(2, "Mug", None, None, "₹300"),
        row(3, "Pen", "desk", 1.0, None),
        row(4, "Ink", "desk", 2.0, "on request"),
        row(5, "Mat", "yard", None, "₹300"),
    ]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)
