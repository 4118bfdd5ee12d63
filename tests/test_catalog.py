"""Catalog cleaning and profiling: hand-worked cases and DuckDB checks."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

import oracle
from kirana.functions.prices import parse_price, strip_price_text
from kirana.operators import cleaning, latest, profiling
from kirana.plans import catalog

JOBS = sorted(n[:-4].lower() for n in dir(catalog) if n.endswith("_SQL") and not n.startswith("_"))


@pytest.mark.parametrize("name", JOBS)
def test_matches_duckdb(spark, sf001, name):
    oracle.compare(getattr(catalog, name)(spark, sf001), sf001, getattr(catalog, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", JOBS)
def test_matches_duckdb_on_odd_rows(spark, odd, name):
    oracle.compare(getattr(catalog, name)(spark, odd), odd, getattr(catalog, name.upper() + "_SQL"))


PRICES = [
    ('"₹1,499.00"', 1499.0),
    ("₹1,499", 1499.0),
    ("₹ 1,499.00", 1499.0),
    ("1499.00", 1499.0),
    (" 12 ", 12.0),
    ("1e3", 1000.0),
    ("-2.5E-1", -0.25),
    (".5", 0.5),
    ("12d", None),
    ("12f", None),
    ("0x1p3", None),
    ("nan", None),
    ("inf", None),
    ("", None),
    ("on request", None),
    ("Currently unavailable", None),
    (None, None),
]


def test_price_parsing_table(spark):
    df = spark.createDataFrame([(p,) for p, _ in PRICES], "p string")
    got = [r[0] for r in df.select(parse_price("p")).collect()]
    assert got == [v for _, v in PRICES]


def test_strip_keeps_spaces(spark):
    df = spark.createDataFrame([('"₹ 1,499.00" ',), (None,)], "p string")
    assert [r[0] for r in df.select(strip_price_text("p")).collect()] == [" 1499.00 ", None]


def test_cleaning_order_and_values(tiny_catalog):
    cleaned = cleaning.clean_catalog(tiny_catalog)
    got = {r["product_id"]: (r["category"], r["rating"], r["final_price"], r["quantity"], r["total_amount"]) for r in cleaned.collect()}
    assert cleaned.count() == 5
    assert got[1] == ("home", 4.0, 1200.0, 1, 1200.0)
    assert got[2] == ("desk", 2.75, 300.0, 1, 300.0)
    assert got[3] == ("desk", 1.0, 300.0, 1, 300.0)
    assert got[4] == ("desk", 2.0, None, 1, None)
    assert got[5] == ("yard", 2.75, 300.0, 1, 300.0)


def test_price_filter_runs_before_deduplication(tiny_catalog):
    staged = cleaning.imputed_and_parsed(tiny_catalog)
    assert cleaning.priced_above(staged).count() == 2
    report = profiling.dedup_report(staged).first()
    assert (report["rows_before"], report["rows_after"]) == (6, 5)


def test_imputation_leaves_no_gaps_and_keeps_values(tiny_catalog):
    imputed = cleaning.impute(tiny_catalog)
    gaps = {r["column_name"]: r["null_count"] for r in profiling.null_counts(imputed).collect()}
    assert all(v == 0 for v in gaps.values())
    before = {(r["product_id"], r["title"]) for r in tiny_catalog.collect()}
    assert {(r["product_id"], r["title"]) for r in imputed.collect()} == before
    assert dict(imputed.dtypes)["rating"] == "double"


def test_all_null_column_and_empty_table(spark, tiny_catalog):
    blank = tiny_catalog.withColumn("rating", F.lit(None).cast("double")).withColumn("seller", F.lit(None).cast("string"))
    imputed = cleaning.impute(blank)
    assert imputed.where("rating IS NOT NULL OR seller IS NOT NULL").count() == 0
    empty = tiny_catalog.limit(0)
    assert cleaning.clean_catalog(empty).count() == 0
    assert profiling.describe_numeric(empty).where("count = 0").count() == 4


def test_describe_numeric_interpolates(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x bigint")
    row = profiling.describe_numeric(df).first()
    assert (row["count"], row["q25"], row["q50"], row["q75"]) == (4, 1.75, 2.5, 3.25)
    assert row["std"] == pytest.approx(1.2909944487, rel=1e-9)


def test_describe_text_tie_goes_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("",), (None,)], "t string")
    row = profiling.describe_text(df).first()
    assert (row["count"], row["unique"], row["top"], row["freq"]) == (5, 3, "a", 2)


def test_describe_numeric_approx_within_bound(spark, sf001):
    exact = {r["column_name"]: r for r in catalog.describe_numeric(spark, sf001).collect()}
    approx = {r["column_name"]: r for r in catalog.describe_numeric_approx(spark, sf001).collect()}
    df = spark.read.parquet(f"{sf001}/catalog_listings.parquet")
    for c, a in approx.items():
        assert a["count"] == exact[c]["count"] and a["min"] == exact[c]["min"] and a["max"] == exact[c]["max"]
        values = sorted(r[0] for r in df.select(F.col(c).cast("double")).where(F.col(c).isNotNull()).collect())
        n = len(values)
        for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            lo = values[max(0, int(p * n - 0.01 * n) - 1)]
            hi = values[min(n - 1, int(p * n + 0.01 * n) + 1)]
            assert lo <= a[q] <= hi


def test_current_records_fill_gaps_from_older_scrapes(spark):
    rows = [(1, "b", None, 1), (1, "a", 5, 1), (1, None, 7, 2), (1, "", None, 3), (1, "", None, 3), (2, None, None, 1)]
    seen = spark.createDataFrame(rows, "id int, name string, price int, day int").select(
        "id", "name", "price", F.timestamp_seconds(F.col("day") * 86400).alias("seen")
    )
    found = latest.current_records(seen, "id", "seen", {c: F.col(c) for c in ("name", "price")})
    got = {r.id: (r.name, r.price, r.last_seen.day, r.times_seen) for r in found.collect()}
    assert got == {1: ("", 7, 4, 3), 2: (None, None, 2, 1)}
    first = latest.current_records(seen.where("day(seen) = 2"), "id", "seen", {"name": F.col("name")})
    assert first.where("id = 1").first().name == "a"


def test_quartiles_stay_exact_when_only_values_near_them_are_sorted(spark):
    """With this accuracy, 3,000 rows are enough for narrow margins."""
    rng = random.Random(3)
    rows = [(rng.gauss(0, 100), float(rng.randrange(4)), 7.0, None if i % 2 else float(i)) for i in range(3001)]
    table = spark.createDataFrame(rows, "spread double, few double, same double, gaps double").repartition(5)
    for row in profiling.describe_numeric(table, accuracy=200).collect():
        values = [v for v in (r[table.columns.index(row.column_name)] for r in rows) if v is not None]
        assert [row.q25, row.q50, row.q75] == pytest.approx(statistics.quantiles(values, n=4, method="inclusive"))
