"""Sales and customer reports: hand-worked edge cases and DuckDB checks."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import oracle
from kirana.operators import customers as cust
from kirana.operators import reports
from kirana.operators.entities import extract_customers
from kirana.operators.lines import order_lines
from kirana.plans import sales

ORDERED = {
    "sales_by_region": ["Total_Sales"],
    "sales_by_category": ["Total_Sales"],
    "monthly_revenue": ["Month"],
    "monthly_revenue_parsed": ["Month"],
    "top_products": ["product_name"],
    "top_customers": ["customer_name"],
    "bottom_customers": ["customer_name"],
}

JOBS = sorted(n[:-4].lower() for n in dir(sales) if n.endswith("_SQL") and not n.startswith("_"))


def lines_of(df):
    return order_lines(df)


def as_set(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


@pytest.mark.parametrize("name", JOBS)
def test_matches_duckdb(spark, sf001, name):
    oracle.compare(getattr(sales, name)(spark, sf001), sf001, getattr(sales, name.upper() + "_SQL"), ORDERED.get(name, ()))


@pytest.mark.parametrize("name", JOBS)
def test_matches_duckdb_on_odd_rows(spark, odd, name):
    oracle.compare(getattr(sales, name)(spark, odd), odd, getattr(sales, name.upper() + "_SQL"), ORDERED.get(name, ()))


def test_copies_collapse_to_earliest_delivery(tiny_store):
    ls = lines_of(tiny_store)
    assert ls.count() == 8
    assert ls.where("row_id = 4").first()["city"] == "X"


def test_rank_ties_share_and_nulls_last(tiny_store):
    got = as_set(cust.ranked_customers(lines_of(tiny_store)), "customer_name", "Total_Sales", "Sales_Rank")
    assert got == {("Cy", 320.0, 1), ("Ann", 250.0, 2), ("Bo", 250.0, 2), (None, 250.0, 2), ("Di", None, 5)}


def test_top_ranked_keeps_ties(tiny_store):
    got = as_set(cust.top_ranked_customers(lines_of(tiny_store), 3), "customer_name")
    assert got == {("Cy",), ("Ann",), ("Bo",), (None,)}


def test_bottom_customers_null_total_first(tiny_store):
    got = [r["customer_name"] for r in reports.bottom_by_total(lines_of(tiny_store), "customer_name", 5).collect()]
    assert got == ["Di", None, "Ann", "Bo", "Cy"]


def test_leaderboard_by_id_and_name(tiny_store):
    got = sorted(
        (r["Customer_Rank"], r["customer_name"] or "", r["Total_Sales"] or 0.0)
        for r in cust.leaderboard(lines_of(tiny_store)).collect()
    )
    assert got == [(1, "Cy", 300.0), (2, "", 250.0), (2, "Ann", 250.0), (2, "Bo", 250.0), (5, "Cy", 20.0), (6, "Di", 0.0)]


def test_joined_leaderboard_inflates_by_location_rows(tiny_store):
    ls = lines_of(tiny_store)
    got = [(r["customer_name"], r["Total_Sales"], r["Customer_Rank"]) for r in cust.joined_leaderboard(extract_customers(ls), ls).collect()]
    assert got[0] == ("Ann", 500.0, 1)
    assert [g[2] for g in got] == sorted(g[2] for g in got)
    assert set(got) == {("Ann", 500.0, 1), ("Cy", 300.0, 2), ("Bo", 250.0, 3), (None, 250.0, 3), ("Cy", 20.0, 5), ("Di", None, 6)}


def test_above_average_by_id_and_by_name(tiny_store):
    ls = lines_of(tiny_store)
    by_id = as_set(cust.above_average_customers(ls, cust.ID_AND_NAME), "customer_id")
    assert by_id == {("C1",), ("C2",), ("C3",), ("C6",)}
    by_name = as_set(cust.above_average_customers(ls, cust.NAME), "customer_name")
    assert by_name == {("Cy",)}


def test_single_order_customers(tiny_store):
    assert as_set(cust.single_order_customers(lines_of(tiny_store)), "customer_name") == {("Bo",), ("Di",), (None,)}


def test_top_line_per_customer_keeps_ties_and_drops_null_amounts(tiny_store):
    got = as_set(reports.top_line_per_customer(lines_of(tiny_store)), "row_id")
    assert got == {(1,), (2,), (4,), (5,), (6,), (8,)}


def test_lines_above_average(tiny_store):
    assert as_set(reports.lines_above_average(lines_of(tiny_store)), "row_id") == {(4,), (5,), (8,)}


def test_monthly_revenue_sliced_and_parsed(tiny_store):
    ls = lines_of(tiny_store)
    sliced = [(r["Month"], r["Revenue"]) for r in reports.monthly_revenue(ls).collect()]
    assert sliced == [(None, 250.0), ("20-2/", 50.0), ("2020-01", 200.0), ("2020-02", 550.0), ("2020-03", 20.0)]
    parsed = [(r["Month"], r["Revenue"]) for r in reports.monthly_revenue(ls, parse=True).collect()]
    assert parsed == [(None, 250.0), ("2020-01", 200.0), ("2020-02", 600.0), ("2020-03", 20.0)]


def test_number_customer_lines_counts_lines(tiny_store):
    got = sorted(
        (r["customer_name"] or "", r["Order_Number"], r["sales"] if r["sales"] is not None else -1.0)
        for r in cust.number_customer_lines(lines_of(tiny_store)).collect()
    )
    assert [g for g in got if g[0] == "Ann"] == [("Ann", 1, 100.0), ("Ann", 2, 100.0), ("Ann", 3, 50.0)]
    assert [g for g in got if g[0] == "Cy"] == [("Cy", 1, 300.0), ("Cy", 2, 20.0)]


def test_required_field_check(tiny_store):
    row = reports.required_field_check(lines_of(tiny_store)).first()
    assert (row["missing_customer_names"], row["missing_product_names"], row["missing_sales"]) == (1, 0, 1)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    base = Counter(tuple(r) for r in sales.customer_leaderboard(spark, sf001).collect())
    shuffled = spark.read.parquet(f"{sf001}/store_lines.parquet").repartition(13, F.rand(7))
    spread = Counter(tuple(r) for r in cust.leaderboard(order_lines(shuffled)).collect())
    assert base == spread


def test_group_totals_add_up(spark, sf001):
    by_region = sales.sales_by_region(spark, sf001).agg(F.sum("Total_Sales")).first()[0]
    by_category = sales.sales_by_category(spark, sf001).agg(F.sum("Total_Sales")).first()[0]
    assert by_region == pytest.approx(by_category, rel=1e-12)
