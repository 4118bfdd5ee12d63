"""Table jobs: loads, rebuilds, the deduplicated table and quality reports."""

from __future__ import annotations

import datetime as dt
import json

import pytest

import oracle
from conftest import T0, store_row, store_table
from kirana.operators import customers, deliveries, lines, rules
from kirana.plans import sales, tables

JOBS = sorted(n[:-4].lower() for n in dir(tables) if n.endswith("_SQL") and not n.startswith("_"))
ORDERED = {"first_rows": ["row_id"], "last_rows": ["row_id"], "customer_leaderboard_joined": ["Customer_Rank"]}


@pytest.mark.parametrize("name", JOBS)
def test_matches_duckdb(spark, sf001, name):
    oracle.compare(getattr(tables, name)(spark, sf001), sf001, getattr(tables, name.upper() + "_SQL"), ORDERED.get(name, ()))


@pytest.mark.parametrize("name", JOBS)
def test_matches_duckdb_on_odd_rows(spark, odd, name):
    oracle.compare(getattr(tables, name)(spark, odd), odd, getattr(tables, name.upper() + "_SQL"), ORDERED.get(name, ()))


def test_rebuild_is_repeatable(spark, sf0001):
    first = sorted(tuple(r) for r in tables.entity_tables_rebuild(spark, sf0001).collect())
    second = sorted(tuple(r) for r in tables.entity_tables_rebuild(spark, sf0001).collect())
    assert first == second
    assert {r[0] for r in first} == {"customers", "orders", "products"}
    assert spark.table("retail.customers").count() == dict(first)["customers"]


def test_column_profile_covers_every_column(spark, sf0001):
    prof = tables.column_profile(spark, sf0001).collect()
    store = spark.read.parquet(f"{sf0001}/store_lines.parquet")
    rows = [r for r in prof if r["table_name"] == "store_lines"]
    assert [r["column_name"] for r in sorted(rows, key=lambda r: r["position"])] == store.columns
    by_name = {r["column_name"]: r for r in rows}
    assert by_name["customer_name"]["non_null_count"] == store.where("customer_name IS NOT NULL").count()
    assert by_name["loaded_at"]["data_type"] == "timestamp"
    assert {r["table_name"] for r in prof} == {"store_lines", "catalog_listings", "export_lines"}
    export = [r for r in prof if r["table_name"] == "export_lines"]
    assert {r["column_name"]: r["data_type"] for r in export}["raw"] == "binary"


def test_sales_sql_report_runs_every_statement(spark, sf0001):
    report = tables.sales_sql_report(spark, sf0001)
    names = {r["statement"] for r in report.select("statement").distinct().collect()}
    assert names == set(tables.analyst_statements())
    total = report.where("statement = 'loaded_rows' and row like '%sales%'").first()["row"]
    assert str(spark.read.parquet(f"{sf0001}/store_lines.parquet").count()) in total


def test_sales_sql_report_agrees_with_the_jobs(spark, sf0001):
    report = tables.sales_sql_report(spark, sf0001)
    rows = {}
    for r in report.collect():
        rows.setdefault(r["statement"], []).append(json.loads(r["row"]))
    regions = {d["region"]: d["revenue"] for d in rows["regions_and_categories"] if d["region"]}
    assert regions == {r["region"]: r["Total_Sales"] for r in sales.sales_by_region(spark, sf0001).collect()}
    missing = sales.required_field_check(spark, sf0001).first()
    assert rows["gaps"][0]["no_amount"] == missing["missing_sales"]
    picked = rows["selected_lines"]
    assert sum(d["in_west"] for d in picked) == sales.filter_region(spark, sf0001).count()
    assert sum(d["is_above_mean"] for d in picked) == sales.lines_above_average(spark, sf0001).count()
    totals = {(d["customer_id"], d["customer_name"]): d["revenue"] for d in rows["customer_profiles"]}
    expected = sales.customer_totals(spark, sf0001).collect()
    assert totals == {(r["customer_id"], r["customer_name"]): r["Total_Sales"] for r in expected}
    ranks = {(d["customer_name"], d["revenue"], d["place"]) for d in rows["customer_ranks"]}
    assert ranks == {tuple(r) for r in sales.rank_customers(spark, sf0001).collect()}
    numbered = {(d["customer_name"], d["order_id"], d["sales"], d["place"]) for d in rows["lines_by_size"]}
    assert numbered == {tuple(r) for r in sales.number_customer_lines(spark, sf0001).collect()}
    joined = {(d["customer_id"], d["customer_name"]): d["joined_revenue"] for d in rows["revenue_through_records"]}
    stored = spark.table("retail_work.customers").groupBy("customer_id", "customer_name").count()
    assert {(r.customer_id, r.customer_name) for r in stored.collect()} == set(joined)


def test_joining_the_customer_master_keeps_every_line_once(spark, odd):
    master = tables.customer_master(spark, odd)
    lines = tables.lines(spark, odd, "row_id", "customer_id", "sales")
    joined = lines.join(master, "customer_id")
    total = "count(*)", "sum(CAST(sales AS decimal(18, 4)))"
    assert joined.selectExpr(*total).first() == lines.selectExpr(*total).first()


def test_customer_master_takes_the_usual_name_and_the_last_address(spark):
    t = T0 + dt.timedelta(days=1)
    rows = [
        store_row(1, "O1", None, "C1", "Ann", "A", 1.0, loaded_at=T0),
        store_row(2, "O2", None, "C1", "ANN", "B", 1.0, loaded_at=t),
        store_row(3, "O3", None, "C1", None, None, 1.0, loaded_at=t, state="T"),
        store_row(4, "O4", None, "C2", None, "A", 1.0),
        store_row(5, "O5", None, "C3", "Ann", "A", 1.0),
        store_row(6, "O6", None, "C3", "Bo", "A", 1.0),
        store_row(7, "O7", None, "C3", "Bo", "A", 1.0),
    ]
    found = customers.customer_master(store_table(spark, rows))
    got = {r.customer_id: (r.customer_name, r.city, r.state) for r in found.collect()}
    assert got == {"C1": ("ANN", None, "T"), "C2": (None, "A", "S"), "C3": ("Bo", "A", "S")}


def test_validated_and_quarantined_lines_add_up_and_stay_the_same(spark, odd):
    def tables_now():
        tables.validated_sales_load(spark, odd)
        return [sorted(map(repr, spark.table(f"retail.{n}").collect())) for n in ("validated_sales", "quarantined_sales")]

    valid, quarantined = tables_now()
    assert quarantined
    assert len(valid) + len(quarantined) == tables.lines(spark, odd, "row_id").count()
    assert [valid, quarantined] == tables_now()


def test_lines_name_every_rule_they_break(spark):
    rows = [
        store_row(1, "O1", "2/29/2020", "C1", "", "A", 0.0),
        store_row(2, "O2", "2/29/2021", "C1", None, "A", None),
        store_row(3, "O3", None, "C1", "Ann", "A", 1.0, product_name=None),
        store_row(4, "O4", "2020-1-5 ", "C1", "Ann", "A", 1.0),
    ]
    judged = rules.judge(store_table(spark, rows), rules.sales_line_rules())
    assert {r.row_id: r.broken_rules for r in judged.collect()} == {
        1: [],
        2: ["customer_name is missing", "sales is missing", "order_date can't be read"],
        3: ["product_name is missing", "order_date is missing"],
        4: ["order_date can't be read"],
    }
    dated = rules.with_real_dates(judged.where("row_id = 1")).first()
    assert (dated.order_date, dated.order_month) == (dt.date(2020, 2, 29), "2020-02")


def test_changed_redeliveries_are_kept_for_review(spark):
    t = T0 + dt.timedelta(days=40)
    rows = [
        store_row(1, "O1", None, "C1", None, "A", 1.0, source_file="a"),
        store_row(1, "O1", None, "C1", None, "A", 1.0, source_file="b", loaded_at=t),
        store_row(2, "O2", None, "C1", "Ann", "A", None, source_file="a"),
        store_row(2, "O2", None, "C1", "ann", "A", 2.0, source_file="b", loaded_at=t),
        store_row(2, "O2", None, "C1", "ann", "A", 2.0, source_file="b", loaded_at=t),
        store_row(3, "O3", None, "C1", "Ann", "A", 1.0, source_file="b", loaded_at=t),
    ]
    landed = store_table(spark, rows)
    changed = deliveries.changed_redeliveries(landed)
    assert [(r.row_id, r.changed_columns, r.original.customer_name) for r in changed.collect()] == [
        (2, ["customer_name", "sales"], "Ann")
    ] * 2
    audit = {r.source_file: tuple(r)[1:] for r in deliveries.file_audit(landed, changed).collect()}
    assert audit == {"a": (2, 2, 2, 0), "b": (4, 3, 1, 1)}


def test_only_lines_with_versions_are_compared(spark):
    t = T0 + dt.timedelta(days=40)
    rows = [
        store_row(1, "O1", None, "C1", "Ann", "A", 1.0),
        store_row(1, "O1", None, "C1", "Ann", "A", 1.0, loaded_at=t),
        store_row(2, "O2", None, "C1", "same", None, 1.0),
        store_row(2, "O2", None, "C1", None, "same", 1.0, loaded_at=t),
    ]
    found = deliveries.lines_with_versions(store_table(spark, rows), ["customer_name", "city", "sales"])
    assert [tuple(r) for r in found.collect()] == [(2, T0 + dt.timedelta(hours=2))]


@pytest.mark.parametrize("most", [0, 100])
def test_lines_that_landed_once_are_not_shuffled(spark, most):
    t = T0 + dt.timedelta(days=40)
    rows = [store_row(i, "O1", None, "C1", "Ann", "A", 1.0) for i in (1, 2, 2, 3, 3)]
    rows[-2:] = [{**row, "row_id": None} for row in rows[-2:]]
    landed = store_table(spark, [*rows, store_row(1, "O1", None, "C1", "Ann", "B", 2.0, loaded_at=t)])
    kept = lines.earliest_delivery_by_copies(landed, most)
    assert sorted(map(str, kept.collect())) == sorted(map(str, lines.earliest_delivery(landed).collect()))
    plan = lines.earliest_delivery_by_copies(landed, most)._jdf.queryExecution().optimizedPlan().toString()
    assert ("LeftAnti" in plan) == (most > 0)
