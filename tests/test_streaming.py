"""Streaming ingest and running totals: exactly once across restarts,
earliest delivery kept even within one micro-batch."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pyarrow.parquet as pq
from conftest import STORE_SCHEMA, store_row, store_table
from kirana.streaming import ingest, quality, totals


def _land(spark, folder, name, rows):
    cols = [c.split()[0] for c in STORE_SCHEMA.split(", ")]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], STORE_SCHEMA)
    df.coalesce(1).write.parquet(os.path.join(folder, name))
    return df.schema


def test_ingest_and_totals_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table, target = (os.path.join(root, n) for n in ("landing", "table", "totals"))
    t = dt.datetime(2020, 1, 1)
    # Invented deliveries: drop 1 holds line 2 twice (a doubled load) and an
    # original plus its redelivery of line 3 in the same file; drop 2 holds a
    # late redelivery of line 1 and a new line 4.
    first = [
        store_row(1, "O1", "01/05/2020", "C1", "Ann", "X", 10.0, loaded_at=t),
        store_row(2, "O2", "2/7/2020", "C2", "Bo", "X", 20.0, loaded_at=t),
        store_row(2, "O2", "2/7/2020", "C2", "Bo", "X", 20.0, loaded_at=t),
        store_row(3, "O3", "2020-02-09", "C3", "Cy", "X", 30.0, loaded_at=t + dt.timedelta(hours=5), source_file="redelivery_b.csv"),
        store_row(3, "O3", "2020-02-09", "C3", "Cy", "X", 30.0, loaded_at=t + dt.timedelta(hours=1), source_file="orders_a.csv"),
    ]
    second = [
        store_row(1, "O1", "01/05/2020", "C1", "Ann", "X", 10.0, loaded_at=t + dt.timedelta(days=3), source_file="redelivery_c.csv"),
        store_row(4, "O4", "03/01/2020", "C1", "Ann", "X", None, loaded_at=t + dt.timedelta(days=3)),
    ]
    schema = _land(spark, landing, "d1", first)

    def run():
        stream = ingest.landing_stream(spark, os.path.join(landing, "*"), schema, 1)
        ingest.start_sales_ingest(stream, table, os.path.join(root, "ck_ingest")).awaitTermination()
        lines = totals.sales_table_stream(spark, table, schema)
        totals.start_running_totals(lines, totals.monthly_revenue, target, os.path.join(root, "ck_totals")).awaitTermination()

    run()
    run()
    _land(spark, landing, "d2", second)
    run()

    stored = {r["row_id"]: r for r in ingest.read_sales_table(spark, table).collect()}
    assert sorted(stored) == [1, 2, 3, 4]
    assert stored[3]["source_file"] == "orders_a.csv"
    assert stored[1]["loaded_at"] == t
    months = {r["Month"]: float(r["Revenue"]) if r["Revenue"] is not None else None for r in spark.read.parquet(target).collect()}
    assert months == {"2020-01": 10.0, "2020-02": 50.0, "2020-03": None}


def test_ingest_survives_an_empty_first_batch(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table = os.path.join(root, "landing"), os.path.join(root, "table")
    t = dt.datetime(2020, 1, 1)
    row = store_row(1, "O1", "01/05/2020", "C1", "Ann", "X", 10.0, loaded_at=t)
    schema = _land(spark, landing, "d0", [row])
    spark.createDataFrame([], schema).write.parquet(os.path.join(landing, "d0_empty"))

    def run():
        stream = ingest.landing_stream(spark, os.path.join(landing, "*"), schema, 1)
        ingest.start_sales_ingest(stream, table, os.path.join(root, "ck")).awaitTermination()

    run()
    _land(spark, landing, "d1", [store_row(2, "O2", "01/06/2020", "C1", "Ann", "X", 5.0, loaded_at=t), row])
    run()
    assert sorted(r["row_id"] for r in ingest.read_sales_table(spark, table).collect()) == [1, 2]


def test_replayed_batch_after_a_crash_adds_nothing(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table, ck = (os.path.join(root, n) for n in ("landing", "table", "ck"))
    t = dt.datetime(2020, 1, 1)
    rows = [store_row(i, f"O{i}", "01/05/2020", "C1", "Ann", "X", float(i), loaded_at=t) for i in range(1, 6)]
    schema = _land(spark, landing, "d0", rows)
    stream = ingest.landing_stream(spark, os.path.join(landing, "*"), schema)

    def write_then_crash(batch, epoch):
        ingest.append_new_lines(batch, table)
        raise RuntimeError("simulated crash after the write, before the batch is committed")

    failing = stream.writeStream.option("checkpointLocation", ck).foreachBatch(write_then_crash)
    query = failing.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    except Exception:
        pass
    assert ingest.read_sales_table(spark, table).count() == 5
    ingest.start_sales_ingest(ingest.landing_stream(spark, os.path.join(landing, "*"), schema), table, ck).awaitTermination()
    stored = [r["row_id"] for r in ingest.read_sales_table(spark, table).collect()]
    assert sorted(stored) == [1, 2, 3, 4, 5]


def test_merged_totals_update_only_changed_customers(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table, target = (os.path.join(root, n) for n in ("landing", "table", "totals"))
    t = dt.datetime(2020, 1, 1)
    # Invented lines: a NULL name forms its own group; Bo's second line and a
    # redelivery of Ann's line land in the second drop.
    first = [
        store_row(1, "O1", "01/05/2020", "C1", "Ann", "X", 10.0, loaded_at=t),
        store_row(2, "O2", "01/06/2020", "C2", "Bo", "X", 20.0, loaded_at=t),
        store_row(3, "O3", "01/07/2020", "C3", None, "X", 5.0, loaded_at=t),
    ]
    second = [
        store_row(4, "O4", "01/08/2020", "C2", "Bo", "X", 1.5, loaded_at=t + dt.timedelta(days=1)),
        store_row(1, "O1", "01/05/2020", "C1", "Ann", "X", 10.0, loaded_at=t + dt.timedelta(days=2), source_file="r.csv"),
    ]
    schema = _land(spark, landing, "d1", first)

    def run():
        stream = ingest.landing_stream(spark, os.path.join(landing, "*"), schema)
        ingest.start_sales_ingest(stream, table, os.path.join(root, "ck_ingest")).awaitTermination()
        lines = totals.sales_table_stream(spark, table, schema)
        keys = ["customer_id", "customer_name"]
        query = totals.start_merged_totals(lines, totals.customer_totals, keys, target, os.path.join(root, "ck_tot"), 4)
        query.awaitTermination()

    run()
    _land(spark, landing, "d2", second)
    run()
    run()
    got = {(r["customer_id"], r["customer_name"]): r["Total_Sales"] for r in totals.read_totals(spark, target, ("Total_Sales",)).collect()}
    assert got == {("C1", "Ann"): 10.0, ("C2", "Bo"): 21.5, ("C3", None): 5.0}


def test_quality_report_counts_an_order_once_its_second_line_lands(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table, target = (os.path.join(root, n) for n in ("landing", "table", "report"))
    t = dt.datetime(2020, 1, 1)

    def line(row_id, order_id, name="Ann", hours=0, **over):
        at = t + dt.timedelta(hours=hours)
        return store_row(row_id, order_id, "01/05/2020", "C1", name, "X", 1.0, loaded_at=at, **over)

    def report(name, rows):
        schema = _land(spark, landing, name, rows)
        landed = [ingest.landing_stream(spark, os.path.join(landing, "*"), schema) for _ in range(2)]
        ingest.start_sales_ingest(landed[0], table, os.path.join(root, "ck_ingest")).awaitTermination()
        lines = totals.sales_table_stream(spark, table, schema)
        for query in quality.start_quality_report(landed[1], lines, target, os.path.join(root, "ck"), 4):
            query.awaitTermination()
        return tuple(quality.read_quality_report(spark, target).first())

    # Invented deliveries. Line 1 is loaded twice, which makes O1 no longer order.
    assert report("d1", [line(1, "O1"), line(1, "O1"), line(2, "O2", None)]) == (3, 2, 1, 1, 0, 0, 0, 0)
    # A second line of O1 lands late, line 2 comes again with a name, O3 has two lines at once.
    second = [line(3, "O1", hours=9), line(2, "O2", "Bo", 9), line(4, "O3", hours=9), line(5, "O3", hours=9)]
    assert report("d2", second) == (7, 5, 2, 1, 0, 0, 2, 0)
    # A third line of O1 adds no order.
    assert report("d3", [line(6, "O1", hours=20, product_name=None)]) == (8, 6, 2, 1, 1, 0, 2, 0)


def test_a_batch_is_shuffled_once(spark):
    batch = store_table(spark, [store_row(i, "O1", None, "C1", "Ann", "X", 1.0) for i in (1, 2)])
    stored = batch.where("row_id = 1").selectExpr("row_id", "0L AS row_block")
    added = ingest.new_lines(batch, stored)
    assert [r.row_id for r in added.collect()] == [2]
    assert ingest.new_lines(batch, stored)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_stored_lines_are_compressed_well(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [store_row(i, f"O{i}", "01/05/2020", "C1", "Ann", "X", 10.0, loaded_at=dt.datetime(2020, 1, 1)) for i in range(3)]
    _land(spark, root, "drop", rows)
    ingest.append_new_lines(spark.read.parquet(os.path.join(root, "drop")), os.path.join(root, "table"))
    files = glob.glob(os.path.join(root, "table", "**", "*.parquet"), recursive=True)
    assert files
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}
