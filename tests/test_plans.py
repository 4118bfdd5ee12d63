"""Physical plans: no Python in the hot path, pruned scans, top-k without
a full sort, and no whole-table window."""

from __future__ import annotations

from kirana.plans import catalog, sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_workers(spark, sf001):
    for job in (sales.customer_leaderboard, sales.number_customer_lines, catalog.catalog_quality_report, catalog.impute_mode):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    df = sales.sales_by_region(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    read = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    text = " ".join(read)
    assert "region" in text and "sales" in text and "product_name" not in text and "customer_name" not in text


def test_top_k_is_take_ordered(spark, sf001):
    plan = _plan(sales.top_products(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_top_ranked_uses_a_top_k_of_distinct_totals(spark, sf001):
    plan = _plan(sales.top_ranked_customers(spark, sf001))
    assert "TakeOrderedAndProject" in plan and "BroadcastHashJoin" in plan


def test_global_rank_has_no_single_partition_window_over_lines(spark, sf001):
    plan = _plan(sales.rank_customers(spark, sf001))
    assert "_bucket" in plan


def test_filter_reaches_the_scan(spark, sf001):
    df = sales.filter_region(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(region,West)" in plan


def test_full_rows_are_filtered_before_they_are_shuffled(spark, sf001):
    # The broadcast ids, and the amounts above the mean, are applied below the exchange of full-width rows.
    for job, kept in ((sales.top_line_per_customer, "BroadcastHashJoin"), (sales.lines_above_average, "Filter")):
        plan = _plan(job(spark, sf001)).splitlines()
        scan = next(i for i, line in enumerate(plan) if "FileScan" in line and "product_name" in line)
        exchange = max(i for i, line in enumerate(plan[:scan]) if "Exchange hashpartitioning(row_id" in line)
        assert any(kept in line for line in plan[exchange:scan])
