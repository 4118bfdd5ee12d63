"""Customers followed from the month of their first order, on invented lines."""

from __future__ import annotations

from kirana.operators.cohorts import cohort_retention


def test_cohorts_by_hand(spark):
    lines = [
        ("C1", "12/31/2019", 1.5),
        ("C1", "2020-02-01", 2.0),
        ("C1", "2/9/2020", None),
        ("C2", "12/01/2019", None),
        ("C3", "1/5/2020", 4.0),
        ("C3", None, 100.0),
        ("C4", "13/45/2020", 100.0),
    ]
    found = cohort_retention(spark.createDataFrame(lines, "customer_id string, order_date string, sales double"))
    assert [tuple(r) for r in found.collect()] == [
        ("2019-12", 0, 2, 2, 1.0, 1.5),
        ("2019-12", 2, 2, 1, 0.5, 2.0),
        ("2020-01", 0, 1, 1, 1.0, 4.0),
    ]
