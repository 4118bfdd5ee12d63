"""Results do not depend on how the work is partitioned."""

from __future__ import annotations

from collections import Counter

import pytest

from kirana.plans import catalog, sales

JOBS = [
    sales.customer_leaderboard,
    sales.rank_customers,
    sales.number_customer_lines,
    sales.monthly_revenue_parsed,
    sales.customer_name_summary,
    catalog.describe_numeric,
    catalog.impute_mode,
    catalog.catalog_quality_report,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_for_any_shuffle_width(spark, odd, job):
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for width in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", width)
            results.append(Counter(repr(tuple(r)) for r in job(spark, odd).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
