"""Edge cases of comparisons with a mean, of number patterns and of table replacement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kirana.functions.prices import parse_price
from kirana.operators import customers, reports
from kirana.sources.warehouse import replace_table


def test_almost_equal_amounts_are_above_their_mean(spark):
    """30,000 amounts of 1.0 and one of 0.9999: the mean is just below 1."""
    lines = spark.range(30_001).select(
        F.col("id").cast("string").alias("customer_id"),
        F.col("id").cast("string").alias("customer_name"),
        F.col("id").cast("string").alias("order_id"),
        F.when(F.col("id") == 0, 0.9999).otherwise(1.0).alias("sales"),
    )
    assert reports.lines_above_average(lines).count() == 30_000
    assert customers.above_average_customers(lines).count() == 30_000
    assert customers.name_summary(lines).filter("above_average").count() == 30_000


def test_a_trailing_line_break_is_not_part_of_a_number(spark):
    rows = spark.createDataFrame([("12\n",), ("12",)], "price string").select(parse_price("price").alias("p"))
    assert [r.p for r in rows.collect()] == [None, 12.0]


def test_a_failed_write_leaves_the_old_table(spark):
    replace_table(spark.range(5), "kept_after_failure")
    broken = spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        replace_table(broken, "kept_after_failure")
    assert spark.table("retail.kept_after_failure").count() == 5
