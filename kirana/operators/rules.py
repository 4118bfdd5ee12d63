"""Named rules that rows must keep, and the split into good and quarantined
rows.

A rule is a name and a condition that is true for the rows that break it. A
condition that is NULL counts as kept.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.functions.dates import parse_order_date

#: Names of the rules a row breaks, in the order of the rules.
BROKEN_RULES = "broken_rules"


def sales_line_rules() -> dict[str, Column]:
    """What a line needs before reports may use it."""
    return {
        "customer_name is missing": F.col("customer_name").isNull(),
        "product_name is missing": F.col("product_name").isNull(),
        "sales is missing": F.col("sales").isNull(),
        "order_date is missing": F.col("order_date").isNull(),
        "order_date can't be read": F.col("order_date").isNotNull() & parse_order_date("order_date").isNull(),
    }


def judge(rows: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add :data:`BROKEN_RULES` to every row; an empty list for good ones."""
    broken = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))
    return rows.withColumn(BROKEN_RULES, broken)


def with_real_dates(lines: DataFrame) -> DataFrame:
    """Order lines with ``order_date`` and ``ship_date`` as dates (NULL if they
    can't be read) and the ``order_month`` (``yyyy-MM``) as a last column."""
    dated = lines.withColumns({c: parse_order_date(c) for c in ("order_date", "ship_date")})
    return dated.withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
