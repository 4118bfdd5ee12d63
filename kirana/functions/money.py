"""Exact money arithmetic.

Line amounts carry at most four decimals but are stored as doubles. Summing
doubles gives results that depend on the order of addition, which changes
with the partitioning, and that order then leaks into rank ties. Amounts are
therefore summed as ``decimal(18,4)`` (exact, and still a compact long in
Spark's aggregation buffer for each input), ranked and compared on the exact
decimal, and turned back into doubles only in the output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Exact type for one line amount: up to 14 integer digits and 4 decimals.
AMOUNT_TYPE = "decimal(18,4)"


def exact_amount(col: Column | str) -> Column:
    """A 4-decimal amount held as a double, as an exact decimal."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(AMOUNT_TYPE)


def exact_sum(col: Column | str) -> Column:
    """Exact sum of 4-decimal amounts; NULLs skipped, NULL when none."""
    return F.sum(exact_amount(col))


def as_double(col: Column | str) -> Column:
    """Final conversion of an exact amount to the reported double."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")
