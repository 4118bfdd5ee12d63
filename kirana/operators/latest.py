"""The current record of things that are observed again and again with gaps.

Each column keeps its own latest known value, so a gap in the newest
observation is filled from an older one. All columns are found in one
aggregate with a partial step, so a key observed millions of times is reduced
inside every task first.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_known(value: Column, seen_at: str) -> Column:
    """The non-NULL ``value`` with the latest ``seen_at``; of values seen at
    the same time, the smallest (text in binary order). NULL if there is none."""
    newest_first = F.struct((-F.unix_micros(seen_at)).alias("age"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), newest_first))["value"]


def current_records(observed: DataFrame, key: str, seen_at: str, values: Mapping[str, Column]) -> DataFrame:
    """One row for each ``key`` with the latest known value of each of
    ``values``, the time it was last seen, and the number of distinct times."""
    return observed.groupBy(key).agg(
        *[latest_known(value, seen_at).alias(name) for name, value in values.items()],
        F.max(seen_at).alias(f"last_{seen_at}"),
        F.count_distinct(seen_at).alias("times_seen"),
    )
