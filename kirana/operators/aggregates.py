"""Grouped totals, top-k lists and comparisons with a mean.

All amounts are summed exactly (see :mod:`kirana.functions.money`) and stay
decimals until the caller casts the final column to double. Grouping is a
hash aggregate with a partial (map-side) step, so a hot key such as one
customer holding a tenth of the lines is reduced inside every map task
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.functions.money import exact_sum


def totals(df: DataFrame, keys: Sequence[str], value: str = "sales", out: str = "Total_Sales") -> DataFrame:
    """Exact sum of ``value`` per ``keys`` (NULL keys form one group)."""
    return df.groupBy(*keys).agg(exact_sum(value).alias(out))


def exceeds_mean(value: Column | str, rows: DataFrame, averaged: Column | None = None) -> Column:
    """Whether an exact decimal ``value`` is strictly above its mean over the
    rows of ``rows`` where it is not NULL. ``averaged`` is the value in
    ``rows``, where it has another name there.

    The value times the count is compared with the sum, as a quotient would be
    rounded. Both come from one scalar subquery; no join is planned.
    """
    c = F.col(value) if isinstance(value, str) else value
    averaged = c if averaged is None else averaged
    all_rows = rows.agg(F.struct(F.sum(averaged).alias("sum"), F.count(averaged).alias("n"))).scalar()
    return c * all_rows["n"].cast("decimal(20,0)") > all_rows["sum"]


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows by ``order`` (planned as ``TakeOrderedAndProject``:
    each task keeps its own best ``k`` rows, no full sort)."""
    return df.orderBy(*order).limit(k)


def rows_at_group_max(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows whose ``value`` equals the largest non-NULL ``value`` of their
    ``key``; ties all stay, NULL keys and NULL values never match.

    The semi join uses both the key and the value as join keys, so its
    shuffle is spread by amount as well and a key holding a large share of
    the rows is not sent to a single task.
    """
    maxes = df.groupBy(key).agg(F.max(value).alias("_max")).where(F.col(key).isNotNull())
    cond = (df[key] == maxes[key]) & (df[value] == maxes["_max"])
    return df.join(maxes, cond, "left_semi")
