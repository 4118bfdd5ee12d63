"""Ranking and numbering that never put a whole table or a hot group into
one task.

Spark plans ``rank() OVER (ORDER BY total DESC)`` with no partition as a
single-partition window, and ``row_number() OVER (PARTITION BY name ...)``
puts every line of a name into one task; a name that holds a third of the
lines then holds a third of the work. Both are rebuilt here from one
primitive, :func:`rows_before`, which counts for each row the rows that sort
before it in its group:

1. Approximate quantiles of the sort key cut a group into value ranges
   ("buckets"). Equal keys always share a bucket, so the counts stay exact;
   the quantiles only balance the work. A whole-table rank cuts all distinct
   values into :data:`GLOBAL_BUCKETS` ranges. Numbering within groups
   (:func:`number_within`) sorts all groups into common ranges instead, which
   may part equal values too.
2. A window partitioned by (group, bucket) counts the rows before each row
   inside its bucket. No window partition holds more than about
   ``1 / buckets`` of a split group.
3. Per-bucket row counts give, through a small window over bucket numbers,
   the rows in all earlier buckets.

Ranks and numbers are then plain arithmetic on that count. The only
aggregates that see a whole group are ``percentile_approx`` (a mergeable
sketch with partial aggregation) and ``count``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.session import materialize

#: Buckets when ranking a whole table (one group): each window task holds
#: about 1/128 of the distinct values.
GLOBAL_BUCKETS = 128

#: Buckets per group when counting rows within groups.
GROUP_BUCKETS = 32

#: Accuracy of the quantile sketch that places bucket bounds.
SKETCH_ACCURACY = 10000


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the keys appear once."""
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def rows_before(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket_key: str,
    order_cols: Sequence[Column | str],
    weight: str,
    buckets: int,
    out: str = "_before",
    block_size: int | None = None,
    few_groups: bool = False,
    levels: int = 1,
) -> DataFrame:
    """Add ``out``: the summed ``weight`` of the rows of the same group that
    sort strictly before this row.

    ``df`` must hold at most one row per (group, order key): callers collapse
    equal keys first and carry their multiplicity in ``weight``.
    ``bucket_key`` is a non-NULL number that never decreases along
    ``order_cols``; it only decides how the work is split. By default the
    split points are approximate quantiles of ``bucket_key`` per group
    (``buckets`` ranges); with ``block_size`` the ranges are fixed blocks of
    ``block_size`` key values, which suits dense integer keys such as line
    numbers and needs no sketch. ``few_groups`` says the number of groups is
    small and fixed (such as one group per column), so the per-bucket
    offsets are broadcast. For a whole-table count, ``levels=2`` cuts each of
    the ``buckets`` ranges again at its own quantiles, giving up to
    ``buckets`` squared ranges while each row still compares against only
    ``2 x buckets`` split points.
    """
    group_cols = list(group_cols)
    key = F.col(bucket_key)
    if block_size:
        tagged = df.withColumn("_bucket", F.floor(key / block_size).cast("long"))
    else:
        fractions = [i / buckets for i in range(1, buckets)]
        sketch = F.percentile_approx(key, fractions, SKETCH_ACCURACY)
        if group_cols:
            bounds = df.groupBy(*group_cols).agg(sketch.alias("_bounds"))
            tagged = null_safe_join(df, bounds, group_cols)
        else:
            tagged = df.withColumn("_bounds", df.agg(sketch.alias("_bounds")).scalar())
        tagged = tagged.withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b < key))).drop("_bounds")
        if levels == 2 and not group_cols:
            fine = tagged.groupBy("_bucket").agg(sketch.alias("_fine"))
            # One row per coarse range: at most ``buckets`` rows.
            tagged = tagged.join(F.broadcast(fine), "_bucket")
            within = F.size(F.filter("_fine", lambda b: b < key))
            tagged = tagged.withColumn("_bucket", F.col("_bucket") * buckets + within).drop("_fine")

    # A whole-table count (or a few groups) has one offset per bucket and
    # group: a bounded table.
    few_offsets = few_groups or not group_cols
    return _count_before(tagged, group_cols, order_cols, weight, few_offsets).withColumnRenamed("_before", out)


def rank_desc(
    df: DataFrame, value: str, rank_col: str, buckets: int = GLOBAL_BUCKETS, levels: int = 1
) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows with a strictly larger ``value``.

    Ties share a rank and leave gaps (SQL ``RANK``). NULL values rank after
    all others and share one rank. ``value`` should be exact (a decimal) so
    that equal totals tie. Works for any number of rows: equal values are
    collapsed before ranking, so even a huge tie is one row. ``levels=2``
    splits the distinct values into up to ``buckets`` squared ranges (see
    :func:`rows_before`).
    """
    distinct_values = (
        df.where(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_key", (-F.col(value)).cast("double"))
    )
    ranked = rows_before(distinct_values, [], "_key", [F.col(value).desc()], "_n", buckets, levels=levels)
    ranks = ranked.select(value, (F.col("_before") + 1).cast("long").alias(rank_col))
    # NULL values never meet the join (NULL keys would all hash to one task):
    # they all rank right after the non-NULL values.
    non_null = df.agg(F.count(value)).scalar()
    present = df.where(F.col(value).isNotNull()).join(ranks, value).select(*df.columns, rank_col)
    missing = df.where(F.col(value).isNull()).select(*df.columns, (non_null + 1).cast("long").alias(rank_col))
    return present.unionByName(missing)


def number_within(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_value: str,
    tie_col: str,
    number_col: str,
    ranges: int | None = None,
) -> DataFrame:
    """Number the rows of each group 1, 2, 3... by ``sort_value`` descending
    (NULLs last), then ``tie_col`` ascending (SQL ``ROW_NUMBER``).

    Only ``group_cols``, ``sort_value`` and ``tie_col`` are kept: rows equal
    in all of them are interchangeable, so they are collapsed into one row
    with a count and expanded again with consecutive numbers.

    All groups are sorted together into ranges of about equal size
    (``ranges``, by default the session's shuffle width) over the group, the
    value and the tie column. A large group spans several ranges, also when
    all its values are equal, and starts in each one at the number of rows it
    has in earlier ranges. As the ranges follow one another, each holds at most
    one group that began before it, so that table has no more rows than ranges.
    """
    group_cols = list(group_cols)
    cols = [*group_cols, sort_value, tie_col]
    collapsed = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    within = [F.col(sort_value).desc_nulls_last(), F.col(tie_col).asc_nulls_first()]
    by = [*[F.col(c).asc_nulls_first() for c in group_cols], *within]
    sliced = collapsed.repartitionByRange(ranges, *by) if ranges else collapsed.repartitionByRange(*by)
    # The ranges' bounds are drawn from a sample, so the split is stored and never drawn again.
    sliced = materialize(sliced.withColumn("_bucket", F.spark_partition_id().cast("long")))
    before = _count_before(sliced, group_cols, within, "_n", few_offsets=True)
    numbers = F.explode(F.sequence(F.col("_before") + 1, F.col("_before") + F.col("_n")))
    return before.select(*cols, numbers.alias(number_col))


def _count_before(
    tagged: DataFrame, group_cols: list[str], order_cols: Sequence[Column | str], weight: str, few_offsets: bool
) -> DataFrame:
    """``_before`` for rows already tagged with a ``_bucket`` that never
    decreases along ``order_cols`` within a group.

    A bucket's offset is what its group has in earlier buckets. ``few_offsets``
    broadcasts them: callers set it only when the number of offsets above 0 is
    bounded; otherwise adaptive execution decides after measuring them.
    """
    inside = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    inside = inside.rowsBetween(Window.unboundedPreceding, -1)
    counted = tagged.withColumn("_in_bucket", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    per_bucket = tagged.groupBy(*group_cols, "_bucket").agg(F.sum(weight).alias("_rows"))
    earlier = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*group_cols, "_bucket", F.sum("_rows").over(earlier).alias("_earlier"))
    offsets = offsets.where("_earlier > 0")
    joined = null_safe_join(
        counted, F.broadcast(offsets) if few_offsets else offsets, [*group_cols, "_bucket"], "left"
    )
    earlier_rows = F.coalesce(F.col("_earlier"), F.lit(0))
    return joined.withColumn("_before", (F.col("_in_bucket") + earlier_rows).cast("long")).drop(
        "_bucket", "_in_bucket", "_earlier"
    )


def top_rank_desc(df: DataFrame, value: str, rank_col: str, max_rank: int) -> DataFrame:
    """Rows whose SQL ``RANK`` by ``value`` descending (NULLs last) is at most
    ``max_rank``; ties can give more rows.

    Only the ``max_rank`` largest distinct values can rank that high, so
    values are collapsed with their row counts, the top ``max_rank`` distinct
    values are taken (a top-k, no full sort), ranked from their counts in a
    window over at most ``max_rank`` rows, and joined back to the rows with a
    broadcast of that bounded table. A tie of any size stays one value.
    """
    present = df.where(F.col(value).isNotNull())
    values = present.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    top = values.orderBy(F.col(value).desc()).limit(max_rank)
    larger = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = top.select(value, (F.coalesce(F.sum("_n").over(larger), F.lit(0)) + 1).cast("long").alias(rank_col))
    ranks = ranks.where(F.col(rank_col) <= max_rank)
    # At most max_rank rows: a bounded table.
    ranked = present.join(F.broadcast(ranks), value).select(*df.columns, rank_col)
    null_rank = (present.agg(F.count(F.lit(1))).scalar() + 1).cast("long")
    missing = df.where(F.col(value).isNull()).select(*df.columns, null_rank.alias(rank_col))
    return ranked.unionByName(missing.where(F.col(rank_col) <= max_rank))
