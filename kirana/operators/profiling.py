"""Profiling reports: table shapes, column profiles, summary statistics,
gap counts and duplicate counts.

Each report is one small DataFrame computed in as few passes as possible:
all per-column counts of a table come from a single aggregate, and exact
quartiles are found by counting and sorting only the values near them (see
:func:`exact_quantiles`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.operators.cleaning import numeric_columns, text_columns
from kirana.operators.ranking import GROUP_BUCKETS, rows_before
from kirana.session import materialize

QUARTILES = (0.25, 0.5, 0.75)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column count of each table, one row per table."""
    rows = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("total_rows"),
            F.lit(len(df.columns)).cast("long").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    return _union(rows)


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Position, name, Spark SQL type and non-NULL count of every column of
    every table; one aggregate per table."""
    frames = []
    for name, df in tables.items():
        entries = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(i).cast("int").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.count(F.col(f"`{f.name}`")).alias("non_null_count"),
            )
            for i, f in enumerate(df.schema.fields, start=1)
        ]
        frames.append(df.agg(F.array(*entries).alias("_cols")).select(F.inline("_cols")))
    return _union(frames)


def null_counts(df: DataFrame) -> DataFrame:
    """Rows where each column is NULL (empty text is not NULL), one row per
    column; one aggregate for the whole table."""
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(f"`{c}`").isNull()).alias("null_count"))
        for c in df.columns
    ]
    return df.agg(F.array(*entries).alias("_cols")).select(F.inline("_cols"))


def _long_values(df: DataFrame, columns: Sequence[str], cast: str | None = None) -> DataFrame:
    cols = [F.col(c).cast(cast).alias(c) if cast else F.col(c) for c in columns]
    return df.select(*cols).unpivot([], list(columns), "column_name", "value")


def _bracket_sketch(accuracy: int, probabilities: Sequence[float] = QUARTILES) -> Column:
    """Values surely below and surely above each quantile of ``value``, in turn:
    the sketch errs by at most ``1 / accuracy`` of the rows."""
    ends = [min(1.0, max(0.0, p + side * 2 / accuracy)) for p in probabilities for side in (-1, 1)]
    return F.percentile_approx("value", ends, accuracy)


def exact_quantiles(
    long: DataFrame, stats: DataFrame, accuracy: int, probabilities: Sequence[float] = QUARTILES
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per ``column_name``.

    Quantile p is the linear interpolation at position (n - 1) p of the
    ascending non-NULL values (0-based). ``stats`` has each column's ``count``,
    ``min`` and ``max``, and ``_ends`` from :func:`_bracket_sketch`. One pass
    over ``long`` counts the rows below each pair of ends as a whole and those
    between them by value, so only about ``4 / accuracy`` of the values are
    kept and sorted. A column in which the margin would be less than two rows
    keeps all of them. Result: one row per column with ``q<percent>`` columns.
    """
    few = F.col("count") < 4 * accuracy
    brackets = [
        F.struct(
            F.lit(p).alias("p"),
            F.when(few, F.col("min")).otherwise(F.col("_ends")[2 * i]).alias("low"),
            F.when(few, F.col("max")).otherwise(F.col("_ends")[2 * i + 1]).alias("high"),
            ((F.col("count") - 1) * F.lit(p)).alias("place"),
        )
        for i, p in enumerate(probabilities)
    ]
    # One row per column and probability.
    wanted = F.broadcast(stats.select("column_name", F.inline(F.array(*brackets))))
    value = F.when(F.col("value") >= F.col("low"), F.col("value")).otherwise(float("-inf"))
    groups = ["column_name", "p", "place"]
    counts = long.join(wanted, "column_name").where("value <= high").groupBy(*groups, value.alias("value"))
    counts = materialize(counts.agg(F.count(F.lit(1)).alias("_n")))
    placed = rows_before(counts, groups, "value", ["value"], "_n", GROUP_BUCKETS, few_groups=True)

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("_before") <= place) & (place < F.col("_before") + F.col("_n")), F.col("value")))

    below, above = at(F.floor("place")), at(F.ceil("place"))
    quantile = below + (above - below) * (F.col("place") - F.floor("place"))
    picked = placed.groupBy(*groups).agg(quantile.alias("quantile"))
    return picked.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(_qname(p)) for p in probabilities]
    )


def _qname(p: float) -> str:
    return f"q{round(p * 100):d}"


def describe_numeric(
    df: DataFrame, columns: Sequence[str] | None = None, approximate: bool = False, accuracy: int = 10000
) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max of each
    numeric column (NULLs ignored), one row per column.

    Quartiles are exact by default and take two passes over ``df``;
    ``approximate=True`` takes them from Spark's ``percentile_approx`` sketch
    (rank error at most ``n / accuracy``) and needs only the first.
    """
    columns = numeric_columns(df) if columns is None else list(columns)
    long = _long_values(df, columns, "double")
    q = [_qname(p) for p in QUARTILES]
    base = [
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ]
    if approximate:
        sketch = F.percentile_approx("value", list(QUARTILES), accuracy)
        stats = long.groupBy("column_name").agg(*base, sketch.alias("_q"))
        stats = stats.select("*", *[F.col("_q")[i].alias(n) for i, n in enumerate(q)]).drop("_q")
    else:
        stats = materialize(long.groupBy("column_name").agg(*base, _bracket_sketch(accuracy).alias("_ends")))
        stats = stats.join(exact_quantiles(long, stats, accuracy), "column_name", "left")
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(stats, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        "std",
        "min",
        *q,
        "max",
    )


def describe_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Non-NULL count, distinct count, most frequent value (ties to the
    smallest in binary order) and its frequency of each text column."""
    columns = text_columns(df) if columns is None else list(columns)
    long = _long_values(df, columns).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    top = F.min_by(F.col("value"), F.struct((-F.col("_n")).alias("n"), F.col("value").alias("v")))
    stats = counts.groupBy("column_name").agg(
        F.sum("_n").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        top.alias("top"),
        F.max("_n").alias("freq"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(stats, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("long").alias("unique"),
        "top",
        F.col("freq").cast("long").alias("freq"),
    )


def dedup_report(df: DataFrame) -> DataFrame:
    """Row count before and after keeping one copy of rows equal in every
    column, in one shuffle: group by all columns, then count groups and sum
    their sizes."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_before"),
        F.count(F.lit(1)).cast("long").alias("rows_after"),
    )


def first_rows(df: DataFrame, order: Sequence[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order`` (a top-k, no full sort)."""
    return df.orderBy(*order).limit(n)


def last_rows(df: DataFrame, order: Sequence[Column], n: int = 5) -> DataFrame:
    """The last ``n`` rows by ``order``, returned in ascending order."""
    return df.orderBy(*[o.desc() for o in order]).limit(n).orderBy(*order)
