"""Order lines: the landed store lines reduced to one row per ``row_id``.

Store lines land from files; a file loaded twice doubles its rows and a
redelivery repeats a line later with a newer ``loaded_at`` and another
``source_file``. Every sales report works on *order lines*: the landed rows
without the two landing columns, kept once per ``row_id`` from the earliest
delivery.

The collapse is one hash aggregate keyed on ``row_id``. Reports pass the
columns they use, so a report over two columns shuffles only ``row_id``,
``loaded_at`` and those two columns. ``row_id`` is a uniformly spread key, so
this shuffle has no hot partition even when one customer holds a large share
of the lines.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.session import materialize

#: Columns describing when and from which file a line landed.
LANDING_COLUMNS = ("loaded_at", "source_file")

#: Columns of an order line, in stored order.
LINE_COLUMNS = (
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "quantity",
    "discount",
    "profit",
)


def order_lines(store_lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``row_id``, without the landing columns.

    The row kept is the earliest delivery of the ``row_id`` (smallest
    ``loaded_at``). Copies that share ``row_id`` and ``loaded_at`` are
    identical, so the choice is deterministic even when a redelivery
    differs from the original in some column.

    ``columns`` limits the result to those columns (``row_id`` only when
    listed); only they travel through the shuffle on ``row_id``. ``min_by`` is a partial
    aggregate, so each map task already drops the later copies it holds.
    """
    wanted = [c for c in (columns or LINE_COLUMNS) if c != "row_id"]
    first = F.min_by(F.struct(*wanted), F.col("loaded_at")).alias("_first")
    collapsed = store_lines.groupBy("row_id").agg(first)
    keep = ["row_id", *wanted] if columns is None or "row_id" in columns else wanted
    return collapsed.select(*[F.col("row_id") if c == "row_id" else F.col(f"_first.{c}").alias(c) for c in keep])


def order_lines_where(
    store_lines: DataFrame, condition: Callable[[Column], Column], condition_columns: Sequence[str]
) -> DataFrame:
    """Order lines whose earliest delivery satisfies ``condition``.

    ``condition`` receives a function of column names and returns a filter,
    so the same predicate is applied twice:

    - to the landed rows, where Catalyst pushes it into the Parquet scan, so
      only matching rows are read in full and shuffled; among matching
      copies the earliest is kept;
    - to a narrow pass over (``row_id``, ``loaded_at``, condition columns)
      that decides whether the *earliest* copy of each ``row_id`` matches,
      which keeps the result exact when a redelivery differs from its
      original.

    Both sides come out hash-partitioned on ``row_id``, so the final semi
    join adds no shuffle.
    """
    cols = list(condition_columns)
    wide = order_lines(store_lines.where(condition(F.col)))
    first = F.min_by(F.struct(*cols), F.col("loaded_at")).alias("_first")
    narrow = store_lines.select("row_id", "loaded_at", *cols).groupBy("row_id").agg(first)
    matching = narrow.where(condition(lambda c: F.col(f"_first.{c}"))).select("row_id")
    return wide.join(matching, "row_id", "left_semi")


#: Row ids that are broadcast at most, about 64 MB in each task's memory.
BROADCAST_IDS = 2_000_000


def order_lines_of(store_lines: DataFrame, chosen: DataFrame, broadcast_ids: int = BROADCAST_IDS) -> DataFrame:
    """The order lines whose ``row_id`` is in ``chosen``, which should come
    from a narrow pass.

    The ids are stored and counted first. Up to ``broadcast_ids`` of them are
    sent to the scan, so no other full-width row is shuffled; more than that
    are joined by ``row_id``.
    """
    ids = materialize(chosen.select("row_id"))
    if ids.count() <= broadcast_ids:
        ids = F.broadcast(ids)
    return order_lines(store_lines.join(ids, "row_id", "left_semi"))


def earliest_delivery(store_lines: DataFrame) -> DataFrame:
    """One row per ``row_id`` with all columns, landing columns included,
    taken from the copy with the earliest ``loaded_at``."""
    others = [c for c in store_lines.columns if c != "row_id"]
    first = F.min_by(F.struct(*others), F.col("loaded_at")).alias("_first")
    return (
        store_lines.groupBy("row_id")
        .agg(first)
        .select("row_id", *[F.col(f"_first.{c}").alias(c) for c in others])
        .select(*store_lines.columns)
    )


def earliest_delivery_by_copies(store_lines: DataFrame, broadcast_ids: int = BROADCAST_IDS) -> DataFrame:
    """The rows of :func:`earliest_delivery`, for storing whole tables.

    The ``row_id``s that landed more than once are stored and counted first. Up
    to ``broadcast_ids`` of them are sent to the scan, and only their rows are
    shuffled; with more, all rows are.
    """
    several = store_lines.groupBy("row_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    ids = materialize(several.select(F.col("row_id").alias("_id")))
    if ids.count() > broadcast_ids:
        return earliest_delivery(store_lines)
    same = F.col("row_id").eqNullSafe(F.col("_id"))
    once = store_lines.join(F.broadcast(ids), same, "left_anti")
    return once.unionByName(earliest_delivery(store_lines.join(F.broadcast(ids), same, "left_semi")))
