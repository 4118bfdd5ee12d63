"""Reconciling landing files: what each file brought, what was new, and which
redeliveries changed a line.

Only order lines that landed with different values are compared column by
column. They are found by a hash of each row, and their few row ids are sent to
the scan, so the full-width rows of all other lines are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.operators.lines import BROADCAST_IDS, LANDING_COLUMNS
from kirana.session import materialize


def lines_with_versions(store_lines: DataFrame, compared: list[str]) -> DataFrame:
    """``row_id`` and first landing of the lines whose rows are not all equal in the ``compared`` columns."""
    # The hash passes over NULLs, so where they are is hashed too.
    values = F.xxhash64(*compared, *[F.col(c).isNull() for c in compared]).alias("_values")
    versions = store_lines.select("row_id", "loaded_at", values).groupBy("row_id")
    versions = versions.agg(F.min("loaded_at").alias("_first_at"), F.min("_values").alias("_least"), F.max("_values").alias("_most"))
    return versions.where("_least < _most").select("row_id", "_first_at")


def changed_redeliveries(store_lines: DataFrame) -> DataFrame:
    """The landed rows that differ from the earliest delivery of their
    ``row_id``, with the names of the ``changed_columns`` and the ``original``
    values.

    NULLs are equal to each other; the landing columns are not compared. A
    changed row that landed twice appears twice.
    """
    compared = [c for c in store_lines.columns if c != "row_id" and c not in LANDING_COLUMNS]
    repeated = materialize(lines_with_versions(store_lines, compared))
    if repeated.count() <= BROADCAST_IDS:
        repeated = F.broadcast(repeated)
    landed = materialize(store_lines.join(repeated, "row_id"))
    originals = landed.where("loaded_at = _first_at").groupBy("row_id")
    originals = originals.agg(F.first(F.struct(*compared, *LANDING_COLUMNS)).alias("original"))
    later = landed.where("loaded_at > _first_at").join(originals, "row_id")
    changes = [F.when(~F.col(c).eqNullSafe(F.col(f"original.{c}")), F.lit(c)) for c in compared]
    changed = later.withColumn("changed_columns", F.array_compact(F.array(*changes)))
    return changed.where(F.size("changed_columns") > 0).select(*store_lines.columns, "changed_columns", "original")


def file_audit(store_lines: DataFrame, changed: DataFrame) -> DataFrame:
    """Delivered rows, delivered lines, new lines and changed lines of each
    landing file; ``changed`` comes from :func:`changed_redeliveries`."""
    delivered = store_lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("delivered_rows"), F.count_distinct("row_id").alias("delivered_lines")
    )
    first_file = F.min_by("source_file", "loaded_at").alias("source_file")
    new = store_lines.groupBy("row_id").agg(first_file).groupBy("source_file").agg(F.count(F.lit(1)).alias("new_lines"))
    differing = changed.groupBy("source_file").agg(F.count_distinct("row_id").alias("changed_lines"))
    return (
        delivered.join(new, "source_file", "left")
        .join(differing, "source_file", "left")
        .select(
            "source_file",
            "delivered_rows",
            "delivered_lines",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("new_lines", "changed_lines")],
        )
    )
