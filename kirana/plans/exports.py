"""Ingest jobs for the raw CSV export files kept line by line.

Catalog exports are UTF-8 with the listing columns; store exports are
Latin-1 with the store-line columns. Both are parsed by
:func:`kirana.sources.exports.parse_export`, which rebuilds records that
span lines, splits quoted fields, turns missing-value tokens into NULL and
infers the column types over all files of the encoding.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.sources.exports import audit_records, parse_export
from kirana.sources.tables import export_lines
from kirana.sources.warehouse import replace_table

log = logging.getLogger(__name__)


def ingest(spark: SparkSession, folder: str, encoding: str) -> DataFrame:
    """Typed records of the export files with ``encoding``; records with a
    wrong field count are counted in the log and excluded."""
    parsed = parse_export(export_lines(spark, folder), encoding)
    rejected = parsed.rejected.count()
    if rejected:
        log.warning("%d %s export records set aside for a wrong field count or broken quoting", rejected, encoding)
    return parsed.records


def catalog_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The UTF-8 catalog exports as a typed listing table."""
    return ingest(spark, folder, "utf-8")


def store_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The Latin-1 store exports as a typed order-line table (export column
    names such as ``Order ID`` are kept)."""
    return ingest(spark, folder, "latin-1")


def export_record_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Account for every record of every export file: how many are good, have too
    few or too many fields, or an unclosed quote. Those that are not good are listed
    in the table ``export_quarantine`` with their first line's number and the reason."""
    # Commas and quotes are the same bytes in every encoding the files use.
    text = F.decode("raw", "ISO-8859-1").alias("text")
    counts, rejected = audit_records(export_lines(spark, folder).select("export_id", "line_no", text))
    replace_table(rejected, "export_quarantine")
    return counts
