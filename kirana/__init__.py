"""kirana: retail data cleaning and reporting on Apache Spark.

The library turns raw retail tables (landed store order lines, scraped
catalog listings and raw CSV export files) into clean tables and reports.
Every job takes and returns Spark DataFrames and is written with built-in
Spark SQL expressions, so Catalyst can push filters and projections into the
Parquet scans and whole-stage codegen keeps the work in the JVM.

Layout:

- ``kirana.sources``: reading the raw tables and CSV exports, writing CSV
  folders and replacing named tables.
- ``kirana.functions``: column expressions (exact money, price parsing,
  month keys).
- ``kirana.operators``: DataFrame-to-DataFrame building blocks (order-line
  collapse, totals, skew-safe ranking and numbering, cleaning, profiling).
- ``kirana.plans``: the named jobs, each a function of ``(spark, folder)``
  that reads the tables in ``folder`` and returns the result DataFrame.
- ``kirana.streaming``: Structured Streaming versions of the ingest and the
  running totals.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
