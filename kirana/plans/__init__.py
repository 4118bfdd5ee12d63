"""The named jobs, each a function of ``(spark, folder)``: sales and
customer reports (``sales``), catalog cleaning and profiling (``catalog``),
table loads, rebuilds and quality reports (``tables``) and export ingest
(``exports``)."""
