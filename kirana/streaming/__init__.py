"""Structured Streaming jobs: exactly-once ingest of landed store lines
(``ingest``) and running totals kept current from the ingested table
(``totals``)."""
