"""Reading and writing: raw tables (``tables``), CSV files (``csv``), CSV
exports kept line by line (``exports``) and named tables (``warehouse``)."""
