"""End-to-end jobs.

Every job takes a Spark session and the folder holding the raw tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Where a job's result
can be stated in SQL, the module keeps that SQL beside it as a constant named
for what it computes; it runs on DuckDB over the same tables (registered as
views under their table names) and the tests compare the two.
"""
