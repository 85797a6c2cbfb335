"""End-to-end jobs. Each job takes a SparkSession and the folder holding the
input tables (`<folder>/<table>.parquet`) and returns its result DataFrame.
SQL constants beside a job state the same result for DuckDB over the same
tables; the tests compare the two."""
