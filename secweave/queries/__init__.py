"""Predefined jobs: each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

They call the library's functions with the standard table names and a fixed business date. Jobs that
publish tables write to a new directory under `spark.checkpoint.dir` and return the data read back.
The `sql` directory holds equivalent plain SQL queries, which the tests use as a reference.
"""
