"""Batch jobs.

Each job takes a SparkSession and the input data directory and returns a DataFrame. Jobs that write
output also take ``output_dir``. The ``*_sql`` module next to each job module contains equivalent
DuckDB queries, which the tests use as the reference for expected results.
"""
