"""Batch jobs. Each takes a SparkSession and a data directory and returns its result as a DataFrame.

Jobs that write files also accept ``output_dir``, which defaults to a new scratch directory. Each job module has a
matching ``*_sql`` module of equivalent DuckDB queries, which the tests use as a reference implementation.
"""
