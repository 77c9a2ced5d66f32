"""Batch jobs: each reads tables from a data directory, applies operators and returns a DataFrame.

Jobs that publish results take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules contain equivalent DuckDB queries, which the tests use as an independent reference.
"""
