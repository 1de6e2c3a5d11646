"""Predefined jobs over the tables in :mod:`shardfit.sources.tables`.

A job is a function that takes ``(spark, data_dir)``, runs the library's operators with specific tables and settings,
and returns a DataFrame. Jobs that write tables also take an ``output`` directory, which defaults to a new one under
the shared directory. The ``sql`` directory holds DuckDB reference queries for many jobs; the tests compare job
results against them.
"""
