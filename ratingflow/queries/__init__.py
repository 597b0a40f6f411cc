"""Predefined queries over a data directory containing the input tables as ``<name>.parquet``.

Each takes ``(spark, data_dir)`` and returns one DataFrame. The data directory is read-only: queries that
run a job redirect its writes to scratch space. Queries that can be expressed in SQL are followed by an
equivalent ``*_SQL`` constant in DuckDB's dialect, and the tests compare the two results.
"""
