"""Predefined batch jobs that run on a directory of passenger tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data also take
``output``, the root of the workspace to write to; if omitted, they use a new temporary workspace.
Each ``*_sql`` module holds the DuckDB reference queries used to test the matching job module.
"""
