"""Runnable jobs composed of sources, operators and sinks.

Every job takes a SparkSession and the input directory, and returns a DataFrame. Jobs that write
tables also take ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module provides DuckDB reference queries for the corresponding jobs. Tests check that
both produce the same results.
"""
