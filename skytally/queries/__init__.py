"""Predefined queries over a dataset directory (see ``skytally.sources.dataset``).

Each query takes a SparkSession and the dataset directory and returns a DataFrame. Queries that write tables
use a new directory under ``spark.checkpoint.dir`` and never modify the dataset.

Queries that can be expressed in SQL have a companion ``<NAME>_SQL`` constant: an independent DuckDB
reference implementation that reads the input tables directly. The tests compare the two results.
"""
