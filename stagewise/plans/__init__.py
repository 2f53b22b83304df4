"""Predefined queries over a directory of input tables.

Every public function in these modules takes a SparkSession and that directory, and returns a DataFrame. Those
that write tables or exports also take an ``out_dir``, which defaults to a new directory in shared scratch
space. Each module has a matching ``_sql`` module with the equivalent DuckDB reference queries for the tests.
"""
