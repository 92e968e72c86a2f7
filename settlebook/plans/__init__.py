"""The platform's jobs and reports, with one package per domain.

Each package's modules operate on DataFrames and stored tables. Its `queries` module exposes them as
functions of `(spark, data_dir)` that read a directory of input tables and build any stored tables
they need in a scratch warehouse. Its `sql` directory contains equivalent DuckDB queries, which the
tests use as reference implementations.
"""
