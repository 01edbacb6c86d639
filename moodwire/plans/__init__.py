"""Named queries over a directory of input tables.

A query is a function that takes `(spark, data_dir)` and returns a DataFrame. Queries that run a job
give it a new directory in the session's scratch space and return the output written there; the CLI
runs the same jobs against persistent directories.

The `*_sql` modules reimplement many of the queries in plain DuckDB SQL as an executable
specification. That SQL is only run by tests.
"""
