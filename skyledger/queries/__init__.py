"""Entry points for every job and report, each callable as `query(spark, data_dir)`.

`data_dir` contains the tables listed in `skyledger.sources.inputs` and is treated as read-only.
Queries that write tables use a scratch warehouse and return the data written there.

The `_sql` modules define equivalent DuckDB queries that the tests use as a reference.
"""
