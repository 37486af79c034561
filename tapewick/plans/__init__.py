"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Additional parameters are keyword-only, with defaults from `plans.defaults`. Queries that persist data
never write to the data directory: they use `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. The `..._sql` modules contain equivalent DuckDB SQL queries, which the tests
use as reference implementations.
"""
