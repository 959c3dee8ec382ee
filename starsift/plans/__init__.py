"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

A query passes the directory's tables to the library's jobs and returns one DataFrame. The input is
read-only: all writes go to a new directory under `spark.checkpoint.dir`. The `.sql` file next to a
query is its DuckDB reference implementation, and the tests compare the two results.
"""
