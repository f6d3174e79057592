"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a dataset directory as described in the README. Queries that write tables or models
use a new directory under ``spark.checkpoint.dir``; call the underlying job to choose the paths.
Each module has a ``<module>_sql`` counterpart with DuckDB reference SQL for its exact
(non-approximate) queries, used by the tests.
"""
