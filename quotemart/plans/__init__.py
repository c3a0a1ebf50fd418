"""Named queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` holds the input tables and is read-only. Queries that run a write job publish to a
new scratch directory and return the job's stored output. Each module has a ``<module>_sql``
counterpart with equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
