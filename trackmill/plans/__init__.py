"""Batch jobs, organized by domain.

Each job takes DataFrames and, if it writes data, an output location. It is defined alongside a named query that runs
it on a directory of stored tables and, where SQL can express the result, a DuckDB reference query used by the tests.
If ``output`` is omitted, a named query writes to a new directory under ``spark.checkpoint.dir``.
"""
