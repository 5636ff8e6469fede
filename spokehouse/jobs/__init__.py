"""Batch jobs that write tables.

Each module defines a job parameterized by its inputs and output directory, plus a ``(spark, data_dir)``
entry point that runs it end to end on the source tables in a new working directory. The ``*_SQL``
constant is the DuckDB reference query for that entry point. The tests compare their results.
"""
