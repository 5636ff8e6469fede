"""Structured Streaming jobs.

Each job stores its checkpoint alongside its tables and tags every write with the micro-batch ID, so it
can be safely stopped and restarted at any point. As in ``jobs``, a function taking ``(spark, data_dir)``
runs the job over the source tables and a ``*_SQL`` constant defines the expected result.
"""
