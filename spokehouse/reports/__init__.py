"""Read-only reports. Each takes a SparkSession and the source data directory and returns a DataFrame.

The ``*_SQL`` constant after a report is the equivalent DuckDB query for the default parameters.
The tests compare the two results.
"""
