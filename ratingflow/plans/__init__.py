"""Batch jobs. Each takes a session and paths, does its writes, and returns its results by name.

The returned DataFrames are lazy, so a report that nobody reads costs nothing. Unless a job says
otherwise, it can be stopped at any point and run again.
"""

from pyspark.sql import DataFrame

Results = dict[str, DataFrame]
