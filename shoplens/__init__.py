"""Retail analytics and data-quality operators on Apache Spark.

Operators are plain functions from DataFrames to DataFrames. Table-level
jobs in :mod:`shoplens.plans` read raw landing tables from a directory and
compose the operators; :mod:`shoplens.streaming` holds the Structured
Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
