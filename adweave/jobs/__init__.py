"""Ready-to-run queries over a folder of feed tables.

Each function takes a ``SparkSession`` and the folder holding the
``ad_impressions``, ``conversions`` and ``bid_requests`` Parquet tables,
sets the session zone to UTC and returns the query's DataFrame.
"""
