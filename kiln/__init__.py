"""kiln: log, table and message-stream analytics written on Spark's DataFrame,
SQL and Structured Streaming APIs.

Every job is a function from DataFrames (or a folder of Parquet tables) to a
DataFrame, so Catalyst sees the whole plan: filters reach the scan, columns are
pruned, aggregations combine map-side and joins pick their strategy at run time.
"""

__version__ = "0.1.0"
