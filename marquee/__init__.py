"""marquee: batch and streaming analytics over movie ratings and shop orders on Spark.

Every analysis is a plain function from DataFrames to a DataFrame, composed of
built-in Spark expressions, so Catalyst prunes columns, pushes filters into the
Parquet scans and plans partial aggregation before every shuffle. Jobs in
``marquee.jobs`` bind the analyses to a folder of tables.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
