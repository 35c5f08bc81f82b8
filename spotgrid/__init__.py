"""spotgrid: day-ahead power price ingest and market analytics on Apache Spark.

The library turns sparse XML price publications into regular interval series,
resolves overlapping revisions, merges them idempotently into a date-partitioned
history table (as a batch backfill or an incremental stream), and computes
market analyses -- hourly and day-type profiles, cross-zone spreads and
decoupling, trends, volatility and outliers -- as composable DataFrame
operators.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
