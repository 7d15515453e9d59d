"""Spark-native analytics for exchange market data.

The package turns raw exchange feeds (trades, one-minute candles and best
bid/ask quotes) into a partitioned Parquet lake, a deduplicated trade fact
table and one-minute bar tables, and answers dashboard and monitoring
queries on top of them.  Every transform is a ``DataFrame -> DataFrame``
function built from Spark column expressions, so the same code serves
batch backfills and Structured Streaming micro-batches.

Layout:

* ``functions`` -- column-expression helpers (strict time and id parsing,
  time buckets, JSON number rules).
* ``sources``   -- reading and writing the lake, broker records, the
  warehouse.
* ``operators`` -- the transforms: frame decoding, trade typing and
  deduplication, bars, quote analytics, versioned tables.
* ``plans``     -- whole jobs: dashboard queries, backfill, maintenance,
  monitoring reports, and one ``(spark, tables_dir)`` entry per job.
* ``streaming`` -- the live pipelines over broker topics.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
