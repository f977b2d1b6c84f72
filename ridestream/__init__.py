"""Spark-native processing of ride-hailing event feeds.

GPS and trip lifecycle events arrive as JSON records on two topics. This
package parses them against fixed schemas, validates and deduplicates them,
archives them (relational tables, Parquet lakes, idempotent merge tables),
raises risk alerts (random sample, repeatable hash sample, or geofences), and
derives trip, driver, zone and feed-quality analytics. Every transform is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same code runs on batch tables and on Structured Streaming queries.
"""

__version__ = "0.1.0"
