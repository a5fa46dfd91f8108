"""quayside: Spark-native ingestion and analytics for social posts and retail orders.

Landed post and order files are parsed, checked, staged to Parquet and
served; order, customer and post tables are priced, reconciled, aggregated
and mined.  Every job is a DataFrame plan over tables passed in by path, so
the same code runs on a laptop session and on a large cluster.
"""

__version__ = "0.1.0"
