"""Event-time analytics for an online shop, built on Spark DataFrames.

The package turns raw shop feeds (clickstream, web-server log, ad clicks,
order events, payment receipts, app-marketing events) into the reports a
shop's data team watches: trending items and pages over sliding windows,
page views and unique visitors, marketing-channel counts, ad-click fraud
caps, order payment timeouts and payment reconciliation.

Layout:

* ``sources``   raw table readers, declared schemas, ingestion and sinks
* ``functions`` column expressions (event time, string hash, log parsing)
* ``operators`` reusable DataFrame operators (windowed counts, top-N,
  skew-split ordinals, as-of lookups, interval matching, arrival order)
* ``plans``     the named analyses, each a DataFrame function plus a
  ``*_query(spark, data_dir)`` entry that reads the raw tables
* ``streaming`` the same analyses as Structured Streaming jobs
"""

__version__ = "0.1.0"
