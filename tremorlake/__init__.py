"""tremorlake: a Lambda-architecture analytics engine for earthquake catalogs, built on Spark.

The batch layer cleans raw catalog exports and aggregates them per region and year; the serving
layer publishes that view under a composite key; the speed layer keeps running counters over a
stream of submitted events; the query layer merges both views to answer lookups in bulk.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's built-in
expressions, so Catalyst can prune columns, push filters to the scan and plan partial
aggregation before each shuffle.
"""

__version__ = "0.1.0"
