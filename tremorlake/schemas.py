"""Fixed schemas of every table the engine reads or writes.

Schemas are declared, never inferred: the raw catalog is schema-on-read text, and the other
tables carry a convention shared by their writers and readers.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 columns of a catalog export line, in the feed's column order.
CATALOG_COLUMNS = [
    "event_time", "latitude", "longitude", "depth", "mag", "mag_type", "nst", "gap", "dmin",
    "rms", "net", "id", "updated", "place", "event_type", "horizontal_error", "depth_error",
    "mag_error", "mag_nst", "status", "location_source", "mag_source",
]

# Text header line that the catalog feed writes at the top of each export file.
CATALOG_HEADER_TIME = "time"

CATALOG_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CATALOG_COLUMNS])

ENRICHED_SCHEMA = T.StructType([
    T.StructField("event_time", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("mag", T.DoubleType()),
    T.StructField("region", T.StringType()),
])

VIEW_COLUMNS = ["region", "year", "num_quakes", "avg_mag", "max_mag", "num_strong_quakes"]
VIEW_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("num_quakes", T.LongType()),
    T.StructField("avg_mag", T.DoubleType()),
    T.StructField("max_mag", T.DoubleType()),
    T.StructField("num_strong_quakes", T.LongType()),
])

SERVING_COLUMNS = ["region_year"] + VIEW_COLUMNS
SERVING_SCHEMA = T.StructType([T.StructField("region_year", T.StringType())] + VIEW_SCHEMA.fields)

CELL_COLUMNS = ["row_key", "column_name", "value"]
CELL_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("value", T.BinaryType()),
])
VERSIONED_CELL_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    *CELL_SCHEMA.fields,
    T.StructField("version_ts", T.TimestampType()),
])

# Column family and qualifiers of the key-value tables; the batch view table holds all six
# cells, the live counter table only the two counters.
CELL_FAMILY = "q"
BATCH_TABLE = "eq_stats"
SPEED_TABLE = "eq_speed"
TEXT_CELLS = ["region", "year"]
LONG_CELLS = ["num_quakes", "num_strong_quakes"]
DOUBLE_CELLS = ["avg_mag", "max_mag"]

SUBMISSION_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("magnitude", T.StringType()),
])

EVENT_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("magnitude", T.DoubleType()),
])

# One message of the event topic, as a topic export or a file-backed topic holds it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

COUNTER_COLUMNS = ["region_year", "num_quakes", "num_strong_quakes"]
COUNTER_SCHEMA = T.StructType([
    T.StructField("region_year", T.StringType()),
    T.StructField("num_quakes", T.LongType()),
    T.StructField("num_strong_quakes", T.LongType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("year", T.StringType()),
])

REPORT_COLUMNS = ["request_id", "region", "year", "num_quakes", "num_strong_quakes", "avg_mag", "max_mag"]

# Magnitude at or above which a quake counts as strong.
STRONG_THRESHOLD = 5.0
