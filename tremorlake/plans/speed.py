"""Speed layer jobs over the event topic table: the stream source, decoding, the split into
usable and skipped records, the running counters and their counter table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake import workspace
from tremorlake.operators import activity, alerts
from tremorlake.operators import counters as counter_ops
from tremorlake.operators.serving import speed_cells_to_rows
from tremorlake.schemas import COUNTER_COLUMNS, MESSAGE_SCHEMA
from tremorlake.sources.tables import MESSAGES, SERVING_SNAPSHOT, STORE_CELLS, read_table, table_path
from tremorlake.sources.topic import topic_stream
from tremorlake.streaming.speed_layer import catch_up
from tremorlake.streaming.totals import delivered


def messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic table read as a stream from its earliest message."""
    return topic_stream(spark, table_path(data_dir, MESSAGES), MESSAGE_SCHEMA)


def live_counter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counter table as the speed layer holds it once caught up with the topic table,
    counted in one batch pass over the same messages."""
    return counter_ops.live_counters(read_table(spark, data_dir, MESSAGES))


def run_speed_layer(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Run the live layer over the topic table until it has caught up; return the counters."""
    table = table or workspace.fresh_dir(spark, "speed-table")
    return catch_up(spark, messages_stream(spark, data_dir), table)


def speed_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic, skip bad records and keep per-key counters, restartably."""
    return run_speed_layer(spark, data_dir)


def stream_counter_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored counter table read back after the stream's last micro-batch."""
    return run_speed_layer(spark, data_dir)


def stream_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of valid live events per region_year."""
    return run_speed_layer(spark, data_dir).select("region_year", "num_quakes")


def stream_strong_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of valid live events of magnitude 5.0 or more per region_year."""
    return run_speed_layer(spark, data_dir).select("region_year", "num_strong_quakes")


def speed_counter_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's counts added onto the counters already stored in the key-value export."""
    stored = speed_cells_to_rows(read_table(spark, data_dir, STORE_CELLS))
    return counter_ops.add_counters(stored.select(*COUNTER_COLUMNS), run_speed_layer(spark, data_dir))


def event_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the topic delivered once by the stream source, columns unchanged."""
    return delivered(messages_stream(spark, data_dir), workspace.fresh_dir(spark, "topic-copy"))


def decode_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's JSON text parsed into region, year and magnitude."""
    return counter_ops.decode_messages(read_table(spark, data_dir, MESSAGES))


def stream_skip_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoded stream split into usable events and skipped records, in a folder each.

    Returns both read back together, one row per message.
    """
    decoded = counter_ops.split_messages(messages_stream(spark, data_dir), keep=("msg_id",))
    return delivered(decoded, workspace.fresh_dir(spark, "split-stream"), partition_by=["accepted"])


def speed_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counter table reduced to one row per key: the totals that readers see."""
    return run_speed_layer(spark, data_dir)


def record_quake_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert for every live quake stronger than any on record for its region, each delivered once."""
    records = workspace.written(alerts.region_records(read_table(spark, data_dir, SERVING_SNAPSHOT)), "records")
    return delivered(alerts.record_alerts(messages_stream(spark, data_dir), records), workspace.fresh_dir(spark, "alerts"))


def live_activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's live quakes by the hour. Messages are delivered marked, late ones to a folder of their own."""
    marked = delivered(activity.marked_messages(messages_stream(spark, data_dir)), workspace.fresh_dir(spark, "activity"), partition_by=["late"])
    return activity.hourly_activity(marked)
