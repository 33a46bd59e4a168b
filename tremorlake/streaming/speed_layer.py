"""The speed layer job: consume the event topic and keep the live counter table current.

A stateful aggregate counts each key's events and strong events; records that can't be decoded count
nowhere and never stop the stream. Source offsets and counts live in the checkpoint beside the table, so a
stopped job resumes where it left off and counts every message once.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tremorlake.operators.counters import count_by_key, split_messages
from tremorlake.schemas import COUNTER_SCHEMA, STRONG_THRESHOLD
from tremorlake.sources import fs
from tremorlake.streaming.totals import DEFAULT_TRIGGER, finished, read_totals, start_totals


def start_speed_layer(messages: DataFrame, table: str, trigger: str | None = DEFAULT_TRIGGER,
                      threshold: float = STRONG_THRESHOLD) -> StreamingQuery:
    """Start the live layer over a streaming DataFrame of topic messages.

    A micro-batch runs every ``trigger``; without one the layer works off what the topic holds now and stops.
    The counter table stays readable (`read_counters`) the whole time.
    """
    return start_totals(count_by_key(split_messages(messages, keep=()), threshold), table, trigger)


def read_counters(spark: SparkSession, table: str) -> DataFrame:
    """The current counters per region_year; none before the first micro-batch."""
    return read_totals(spark, table, COUNTER_SCHEMA, ["region_year"])


def open_counters(spark: SparkSession, table: str) -> DataFrame:
    """The counters of a table that must exist; a location the speed layer never wrote to
    raises ``FileNotFoundError`` instead of reading as empty."""
    if not fs.exists(spark, table):
        raise FileNotFoundError(f"no live counter table at {table}")
    return read_counters(spark, table)


def catch_up(spark: SparkSession, messages: DataFrame, table: str, threshold: float = STRONG_THRESHOLD) -> DataFrame:
    """Bring the counter table up to the end of the topic, stop, and return its counters."""
    finished(start_speed_layer(messages, table, trigger=None, threshold=threshold))
    return read_counters(spark, table)


def stop_when_idle(query: StreamingQuery, timeout_seconds: float = 300.0) -> None:
    """Stop a running live layer between micro-batches, after it has processed what the topic
    held when called, so no batch is cut off half-way; the next start resumes from the
    checkpoint."""
    query.processAllAvailable()
    deadline = time.monotonic() + timeout_seconds
    while query.status.get("isTriggerActive") and time.monotonic() < deadline:
        time.sleep(0.1)
    query.stop()
