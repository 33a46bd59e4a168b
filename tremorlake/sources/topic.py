"""The event topic: unkeyed JSON messages, one per accepted submission.

In production the topic is a Kafka topic, read and written through Spark's Kafka source and
sink. The same code also runs over a file-backed topic: a folder of Parquet files where each
publish appends new files, which Structured Streaming's file source then picks up in arrival
order. Either way the rest of the engine sees only the message text in a ``value`` column.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.schemas import MESSAGE_SCHEMA
from tremorlake.sources import fs

# Columns of a file-backed topic written by ``publish_messages``.
TOPIC_FILE_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("publish_id", T.StringType()),
])


def publish_messages(messages: DataFrame, topic_dir: str, publish_id: str | None = None) -> str:
    """Append one message per row of ``messages`` (a ``value`` column) to a file topic.

    Messages already on the topic stay. Returns the id under which this run's messages were
    written, so they can be read back apart from earlier ones. A caller that names the run
    with a stable ``publish_id`` (say, the submission batch it publishes) can repeat the call
    after a failure: only messages that the run hasn't put on the topic yet are added, equal
    ones as often as they are missing.
    """
    spark = messages.sparkSession
    run = publish_id or uuid.uuid4().hex
    rows = messages.select(F.col("value").cast("string").alias("value"))
    if publish_id is not None and fs.exists(spark, topic_dir):
        rows = rows.exceptAll(read_published(spark, topic_dir, publish_id))
    rows = rows.select("value", F.current_timestamp().alias("published_at"), F.lit(run).alias("publish_id"))
    rows.write.mode("append").parquet(topic_dir)
    return run


def read_published(spark: SparkSession, topic_dir: str, publish_id: str) -> DataFrame:
    """The messages one publish run appended to a file topic (filter pushed to the scan)."""
    return (spark.read.schema(TOPIC_FILE_SCHEMA).parquet(topic_dir)
            .where(F.col("publish_id") == F.lit(publish_id)).select("value"))


PUBLISH_HEADER = "publish_id"


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str,
                     options: dict[str, str] | None = None, publish_id: str | None = None) -> None:
    """Append one unkeyed message per row to a Kafka topic (needs the Kafka connector jar).

    With a ``publish_id``, messages carry it as a header, and a publish that broke off can be repeated: what the
    topic already holds under that id isn't sent again.
    """
    spark = messages.sparkSession
    settings = {**(options or {}), "kafka.bootstrap.servers": bootstrap_servers}
    rows = messages.select(F.col("value").cast("string").alias("value"))
    if publish_id is not None:
        marker = F.array(F.struct(F.lit(PUBLISH_HEADER).alias("key"), F.lit(publish_id).cast("binary").alias("value")))
        sent = (spark.read.format("kafka").options(**settings, subscribe=topic, startingOffsets="earliest", includeHeaders="true").load()
                .where(F.col("headers") == marker).select(F.col("value").cast("string").alias("value")))
        rows = rows.exceptAll(sent).withColumn("headers", marker)
    rows.write.format("kafka").options(**settings, topic=topic, includeHeaders=str(publish_id is not None).lower()).save()


def _stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for a single file as well as a folder.

    The file source treats a plain path as a folder; a one-character glob class on the last
    character makes it match exactly that one file instead.
    """
    if fs.is_file(spark, path) and not any(ch in path for ch in "*?[]{}"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


# Default bounds on one micro-batch, so catching up on a long backlog runs as a series of
# batches that fit in executor memory instead of one batch holding the whole backlog.
MAX_FILES_PER_TRIGGER = 1000
MAX_OFFSETS_PER_TRIGGER = 10_000_000


def topic_stream(spark: SparkSession, path: str, schema: T.StructType = MESSAGE_SCHEMA,
                 max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Stream every message of a file-backed topic from the earliest file onwards, at most
    ``max_files_per_trigger`` new files per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_path(spark, path))


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 options: dict[str, str] | None = None,
                 max_offsets_per_trigger: int | None = MAX_OFFSETS_PER_TRIGGER,
                 min_partitions: int | None = None) -> DataFrame:
    """Stream a Kafka topic from its earliest retained offset, as the message columns.

    ``max_offsets_per_trigger`` caps how many messages one micro-batch takes, so a backlog is
    worked off in batches that fit in memory; ``min_partitions`` splits the offset ranges of a
    topic with few partitions over more tasks. ``options`` pass through to the consumer, for
    example ``kafka.security.protocol`` and ``kafka.sasl.mechanism`` for an authenticated
    cluster.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", "earliest")
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(F.lit(None).cast("bigint").alias("msg_id"),
                      F.col("partition").alias("topic_partition"),
                      F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("published_at"),
                      F.col("value").cast("string").alias("value"))
