"""Ingest jobs over posted submissions: validation, number coercion, JSON messages, publishing
to the topic, and the counters the accepted submissions would produce."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake import workspace
from tremorlake.operators import lookup
from tremorlake.operators import submissions as subs
from tremorlake.plans.speed import messages_stream
from tremorlake.sources import stored
from tremorlake.sources.tables import REQUESTS, SERVING_SNAPSHOT, SUBMISSIONS, read_table
from tremorlake.sources.topic import TOPIC_FILE_SCHEMA, kafka_stream, publish_messages, publish_to_kafka, read_published, topic_stream
from tremorlake.streaming.speed_layer import catch_up


def _submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SUBMISSIONS)


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each posted report accepted or rejected, with the values read and the failing field."""
    return subs.validate_submissions(_submissions(spark, data_dir))


def coerce_submission_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading integer of each report's year and the leading number of its magnitude."""
    return subs.coerce_submission_numbers(_submissions(spark, data_dir))


def encode_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One three-member JSON event message per accepted report."""
    return subs.encode_events_json(validate_submissions(spark, data_dir))


def submission_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live counters the accepted reports alone would produce, per region_year."""
    return subs.submission_counts(validate_submissions(spark, data_dir))


@dataclass(frozen=True)
class Broker:
    """A Kafka topic: where accepted reports go, and the live layer reads from, in production."""

    bootstrap_servers: str
    topic: str
    options: dict[str, str] = field(default_factory=dict)

    @classmethod
    def configured(cls, spark: SparkSession) -> Broker | None:
        """The broker that the session names in ``spark.tremorlake.kafka.*`` settings: ``bootstrap.servers``,
        ``topic``, and any others as options of the connector. None where it names none."""
        prefix = "spark.tremorlake.kafka."
        found = {k.removeprefix(prefix): v for k, v in spark.sparkContext.getConf().getAll() if k.startswith(prefix)}
        servers = found.pop("bootstrap.servers", None)
        return cls(servers, found.pop("topic", "earthquake_events"), found) if servers else None


def ingest(submissions: DataFrame, topic_dir: str, outcome_root: str, broker: Broker | None = None) -> tuple[DataFrame, str]:
    """Validate submissions, store each verdict, and append the accepted messages to the topic: that
    of ``broker`` if given, else a stored one.

    The verdicts are written once, as a committed version under ``outcome_root``, which cuts
    the lineage: the topic append and the returned table both read that written table rather
    than validating twice. The messages are published under the verdict version's name, so a
    run repeated after a failure reuses the committed verdicts and adds no message twice.
    Returns the verdict table and the id of the run's messages on the topic.
    """
    spark = submissions.sparkSession
    latest = stored.latest_version(spark, outcome_root)
    if latest is None:
        folder = stored.write_version(subs.ingest_outcome(subs.validate_submissions(submissions)), outcome_root)
    else:
        folder = latest[1]
    outcome = spark.read.parquet(folder)
    publish_id = folder.rstrip("/").rsplit("/", 1)[-1]
    accepted = outcome.where(F.col("accepted")).select("value")
    if broker is None:
        publish_messages(accepted, topic_dir, publish_id)
    else:
        publish_to_kafka(accepted, broker.bootstrap_servers, broker.topic, broker.options, publish_id)
    return outcome, publish_id


def submission_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submission's verdict and, for accepted ones, the message appended to the topic."""
    out = workspace.fresh_dir(spark, "ingest")
    outcome, _ = ingest(_submissions(spark, data_dir), f"{out}/topic", f"{out}/outcome")
    return outcome


def report_with_submissions(submissions: DataFrame, messages: DataFrame, serving: DataFrame, requests: DataFrame,
                            work_dir: str, broker: Broker | None = None) -> DataFrame:
    """Publish posted reports, count them with the live events, and answer lookups that include them.

    ``messages`` is the stream of events that the topic holds from elsewhere. Verdicts, published messages and counters
    are kept under ``work_dir``. If a run breaks off, repeating it with the same folder goes on from
    there: each accepted report is published and counted once.
    """
    spark = submissions.sparkSession
    topic = f"{work_dir}/topic"
    ingest(submissions, topic, f"{work_dir}/outcome", broker)
    live = messages.select("value")
    if broker is None:  # a broker's topic already holds both
        live = live.unionByName(topic_stream(spark, topic, TOPIC_FILE_SCHEMA).select("value"))
    counters = catch_up(spark, live, f"{work_dir}/speed-table")
    return lookup.format_report(lookup.merge_views(requests, serving, counters))


def submission_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lookup request answered from the serving table, the live topic and the posted reports."""
    broker = Broker.configured(spark)
    messages = (messages_stream(spark, data_dir) if broker is None
                else kafka_stream(spark, broker.bootstrap_servers, broker.topic, broker.options))
    return report_with_submissions(_submissions(spark, data_dir), messages, read_table(spark, data_dir, SERVING_SNAPSHOT),
                                   read_table(spark, data_dir, REQUESTS), workspace.fresh_dir(spark, "submission-report"), broker)


def event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages one ingest run appended to the topic, read back from it."""
    out = workspace.fresh_dir(spark, "publish")
    topic = f"{out}/topic"
    publish_id = publish_messages(encode_events_json(spark, data_dir).select("value"), topic)
    return read_published(spark, topic, publish_id)
