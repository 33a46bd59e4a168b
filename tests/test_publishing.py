"""Only committed attempts are read: a write that never committed is invisible."""

import contextlib

from tremorlake.schemas import SERVING_SCHEMA
from tremorlake.sources.stored import publish_version, read_latest


@contextlib.contextmanager
def _no_success_marker(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    key = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    old = conf.get(key)
    conf.set(key, "false")
    try:
        yield
    finally:
        conf.set(key, old or "true")


def test_uncommitted_version_is_not_read(spark, scratch):
    root = f"{scratch}/serving"
    # Serving rows made up for the test.
    v1 = spark.createDataFrame([("A_1", "A", "1", 1, 1.0, 1.0, 0)], SERVING_SCHEMA)
    publish_version(v1, root, SERVING_SCHEMA)
    half = spark.createDataFrame([("B_1", "B", "1", 9, 9.0, 9.0, 9)], SERVING_SCHEMA)
    with _no_success_marker(spark):
        half.write.parquet(f"{root}/v=00000002-halfdone")
    assert [r.region_year for r in read_latest(spark, root, SERVING_SCHEMA).collect()] == ["A_1"]
    v2 = publish_version(half, root, SERVING_SCHEMA)
    assert [r.region_year for r in v2.collect()] == ["B_1"]
    assert [r.region_year for r in read_latest(spark, root, SERVING_SCHEMA).collect()] == ["B_1"]


def test_versions_commit_even_when_markers_are_off_by_default(spark, scratch):
    root = f"{scratch}/serving"
    rows = spark.createDataFrame([("A_1", "A", "1", 1, 1.0, 1.0, 0)], SERVING_SCHEMA)
    with _no_success_marker(spark):
        publish_version(rows, root, SERVING_SCHEMA)
        assert read_latest(spark, root, SERVING_SCHEMA).count() == 1


def test_stream_batches_commit_even_when_markers_are_off_by_default(spark, sf01, scratch):
    from tremorlake.operators.counters import live_counters
    from tremorlake.schemas import MESSAGE_SCHEMA
    from tremorlake.sources.topic import topic_stream
    from tremorlake.streaming.speed_layer import catch_up
    with _no_success_marker(spark):
        got = catch_up(spark, topic_stream(spark, f"{sf01}/quake_messages.parquet", MESSAGE_SCHEMA), f"{scratch}/t")
        assert got.count() == live_counters(spark.read.parquet(f"{sf01}/quake_messages.parquet")).count()
