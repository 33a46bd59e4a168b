"""The live layer against a plain-Python reading of the same messages."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.brute import counters, decode
from tremorlake.operators.counters import live_counters, split_messages
from tremorlake.plans import speed
from tremorlake.schemas import MESSAGE_SCHEMA
from tremorlake.sources import fs
from tremorlake.sources.topic import topic_stream
from tremorlake.streaming.speed_layer import catch_up, read_counters, start_speed_layer, stop_when_idle


def _values(data_dir):
    return pq.read_table(f"{data_dir}/quake_messages.parquet", columns=["msg_id", "value"]).to_pylist()


def _as_dict(df):
    return {r["region_year"]: (r["num_quakes"], r["num_strong_quakes"]) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_python_json(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    expected = {r["msg_id"]: decode(r["value"]) for r in _values(data_dir)}
    got = {r["msg_id"]: (r["region"], r["year"], r["magnitude"])
           for r in speed.decode_events_json(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_counters_match_python_count(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    expected = counters(r["value"] for r in _values(data_dir))
    got = _as_dict(speed.stream_counter_sink(spark, data_dir))
    assert got == expected
    assert all(0 <= strong <= total for total, strong in got.values())
    assert _as_dict(speed.live_counter_rows(spark, data_dir)) == expected


def test_split_keeps_every_message_once(spark, sf01):
    split = speed.stream_skip_bad_records(spark, sf01)
    assert split.count() == split.select("msg_id").distinct().count() == 4000
    bad = split.where(~F.col("accepted"))
    assert bad.where(F.col("region").isNotNull() | F.col("year").isNotNull()).count() == 0
    assert split.where(F.col("accepted") & F.col("magnitude").isNull()).count() == 0
    assert {r.msg_id for r in bad.collect()} == {r["msg_id"] for r in _values(sf01) if None in decode(r["value"])}


def test_event_stream_source_delivers_each_message_once(spark, sf01):
    got = speed.event_stream_source(spark, sf01)
    original = spark.read.parquet(f"{sf01}/quake_messages.parquet")
    assert got.count() == original.count()
    assert got.exceptAll(original).count() == 0 and original.exceptAll(got).count() == 0


def _write_chunks(spark, messages, topic, chunks):
    ids = messages.select("msg_id").orderBy("msg_id").collect()
    bounds = [ids[i * len(ids) // chunks]["msg_id"] for i in range(chunks)] + [None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = messages.where(F.col("msg_id") >= lo)
        if hi is not None:
            part = part.where(F.col("msg_id") < hi)
        part.coalesce(1).write.mode("append").parquet(topic)


def test_counts_do_not_depend_on_micro_batches_or_restarts(spark, sf01, scratch):
    messages = spark.read.parquet(f"{sf01}/quake_messages.parquet")
    expected = _as_dict(live_counters(messages))
    topic, table = f"{scratch}/topic", f"{scratch}/table"
    _write_chunks(spark, messages, topic, 5)
    query_stream = topic_stream(spark, topic, MESSAGE_SCHEMA, max_files_per_trigger=1)
    catch_up(spark, query_stream, table)
    assert _as_dict(read_counters(spark, table)) == expected
    # A restart with nothing new changes nothing.
    catch_up(spark, topic_stream(spark, topic, MESSAGE_SCHEMA), table)
    assert _as_dict(read_counters(spark, table)) == expected


def test_stage_one_then_restart_equals_one_run(spark, sf01, scratch):
    messages = spark.read.parquet(f"{sf01}/quake_messages.parquet")
    expected = _as_dict(live_counters(messages))
    topic, table = f"{scratch}/topic", f"{scratch}/table"
    first = messages.where((F.col("msg_offset") % 3 == 0) | (F.col("topic_partition") == 0))
    first.write.mode("append").parquet(topic)
    catch_up(spark, topic_stream(spark, topic, MESSAGE_SCHEMA), table)
    messages.subtract(first).write.mode("append").parquet(topic)
    catch_up(spark, topic_stream(spark, topic, MESSAGE_SCHEMA), table)
    assert _as_dict(read_counters(spark, table)) == expected


def test_replayed_micro_batch_is_harmless(spark, sf01, scratch):
    messages = spark.read.parquet(f"{sf01}/quake_messages.parquet")
    topic, table = f"{scratch}/topic", f"{scratch}/table"
    _write_chunks(spark, messages, topic, 2)
    once = _as_dict(catch_up(spark, topic_stream(spark, topic, MESSAGE_SCHEMA, max_files_per_trigger=1), table))
    last = max(fs.list_files(spark, f"{table}/_checkpoint/commits"), key=lambda f: f.rsplit("/", 1)[-1])
    # Without the mark that its last micro-batch is done, the stream runs it again.
    fs.rename(spark, last, f"{scratch}/moved")
    assert _as_dict(catch_up(spark, topic_stream(spark, topic, MESSAGE_SCHEMA, max_files_per_trigger=1), table)) == once
    assert once == _as_dict(live_counters(messages))


def test_speed_layer_plan_has_no_python_evaluation(spark, sf01):
    plan = live_counters(spark.read.parquet(f"{sf01}/quake_messages.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_compaction_query_keeps_the_totals(spark, sf01):
    assert _as_dict(speed.speed_table_compaction(spark, sf01)) == _as_dict(speed.live_counter_rows(spark, sf01))


def test_running_job_stops_cleanly_and_resumes(spark, sf01, scratch):
    messages = spark.read.parquet(f"{sf01}/quake_messages.parquet")
    expected = _as_dict(live_counters(messages))
    topic, table = f"{scratch}/topic", f"{scratch}/table"
    _write_chunks(spark, messages, topic, 2)
    query = start_speed_layer(topic_stream(spark, topic, MESSAGE_SCHEMA, max_files_per_trigger=1),
                              table, trigger="1 second")
    stop_when_idle(query)
    assert not query.isActive
    assert _as_dict(read_counters(spark, table)) == expected
    catch_up(spark, topic_stream(spark, topic, MESSAGE_SCHEMA), table)
    assert _as_dict(read_counters(spark, table)) == expected


def test_reads_while_running_see_whole_batches(spark, sf01, scratch):
    import time
    messages = spark.read.parquet(f"{sf01}/quake_messages.parquet")
    topic, table = f"{scratch}/topic", f"{scratch}/table"
    ids = [r.msg_id for r in messages.select("msg_id").orderBy("msg_id").collect()]
    cuts = [ids[i * len(ids) // 4] for i in range(4)] + [ids[-1] + 1]
    prefix_totals = {0}
    running = 0
    for lo, hi in zip(cuts, cuts[1:]):
        chunk = messages.where((F.col("msg_id") >= lo) & (F.col("msg_id") < hi))
        chunk.coalesce(1).write.mode("append").parquet(topic)
        running += live_counters(chunk).agg(F.sum("num_quakes")).first()[0]
        prefix_totals.add(running)
    query = start_speed_layer(topic_stream(spark, topic, MESSAGE_SCHEMA, max_files_per_trigger=1), table,
                              trigger="1 second")
    seen = []
    try:
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline:
            total = read_counters(spark, table).agg(F.sum("num_quakes")).first()[0] or 0
            seen.append(total)
            if total == running:
                break
    finally:
        stop_when_idle(query)
    assert set(seen) <= prefix_totals
    assert seen == sorted(seen) and seen[-1] == running
