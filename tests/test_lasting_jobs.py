"""Jobs that build on what earlier runs left: alerts, the recurring refresh, and reports that
include posted submissions."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.brute import decode
from tremorlake.operators.alerts import record_alerts, region_records
from tremorlake.operators.counters import live_counters
from tremorlake.operators.lookup import merged_all_keys
from tremorlake.operators.stats import region_year_stats
from tremorlake.plans import ingest, lookup, speed
from tremorlake.plans.refresh import recurring_refresh
from tremorlake.schemas import MESSAGE_SCHEMA
from tremorlake.sources.tables import table_path
from tremorlake.sources.topic import publish_messages, topic_stream
from tremorlake.streaming.totals import delivered


def beaten(data_dir):
    """Alerts worked out message by message."""
    records = {}
    for row in pq.read_table(f"{data_dir}/serving_snapshot.parquet").to_pylist():
        region = row["region"] or (row["region_year"].rpartition("_")[0] if "_" in row["region_year"] else row["region_year"])
        if row["max_mag"] is not None:
            records[region] = max(records.get(region, -math.inf), math.inf if math.isnan(row["max_mag"]) else row["max_mag"])
    out = set()
    for row in pq.read_table(f"{data_dir}/quake_messages.parquet").to_pylist():
        region, year, mag = decode(row["value"])
        if None not in (region, year, mag) and mag > records.get(region, math.inf):
            out.add((row["msg_id"], region, year, mag, records[region]))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_equal_a_search_message_by_message(spark, data_root, scale):
    got = [tuple(r) for r in speed.record_quake_alerts(spark, f"{data_root}/{scale}").collect()]
    assert len(got) == len(set(got)) > 0 and set(got) == beaten(f"{data_root}/{scale}")


def halves(spark, data_dir):
    messages = spark.read.parquet(f"{data_dir}/quake_messages.parquet")
    return messages.where("msg_offset % 2 = 0"), messages.where("msg_offset % 2 = 1")


def test_alerts_after_a_restart_equal_one_run(spark, sf01, scratch):
    records = region_records(spark.read.parquet(f"{sf01}/serving_snapshot.parquet"))
    topic = f"{scratch}/topic"
    for part in halves(spark, sf01):
        part.write.mode("append").parquet(topic)
        found = delivered(record_alerts(topic_stream(spark, topic, MESSAGE_SCHEMA), records), f"{scratch}/alerts")
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == beaten(sf01)


def figures(df, columns):
    return {r.region_year: tuple(r[c] if r[c] == r[c] else "NaN" for c in columns) for r in df.collect()}


def test_reports_include_each_submission_once_after_a_broken_publish(spark, sf01, scratch, monkeypatch):
    tables = {n: spark.read.parquet(table_path(sf01, n)) for n in ("quake_submissions", "serving_snapshot", "stats_requests")}
    stream = speed.messages_stream(spark, sf01)

    def half(messages, topic, publish_id):
        publish_messages(messages.where(F.pmod(F.hash("value"), F.lit(2)) == 0), topic, publish_id)
        raise ConnectionError("made up for the test")

    run = lambda: ingest.report_with_submissions(tables["quake_submissions"], stream, tables["serving_snapshot"], tables["stats_requests"], scratch)
    with monkeypatch.context() as broken, pytest.raises(ConnectionError):
        broken.setattr(ingest, "publish_messages", half)
        run()
    report = {r.request_id: r for r in run().collect()}
    assert run().exceptAll(spark.createDataFrame(list(report.values()), run().schema)).count() == 0
    added = {r.region_year: r for r in ingest.submission_counts(spark, sf01).collect()}
    keys = {r.request_id: r.region_year for r in lookup.validate_requests(spark, sf01).where("accepted").collect()}
    before = {r.request_id: r for r in lookup.format_report(spark, sf01).collect()}
    assert report.keys() == before.keys() == keys.keys() and any(keys[i] in added for i in keys)
    for i, row in report.items():
        more = added.get(keys[i])
        assert row.num_quakes == before[i].num_quakes + (more.num_quakes if more else 0)
        assert row.num_strong_quakes == before[i].num_strong_quakes + (more.num_strong_quakes if more else 0)
        assert row[1:3] == before[i][1:3] and row[5:] == before[i][5:]
