"""Submission validation, JSON messages and publishing, on made-up form posts."""

import json
import math

from pyspark.sql import functions as F

from tests.brute import decode
from tremorlake.operators.counters import live_counters
from tremorlake.operators.submissions import encode_events_json, submission_counts, validate_submissions
from tremorlake.plans import ingest
from tremorlake.sources.topic import publish_messages, read_published

# Made-up form posts: (submission_id, region, year, magnitude).
POSTS = [
    (1, "Indonesia", "2019", "4.8"),
    (2, "Chile", "2019.7", "5.8xyz"),
    (3, "Chile", "-5", ".5"),
    (4, " ", "2019", "0"),
    (5, "", "2019", "5"),
    (6, None, "2019", "5"),
    (7, "Chile", "abc", "5"),
    (8, "Chile", "2019", ""),
    (9, "Chile", "2019", "Infinity"),
    (10, "Chile", "2019", "1e999"),
    (11, "Chile", "99999999999", "5"),
    (1, "Indonesia", "2019", "4.8"),
    (12, 'Say "hi", \\ R', "+2023", "7e-1"),
]


def _posts(spark):
    return spark.createDataFrame(POSTS, "submission_id bigint, region string, year string, magnitude string")


def test_validation_outcomes(spark):
    got = {r["submission_id"]: r for r in validate_submissions(_posts(spark)).collect()}
    assert len(got) == 12
    accepted = {k: (r["year"], r["magnitude"]) for k, r in got.items() if r["accepted"]}
    assert accepted == {1: (2019, 4.8), 2: (2019, 5.8), 3: (-5, 0.5), 4: (2019, 0.0), 12: (2023, 0.7)}
    reasons = {k: r["reason"] for k, r in got.items() if not r["accepted"]}
    assert reasons == {5: "region", 6: "region", 7: "year", 8: "magnitude", 9: "magnitude",
                       10: "magnitude", 11: "year"}


def test_json_round_trip(spark):
    validated = validate_submissions(_posts(spark))
    messages = {r["submission_id"]: r["value"] for r in encode_events_json(validated).collect()}
    rows = {r["submission_id"]: r for r in validated.where("accepted").collect()}
    assert set(messages) == set(rows)
    for sid, value in messages.items():
        obj = json.loads(value)
        assert set(obj) == {"region", "year", "magnitude"}
        assert decode(value) == (rows[sid]["region"], rows[sid]["year"], rows[sid]["magnitude"])


def test_submission_counts_equal_counting_the_published_messages(spark, sf01, scratch):
    validated = ingest.validate_submissions(spark, sf01)
    topic = f"{scratch}/topic"
    pid = publish_messages(encode_events_json(validated).select("value"), topic)
    published = read_published(spark, topic, pid)
    want = {r["region_year"]: (r["num_quakes"], r["num_strong_quakes"]) for r in submission_counts(validated).collect()}
    got = {r["region_year"]: (r["num_quakes"], r["num_strong_quakes"]) for r in live_counters(published).collect()}
    assert got == want


def test_publish_appends_and_reads_back_only_its_run(spark, scratch):
    validated = validate_submissions(_posts(spark))
    topic = f"{scratch}/topic"
    first = publish_messages(encode_events_json(validated).select("value"), topic)
    second = publish_messages(encode_events_json(validated).select("value"), topic)
    assert read_published(spark, topic, first).count() == 5
    assert read_published(spark, topic, second).count() == 5
    assert spark.read.parquet(topic).count() == 10


def test_ingest_job_accounts_for_every_submission(spark, sf01, scratch):
    outcome, pid = ingest.ingest(spark.read.parquet(f"{sf01}/quake_submissions.parquet"),
                                 f"{scratch}/topic", f"{scratch}/outcome")
    n = spark.read.parquet(f"{sf01}/quake_submissions.parquet").select("submission_id").distinct().count()
    assert outcome.count() == n
    accepted = outcome.where("accepted")
    assert accepted.where(F.col("value").isNull()).count() == 0
    assert outcome.where(~F.col("accepted") & F.col("value").isNotNull()).count() == 0
    published = read_published(spark, f"{scratch}/topic", pid)
    assert sorted(r.value for r in published.collect()) == sorted(r.value for r in accepted.collect())


def test_coercion_examples(spark):
    rows = [(1, "x", "+2023", "2.02e3"), (2, "x", "02019", "5."), (3, "x", " 2021", "4,7"),
            (4, "x", "２０２１", "٥٫٥"), (5, "x", "0x7E3", "0x10"), (6, "x", "　﻿7", "NaN")]
    df = spark.createDataFrame(rows, "submission_id bigint, region string, year string, magnitude string")
    from tremorlake.operators.submissions import coerce_submission_numbers
    got = {r["submission_id"]: (r["year"], r["magnitude"]) for r in coerce_submission_numbers(df).collect()}
    assert got[1] == (2023, 2020.0) and got[2] == (2019, 5.0) and got[3] == (2021, 4.0)
    assert got[4] == (None, None) and got[5] == (0, 0.0) and got[6][0] == 7 and got[6][1] is None
    assert not any(isinstance(v, float) and math.isinf(v) for v, _ in got.values() if v is not None)


def test_publish_with_a_stable_id_happens_once(spark, scratch):
    validated = validate_submissions(_posts(spark))
    topic = f"{scratch}/topic"
    messages = encode_events_json(validated).select("value")
    assert publish_messages(messages, topic, publish_id="posts-2025-01-01") == "posts-2025-01-01"
    publish_messages(messages, topic, publish_id="posts-2025-01-01")
    assert read_published(spark, topic, "posts-2025-01-01").count() == 5
    assert spark.read.parquet(topic).count() == 5


def test_repeated_ingest_run_adds_nothing(spark, sf01, scratch):
    subs_df = spark.read.parquet(f"{sf01}/quake_submissions.parquet")
    first, pid = ingest.ingest(subs_df, f"{scratch}/topic", f"{scratch}/outcome")
    again, pid2 = ingest.ingest(subs_df, f"{scratch}/topic", f"{scratch}/outcome")
    assert pid == pid2
    assert spark.read.parquet(f"{scratch}/topic").count() == first.where("accepted").count()
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
