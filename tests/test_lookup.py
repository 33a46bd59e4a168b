"""Bulk lookups: request validation, the merge of both views and the report format."""

import logging
import os

from pyspark.sql import functions as F

from tremorlake.operators.lookup import (
    format_report, merge_views, merged_all_keys, validate_requests,
)
from tremorlake.plans import lookup as lookup_plans
from tremorlake.schemas import COUNTER_SCHEMA, SERVING_SCHEMA

# Serving rows, live counters and lookup requests made up for the test.
SERVING = [
    ("Indonesia_2019", "Indonesia", "2019", 2033, 4.54, 7.2, 284),
    ("Japan_2022", "Japan", "2022", 4, 4.125, 4.25, 0),
    ("Fiji_2020", "Fiji", "2020", 20, 4.145, 5.0, 1),
    ("Null_2021", None, "2021", None, None, None, None),
]
COUNTERS = [("Indonesia_2019", 12, 3), ("Fiji_2020", 2, None), ("Chile_2025", 1, 0), ("_2025", 4, 1)]
REQUESTS = [
    (1, "Indonesia", "2019"), (2, "Japan", "2022"), (3, "Fiji", "2020"), (4, "Chile", "2025"),
    (5, "indonesia", "2019"), (6, "", "2019"), (7, None, "2019"), (8, "Null", "2021"),
    (9, " ", "02019"), (10, "Indonesia", "2019"),
]


def _frames(spark):
    serving = spark.createDataFrame(SERVING, SERVING_SCHEMA)
    counters = spark.createDataFrame(COUNTERS, COUNTER_SCHEMA)
    requests = spark.createDataFrame(REQUESTS, "request_id bigint, region string, year string")
    return serving, counters, requests


def test_request_validation(spark):
    _, _, requests = _frames(spark)
    got = {r.request_id: (r.accepted, r.region_year) for r in validate_requests(requests).collect()}
    assert got[6] == (False, None) and got[7] == (False, None)
    assert got[9] == (True, " _02019") and got[1] == (True, "Indonesia_2019")


def test_report_rows(spark):
    serving, counters, requests = _frames(spark)
    report = {r.request_id: tuple(r)[1:] for r in format_report(merge_views(requests, serving, counters)).collect()}
    assert report[1] == ("Indonesia", "2019", 2045, 287, "4.54", "7.2")
    assert report[10] == report[1]
    assert report[2] == ("Japan", "2022", 4, 0, "4.13", "4.3")
    assert report[3] == ("Fiji", "2020", 22, 1, "4.14", "5.0")
    assert report[4] == ("Chile", "2025", 1, 0, "N/A", "N/A")
    assert report[5] == ("indonesia", "2019", 0, 0, "N/A", "N/A")
    assert report[8] == ("Null", "2021", 0, 0, "N/A", "N/A")
    assert 6 not in report and 7 not in report


def test_batch_only_when_live_side_cannot_be_opened(spark, caplog, scratch):
    serving, _, requests = _frames(spark)
    with caplog.at_level(logging.WARNING):
        merged = lookup_plans.merge_with_fallback(requests, serving,
                                                  lambda: spark.read.parquet(f"{scratch}/absent"))
    assert any("unreadable" in m for m in caplog.messages)
    got = {r.request_id: (r.num_quakes, r.num_strong_quakes) for r in merged.collect()}
    assert got[1] == (2033, 284) and got[4] == (0, 0)


def test_batch_side_failure_is_not_hidden(spark, scratch):
    _, counters, requests = _frames(spark)
    try:
        lookup_plans.merge_with_fallback(requests, spark.read.parquet(f"{scratch}/absent"), lambda: counters)
    except Exception as exc:
        assert "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc)
    else:
        raise AssertionError("an unreadable batch side must fail")


def test_all_keys_split_at_the_last_underscore(spark):
    serving, counters, _ = _frames(spark)
    got = {r.region_year: tuple(r)[1:] for r in merged_all_keys(serving, counters).collect()}
    assert got["_2025"] == ("", "2025", 4, 1, None, None)
    assert got["Null_2021"][:2] == ("Null", "2021")
    assert got["Indonesia_2019"][2:4] == (2045, 287)
    assert len(got) == 6


def test_merge_plan_joins_requests_once(spark, sf01):
    merged = lookup_plans.merge_views(spark, sf01)
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 1 and plan.count("Join FullOuter") == 1
    assert merged.count() == lookup_plans.validate_requests(spark, sf01).where(F.col("accepted")).count()


def test_single_key_lookup_pushes_the_key_to_the_scans(spark, sf01):
    from tremorlake.operators.counters import live_counters
    from tremorlake.operators.lookup import lookup_key
    serving = spark.read.parquet(f"{sf01}/serving_snapshot.parquet")
    counters = live_counters(spark.read.parquet(f"{sf01}/quake_messages.parquet"))
    key_row = serving.where("region IS NOT NULL AND year IS NOT NULL").orderBy("region_year").first()
    one = lookup_key(serving, counters, key_row.region, key_row.year)
    plan = one._jdf.queryExecution().sparkPlan().toString()
    assert f"EqualTo(region_year,{key_row.region_year})" in plan
    row = one.first()
    assert (row.region, row.year) == (key_row.region, key_row.year)
    assert row.num_quakes >= (key_row.num_quakes or 0)


def test_live_side_read_errors_fall_back_when_materialized(spark, scratch, caplog):
    serving, _, requests = _frames(spark)
    broken = f"{scratch}/broken"
    os.makedirs(broken)
    with open(f"{broken}/part-0.parquet", "wb") as fh:  # a file that is not Parquet, made up for the test
        fh.write(b"not parquet")
    opened = lambda: spark.read.schema(COUNTER_SCHEMA).parquet(broken)
    with caplog.at_level(logging.WARNING):
        merged = lookup_plans.merge_with_fallback(requests, serving, opened, materialize_to=f"{scratch}/copy")
    assert any("unreadable" in m for m in caplog.messages)
    got = {r.request_id: r.num_quakes for r in merged.collect()}
    assert got[1] == 2033
