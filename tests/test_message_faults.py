"""Messages, publishes and cell loads that go wrong part-way. All inputs are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tremorlake.functions.events_json import decode_event
from tremorlake.operators.clean import flag_valid_events
from tremorlake.operators.counters import live_counters
from tremorlake.operators.trends import region_year_percentiles
from tremorlake.sources.stored import overwrite_table
from tremorlake.sources.topic import publish_messages, read_published

GOOD = '{"region":"A","year":2025,"magnitude":5}'


@pytest.mark.parametrize("tail", [" xyz", "}", "]", ",", " {}", "," + GOOD, "\n" + GOOD, " 1", "null", '"', ":1",
                                  ',"x":{"a":1}', "}{", "],["])
def test_text_behind_the_object_makes_a_message_invalid(spark, tail):
    rows = spark.createDataFrame([(GOOD + tail,), (GOOD + " \n",)], "value string")
    got = [r.e for r in rows.select(decode_event(F.col("value")).alias("e")).collect()]
    assert tuple(got[0]) == (None, None, None)
    assert tuple(got[1]) == ("A", 2025, 5.0)


def test_counters_leave_out_messages_with_a_tail_and_parse_once(spark):
    rows = spark.createDataFrame([(1, GOOD), (2, GOOD + " x"), (3, None)], "msg_id long, value string")
    counters = live_counters(rows)
    assert [tuple(r) for r in counters.collect()] == [("A_2025", 1, 1)]
    plan = counters._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_a_repeated_publish_completes_the_first(spark, scratch):
    rows = spark.createDataFrame([(i, f"m{i // 2}") for i in range(5)], "n int, value string")
    publish_messages(rows.where("n < 3"), scratch, "run-1")
    publish_messages(rows, scratch, "run-1")
    publish_messages(rows, scratch, "run-1")
    assert sorted(r.value for r in read_published(spark, scratch, "run-1").collect()) == ["m0", "m0", "m1", "m1", "m2"]


def test_percentiles_of_a_large_group_are_exact(spark):
    rows = spark.range(40_000).selectExpr("'R' AS region", "'2020' AS year", "id / 1000.0D AS mag", "true AS valid")
    assert tuple(region_year_percentiles(rows).first())[2:] == (40_000, 19.999, 35.999)


def test_a_stored_table_keeps_its_name_while_it_is_replaced(spark, scratch):
    name = "swap_" + scratch.rsplit("-", 1)[-1]
    for n in (1, 2):
        assert overwrite_table(spark.range(n), name, scratch).count() == n
    assert spark.table(name).count() == 2
