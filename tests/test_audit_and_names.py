"""The store's audit, region names, hourly activity and forecasts against plain Python. Small tables are
made up for the tests."""

import datetime as dt
import math
import re
import unicodedata
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.brute import decode
from tremorlake.operators import activity, seismicity
from tremorlake.operators.aliases import official_names
from tremorlake.plans import lookup, speed
from tremorlake.schemas import MESSAGE_SCHEMA
from tremorlake.sources.topic import topic_stream
from tremorlake.streaming.totals import delivered

TABLE = "region_year string, num_quakes bigint, num_strong_quakes bigint, avg_mag double, max_mag double"


def form(name):
    text = re.sub("[̀-ͯ]", "", unicodedata.normalize("NFKD", name)).casefold()
    return " ".join("".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text).split())


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def officials(catalog, names):
    forms = defaultdict(list)
    for name, n in catalog.items():
        if form(name):
            forms[form(name)].append((-n, name))
    out = {}
    for name in {*catalog, *names} - {"", None}:
        f = form(name)
        near = [(sum(n for n, _ in forms[g]), min(forms[g])[1]) for g in list(forms) if len(f) >= 5 and one_apart(f, g)]
        out[name] = min(forms[f])[1] if f in forms else min(near)[1] if near else None
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_region_aliases_equal_comparing_all_names(spark, data_root, scale):
    found = {r.name: r.official_name for r in lookup.region_aliases(spark, f"{data_root}/{scale}").collect()}
    view = lookup.region_year_stats(spark.read.parquet(f"{data_root}/{scale}/quake_catalog.parquet")).collect()
    catalog = defaultdict(int)
    for r in view:
        catalog[r.region] += r.num_quakes
    assert "" not in found and found == officials(catalog, found)


def test_names_one_character_apart(spark):
    catalog = {"Maravelle": 9, "MARAVELLE": 2, "Maravella": 9, "São-Tor": 5, "Abcd": 3, "...": 4, "Straße": 1}
    names = ["maravelle", "Maravell", "Maravellle", "Marabelle", "Maravellx", "sao tor", "Abc", "Abce", "--", "strasse", "", "x" * 300, None]
    got = official_names(spark.createDataFrame(list(catalog.items()), "name string, num_quakes bigint"),
                         spark.createDataFrame([(n,) for n in names], "name string"))
    assert {r.name: r.official_name for r in got.collect()} == officials(catalog, names)


def hours(rows):
    out, latest = defaultdict(lambda: [0, 0, 0]), {}
    for r in sorted(rows, key=lambda r: (r["topic_partition"], r["msg_offset"])):
        region, year, mag = decode(r["value"])
        start = r["published_at"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        before = latest.get(r["topic_partition"], dt.datetime.min)
        if None not in (region, year, mag):
            found = out[region, start]
            found[0] += 1
            found[1] += mag >= 5
            found[2] += before >= start + dt.timedelta(minutes=70)
        latest[r["topic_partition"]] = max(before, r["published_at"].replace(tzinfo=None))
    return {k: tuple(v) for k, v in out.items()}


def as_hours(table):
    return {(r.region, r.start): tuple(r)[2:] for r in table.selectExpr("region", "cast(window_start AS timestamp_ntz) AS start", "num_quakes",
                                                                        "num_strong_quakes", "num_late").collect()}


def test_hourly_activity_equals_one_pass_also_after_restarts(spark, sf01, scratch):
    want = hours(pq.read_table(f"{sf01}/quake_messages.parquet").to_pylist())
    assert sum(v[2] for v in want.values()) > 0
    assert as_hours(speed.live_activity_windows(spark, sf01)) == want
    messages, topic = spark.read.parquet(f"{sf01}/quake_messages.parquet"), f"{scratch}/topic"
    middle = messages.approxQuantile("msg_offset", [0.3, 0.6], 0)
    for low, high in zip([-1, *middle], [*middle, 1 << 60]):
        messages.where(f"msg_offset > {low} AND msg_offset <= {high}").write.mode("append").parquet(topic)
        marked = delivered(activity.marked_messages(topic_stream(spark, topic, MESSAGE_SCHEMA)), f"{scratch}/marked", ["late"])
    assert as_hours(activity.hourly_activity(marked)) == want


def scores(series):
    """Mean score of the forecasts and of the long-term rate."""
    ours, plain = [], []
    for counts in series:
        for i, expected in enumerate(seismicity.forecasts(counts)):
            month = len(counts) - 12 + i
            rate = (counts[:month].sum() + 0.5) / month
            ours.append(counts[month] * math.log(expected) - expected)
            plain.append(counts[month] * math.log(rate) - rate)
    return np.mean(ours), np.mean(plain)


def test_forecasts_follow_lasting_changes_and_ignore_chance(spark, sf01):
    rng = np.random.default_rng(4)
    steady = [rng.poisson(rate, 120) for rate in (0.01, 0.1, 1, 5, 30) for _ in range(60)]
    ours, plain = scores(steady)
    assert ours >= plain - 0.01
    shifted = [np.concatenate([rng.poisson(rate, 90), rng.poisson(rate * 3, 30)]) for rate in (0.5, 2, 8) for _ in range(40)]
    ours, plain = scores(shifted)
    assert ours > plain + 0.05
    changed = steady[-1].copy()
    changed[112:] = 999
    assert seismicity.forecasts(changed)[:5] == seismicity.forecasts(steady[-1])[:5]
    from tremorlake.plans import events
    rows = events.region_forecast_job(spark, sf01).collect()
    assert len({(r.region, r.month) for r in rows}) == len(rows) == 12 * len({r.region for r in rows}) > 0
    assert {r.month for r in rows} == {f"2024-{m:02}" for m in range(1, 13)} and all(0 < r.expected_quakes < math.inf for r in rows)
