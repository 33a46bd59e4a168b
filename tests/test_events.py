"""The event table and what is derived from it, against plain Python over the test tables and
over quakes made up for the tests."""

import datetime as dt
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tremorlake.operators import aftershocks, events, seismicity
from tremorlake.plans import events as jobs

NUMBER = re.compile(r"[ \t\n\x0b\f\r]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0b\f\r]*")
TIME = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z", re.ASCII)


def number(text):
    return float(text) if text is not None and NUMBER.fullmatch(text) else None


def region_of(place):
    if place is None:
        return None
    return (re.sub(r"^[ \t\n\x0b\f\r]+", "", place.rpartition(",")[2]) if "," in place else place).strip(" ")


def counted(row):
    time = row["event_time"]
    return (time not in (None, "time") and re.fullmatch("[0-9]{4}", time[:4]) and number(row["mag"]) is not None
            and region_of(row["place"]) not in (None, ""))


def newest(rows):
    best = {}
    order = lambda r: (r["updated"] is not None, (r["updated"] or "").encode(), r["file_name"].encode(), r["line_no"])
    for row in rows:
        if counted(row) and row["id"] and (row["id"] not in best or order(row) > order(best[row["id"]])):
            best[row["id"]] = row
    return best


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_event_table_holds_the_newest_version_of_each_id(spark, data_root, scratch, scale):
    raw = spark.read.parquet(f"{data_root}/{scale}/quake_catalog.parquet")
    rows = [r.asDict() for r in raw.collect()]
    want = newest(rows)
    kept, rest = jobs.store_event_catalog(raw, scratch)
    got = {r.id: r for r in kept.collect()}
    assert kept.count() == len(got) and set(got) == set(want)
    for key, row in want.items():
        assert got[key].region == region_of(row["place"]) and got[key].year == row["event_time"][:4]
        assert all(got[key][c] == row[c] for c in ("updated", "place", "file_name", "line_no", "status"))
        for c in events.DOUBLES:
            assert repr(got[key][c]) == repr(number(row[c]))
        assert got[key].nst == (int(row["nst"]) if row["nst"] else None)
    lines = lambda rs: {(r["file_name"], r["line_no"]) for r in rs}
    left = rest.collect()
    assert lines(left) == lines(rows) - lines(want.values())
    assert Counter(r.reason for r in left)["older_version"] >= 1


def reach(mag):
    days = 10 ** (0.032 * mag + 2.7389) if mag >= 6.5 else 10 ** (0.5409 * mag - 0.547)
    return 10 ** (0.1238 * mag + 0.983), days * 86_400_000


def millis(text):
    try:
        return round((dt.datetime.fromisoformat(text) - dt.datetime.fromisoformat("1970-01-01T00:00Z")).total_seconds() * 1000)
    except ValueError:
        return None


def mainshocks(quakes):
    """Every quake held against every other: id -> (is_aftershock, mainshock_id)."""
    placed = [(q[0], millis(q[1]), *q[2:]) for q in quakes if q[1] and TIME.fullmatch(q[1]) and millis(q[1]) is not None
              and None not in q[2:] and abs(q[2]) <= 90 and abs(q[3]) <= 180 and math.isfinite(q[4])]
    out = {q[0]: (None, None) for q in quakes}
    ids = [q[0] for q in placed]
    ms, lat, lon, mag = (np.array([q[i] for q in placed], float) for i in range(1, 5))
    lat, lon = np.radians(lat), np.radians(lon)
    out |= {i: (False, None) for i in ids}
    for k in sorted(range(len(ids)), key=lambda k: (-mag[k], -ms[k], ids[k])):
        km, time = reach(mag[k])
        chord = np.sin((lat - lat[k]) / 2) ** 2 + np.cos(lat) * np.cos(lat[k]) * np.sin((lon - lon[k]) / 2) ** 2
        near = (mag < mag[k]) & (ms > ms[k]) & (ms - ms[k] <= time) & (2 * 6371 * np.arcsin(np.minimum(np.sqrt(chord), 1)) <= km)
        for e in np.flatnonzero(near):
            if not out[ids[e]][0]:
                out[ids[e]] = (True, ids[k])
    return out


COLUMNS = ["id", "event_time", "latitude", "longitude", "mag"]


def found(table):
    return {r.id: (r.is_aftershock, r.mainshock_id) for r in table.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_aftershocks_of_the_catalog_equal_a_search_of_all_pairs(spark, data_root, scale):
    table = events.event_catalog(spark.read.parquet(f"{data_root}/{scale}/quake_catalog.parquet"))
    assert found(aftershocks.with_mainshocks(table)) == mainshocks([tuple(r) for r in table.select(COLUMNS).collect()])


@pytest.mark.parametrize("most_pairs", [aftershocks.CELL_PAIRS, 50])
def test_aftershocks_at_poles_the_date_line_and_in_crowds(spark, most_pairs):
    rng = random.Random(5)
    start = dt.datetime(2020, 1, 1)
    rows = []
    for lat, lon in [(89.95, 0), (-90, 12), (10, 180), (-45, -179.9), (30, 30)] * 60:
        time = start + dt.timedelta(days=rng.expovariate(1 / 60))
        lat = max(-90.0, min(90.0, lat + rng.gauss(0, 0.3)))
        lon = rng.uniform(-180, 180) if abs(lat) > 89 else (lon + rng.gauss(0, 0.3) + 180) % 360 - 180
        rows.append((f"q{len(rows)}", time.isoformat(timespec="milliseconds") + "Z", lat, lon, round(rng.expovariate(0.9) + 2, 1)))
    rows += [("same1", *rows[0][1:]), ("same2", *rows[0][1:]), ("huge", "2019-12-01T00:00:00.000Z", 0.0, 0.0, 40.0),
             ("tiny", "2020-02-01T00:00:00.000Z", 30.0, 30.0, -50.0), ("nan", rows[0][1], 0.0, 0.0, math.nan),
             ("day", "2020-02-30T00:00:00.000Z", 0.0, 0.0, 3.0), ("far", rows[0][1], 91.0, 0.0, 3.0), ("none", None, None, None, None)]
    quakes = spark.createDataFrame(rows, "id string, event_time string, latitude double, longitude double, mag double")
    assert found(aftershocks.with_mainshocks(quakes, most_pairs)) == mainshocks(rows)
    without = aftershocks.with_mainshocks(quakes.where("id NOT IN ('huge')"), most_pairs)
    assert found(without) == mainshocks([r for r in rows if r[0] != "huge"])
    assert found(aftershocks.with_mainshocks(quakes.limit(0))) == {}


def test_quakes_are_entered_in_few_cells(spark):
    quakes = spark.range(20_000).selectExpr(
        "id AS n", "id * 15000000 AS ms", "asin(2 * rand(1) - 1) * 57.29 AS latitude", "360 * rand(2) - 180 AS longitude",
        "round(3 - ln(1 - rand(3)) * 0.75, 1) AS mag")
    grids = aftershocks._grids(9.0)
    rows = aftershocks._looked_in(quakes, grids).count() + aftershocks._entered(quakes, grids).count()
    assert rows < 8 * 20_000


INDEPENDENT = "region string, event_time string, mag double, latitude double, longitude double"


def test_recurrence_equals_its_formulas(spark):
    mags = {"A": [4.0, 4.3, 5.1, 7.2], "a": [4.4]}
    rows = [(r, "2020-01-01T00:00:00.000Z", m, 0.0, 0.0) for r, ms in mags.items() for m in ms]
    got = {r.region: tuple(r)[1:] for r in seismicity.recurrence(spark.createDataFrame(rows, INDEPENDENT)).collect()}
    for region, ms in mags.items():
        b = math.log10(math.e) / (sum(ms) / len(ms) - 3.95)
        assert got[region] == pytest.approx((len(ms), b, b / math.sqrt(len(ms)), 10 / (len(ms) * 10 ** (-3 * b))))


def all_cuts(counts):
    best = []
    for number in range(len(counts)):
        for cuts in itertools.combinations(range(1, len(counts)), number):
            edges = [0, *cuts, len(counts)]
            parts = [(sum(counts[a:b]), b - a) for a, b in zip(edges, edges[1:])]
            best.append((sum(k * math.log(k / n) for k, n in parts if k) - 5 * number, number, edges[:-1]))
    top = max(b[0] for b in best)
    return min((b for b in best if b[0] >= top - 1e-9), key=lambda b: b[1:])[2]


def test_stretches_equal_trying_all_cuts():
    rng = random.Random(3)
    for _ in range(60):
        counts = [rng.choice([0, 1, 2, 20, 21]) if rng.random() < .3 else rng.choice([0, 12]) for _ in range(rng.randint(1, 9))]
        assert seismicity.stretches(np.array(counts)) == all_cuts(counts)
    assert seismicity.stretches(np.array([9, 0, 0, 9])) == all_cuts([9, 0, 0, 9])


def test_rate_changes_find_a_planted_change_and_cover_all_months(spark):
    rows = [(region, f"{2015 + m // 12}-{m % 12 + 1:02}-15T00:00:00.000Z", 4.5, 0.0, 0.0) for m in range(120)
            for region, n in (("steady", 2), ("rising", 1 if m < 50 else 6)) for _ in range(n)] + [("rare", "2024-12-31T23:59:59.999Z", 5.0, 0.0, 0.0)]
    got = defaultdict(list)
    for r in seismicity.rate_changes(spark.createDataFrame(rows, INDEPENDENT)).orderBy("region", "first_month").collect():
        got[r.region].append(tuple(r)[1:])
    assert got["steady"] == [("2015-01", "2024-12", 240, 2.0)]
    assert got["rising"] == [("2015-01", "2019-02", 50, 1.0), ("2019-03", "2024-12", 420, 6.0)]
    assert sum(n for *_, n, _ in got["rare"]) == 1


def test_completeness_finds_a_planted_threshold(spark):
    rng = random.Random(8)
    mags = [round(3.95 + rng.expovariate(math.log(10)), 1) for _ in range(6000)] + [round(rng.uniform(3, 3.9), 1) for _ in range(900)]
    rows = [("full", "", m, 0.0, 0.0) for m in mags] + [("few", "", 4.0, 0.0, 0.0)] * 49 + [("few", "", 11.0, 0.0, 0.0), ("nan", "", math.nan, 0.0, 0.0)]
    got = {r.region: r for r in seismicity.completeness(spark.createDataFrame(rows, INDEPENDENT)).collect()}
    assert set(got) == {"full", "few"} and got["few"].completeness_mag is None and got["few"].num_quakes == 49
    assert got["full"].completeness_mag == pytest.approx(4.0, abs=0.11) and got["full"].b_value == pytest.approx(1, abs=0.1)
    steps = Counter(math.floor(10 * m + 0.5) for m in mags)
    for low in range(min(steps), max(steps) + 1):
        above = lambda s: sum(n for step, n in steps.items() if step >= s)
        b = math.log10(math.e) / (sum(s / 10 * n for s, n in steps.items() if s >= low) / above(low) - low / 10 + 0.05)
        seen = [above(s) for s in range(low, max(steps) + 1)]
        if sum(abs(o - seen[0] * 10 ** (-b * i / 10)) for i, o in enumerate(seen)) <= 0.05 * sum(seen):
            break
    assert (got["full"].completeness_mag, got["full"].num_complete) == (low / 10, above(low)) and got["full"].b_value == pytest.approx(b)


def test_hazard_map_equals_the_sum_over_all_cells(spark):
    quakes = [(0.1, 0.2), (0.1, 0.2), (89.9, 45.0), (-89.0, 1.0), (40.0, 179.9), (-60.0, -180.0)]
    got = {(r.latitude, r.longitude): r.yearly_rate for r in seismicity.hazard_map(
        spark.createDataFrame([("r", "", 6.0, *q) for q in quakes], INDEPENDENT)).collect()}
    lat, lon = np.meshgrid(np.arange(-89.75, 90, 0.5), np.arange(-179.75, 180, 0.5), indexing="ij")
    want = np.zeros(lat.shape)
    for a, b in quakes:
        p, q = np.radians(lat), math.radians(a)
        km = 2 * 6371 * np.arcsin(np.sqrt(np.sin((p - q) / 2) ** 2 + np.cos(p) * math.cos(q) * np.sin(np.radians(lon - b) / 2) ** 2))
        want += np.where(km <= 150, np.exp(-km ** 2 / 2500) * 10000 / (2500 * math.pi * 10), 0)
    cells = {(float(a), float(b)): w for a, b, w in zip(lat.ravel(), lon.ravel(), want.ravel()) if w}
    assert got.keys() == cells.keys() and all(got[c] == pytest.approx(w) for c, w in cells.items())
