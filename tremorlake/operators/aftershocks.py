"""Aftershocks told from independent quakes by magnitude-dependent windows in space and time.

A quake is an aftershock if a larger one came before it, near enough and not too long ago; how near
and how long depends on the larger one's magnitude (Gardner and Knopoff's windows). That is a join
with a reach of its own for every row. Quakes are put in classes of magnitude, and each class gets a grid
of cells in space and time that fits its reach. A possible mainshock is entered in all cells of its class
that its window touches, and every quake looks in the one cell of each class that it lies in. Small quakes
are the most, and few lie in their short reach, so their cells are wider: most are entered once or twice.

The events are numbered in the order in which mainshocks are preferred, so the best one is a plain
maximum that Spark takes while it joins; pairs are never written or shuffled. Cells with so many
pairs that they'd hold up a task are split.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake import workspace
from tremorlake.functions.catalog import event_millis

EARTH_KM = 6371.0
DEGREE_KM = math.pi * EARTH_KM / 180
DAY_MS = 86_400_000
# Pairs that one task compares for a cell before the cell is split.
CELL_PAIRS = 50_000_000
# Groups of cells whose pairs are counted together, to find those where a crowded cell can be.
CELL_GROUPS = 1 << 17

# Classes of magnitude by their largest one, with the size of a cell as a multiple of that quake's reach
# in space and in time. A last class takes what is larger still, and its cells span the globe.
CLASSES = ((4.0, 3.0, 3.0), (5.5, 2.0, 1.0), (10.0, 1.0, 0.5))

# No distance on Earth and no time between two four-digit years is greater.
_FARTHEST_KM, _LONGEST_DAYS = 20_100.0, 4e6


def reach_km(mag: Column) -> Column:
    """How far from its epicentre a quake's aftershocks lie."""
    return F.least(F.pow(F.lit(10.0), 0.1238 * mag + 0.983), F.lit(_FARTHEST_KM))


def reach_days(mag: Column) -> Column:
    """How long after a quake its aftershocks come."""
    exponent = F.when(mag >= 6.5, 0.032 * mag + 2.7389).otherwise(0.5409 * mag - 0.547)
    return F.least(F.pow(F.lit(10.0), exponent), F.lit(_LONGEST_DAYS))


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance between two places in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(chord), F.lit(1.0)))


def _classes(largest: float | None) -> list[tuple[float, float, float, float]]:
    """(magnitude above which it begins, largest magnitude, cell height in degrees, cell duration in ms) of each
    class that a catalog with this largest magnitude needs."""
    out, above = [], -math.inf
    for top, space, time in CLASSES:
        # Windows get a little shorter again at magnitude 6.5.
        days = max(10 ** (0.5409 * min(top, 6.5) - 0.547), 10 ** (0.032 * top + 2.7389) * (top >= 6.5))
        out.append((above, top, space * 10 ** (0.1238 * top + 0.983) / DEGREE_KM, time * days * DAY_MS))
        above = top
    out.append((above, math.inf, 180.0, _LONGEST_DAYS * DAY_MS))
    return [c for c in out if c[0] == -math.inf or largest is not None and c[0] < largest]


def _grids(largest: float | None) -> Column:
    names = ("above", "top", "height", "duration")
    return F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, c)]) for c in _classes(largest)])


def _columns(band: Column, height: Column) -> Column:
    """How many cells a band of latitude has: fewer towards the poles, one at least."""
    edge = F.greatest(F.abs(band * height - 90), F.abs((band + 1) * height - 90))
    return F.greatest(F.lit(1), F.floor(360 * F.cos(F.radians(F.least(edge, F.lit(90.0)))) / height)).cast("long")


def _column(lon: Column, columns: Column) -> Column:
    return F.floor((lon + 180) / 360 * columns)


def _cell() -> Column:
    """One number for a cell. Should two cells share it, their quakes are compared in vain, no more."""
    return F.xxhash64("top", "band", "column", "period").alias("cell")


def _looked_in(events: DataFrame, grids: Column) -> DataFrame:
    """Every event with the cell it lies in, for each class that can hold its mainshock."""
    band = F.floor((F.col("latitude") + 90) / F.col("height"))
    return (events.select("*", F.inline(F.filter(grids, lambda g: g["top"] > F.col("mag"))))
            .withColumn("band", band).withColumn("columns", _columns(F.col("band"), F.col("height")))
            .withColumn("column", F.pmod(_column(F.col("longitude"), F.col("columns")), F.col("columns")))
            .withColumn("period", F.floor(F.col("ms") / F.col("duration")))
            .select("n", "ms", "latitude", "longitude", "mag", _cell()))


def _entered(events: DataFrame, grids: Column) -> DataFrame:
    """Every event as a possible mainshock, once in each cell that its window touches."""
    margin = 1e-6
    latitude, longitude = F.col("m_latitude"), F.col("m_longitude")
    degrees = reach_km(F.col("m_mag")) / DEGREE_KM + margin
    # Degrees of longitude that the circle spans on each side; all of them if it holds a pole.
    side = F.when(F.abs(latitude) + F.col("degrees") >= 90, 180.0).otherwise(
        F.degrees(F.asin(F.least(F.sin(F.radians("degrees")) / F.cos(F.radians(latitude)), F.lit(1.0)))) + margin)
    band = lambda edge: F.floor((F.greatest(F.lit(-90.0), F.least(F.lit(90.0), edge)) + 90) / F.col("height"))
    first, last = _column(longitude - F.col("side"), F.col("columns")), _column(longitude + F.col("side"), F.col("columns"))
    last = F.least(last, first + F.col("columns") - 1)
    until = F.col("m_ms") + reach_days(F.col("m_mag")) * DAY_MS
    return (events.select(*[F.col(c).alias(f"m_{c}") for c in ("n", "ms", "latitude", "longitude", "mag")])
            .select("*", F.inline(F.filter(grids, lambda g: (g["above"] < F.col("m_mag")) & (F.col("m_mag") <= g["top"]))), degrees.alias("degrees"))
            .withColumn("side", side)
            .withColumn("band", F.explode(F.sequence(band(latitude - F.col("degrees")), band(latitude + F.col("degrees")))))
            .withColumn("columns", _columns(F.col("band"), F.col("height")))
            .withColumn("column", F.explode(F.sequence(first, last)))
            .withColumn("column", F.pmod("column", "columns"))
            .withColumn("period", F.explode(F.sequence(F.floor(F.col("m_ms") / F.col("duration")), F.floor(until / F.col("duration")))))
            .select("m_n", "m_ms", "m_latitude", "m_longitude", "m_mag", _cell()))


def _pairs(events: DataFrame, mains: DataFrame, key: Column) -> DataFrame:
    """(key, events, mains): how many of both sides meet in each key."""
    count = lambda side, name: side.groupBy(key.alias("key")).agg(F.count("*").alias(name))
    return count(events, "events").join(count(mains, "mains"), "key")


def _split(events: DataFrame, mains: DataFrame, most_pairs: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with the crowded cells split: a cell's events are dealt into parts, and its possible
    mainshocks entered in each.

    Pairs are counted by groups of cells first, which takes a short table from each task. Only in groups
    with too many of them are cells counted one by one.
    """
    group = F.pmod("cell", F.lit(CELL_GROUPS)).cast("int")
    full = workspace.written(_pairs(events, mains, group).where(F.col("events") * F.col("mains") > most_pairs).select("key"), "crowded-groups")
    if full.isEmpty():
        return events, mains
    inside = [side.join(full, group == F.col("key"), "left_semi") for side in (events, mains)]
    parts = F.least(F.col("events"), F.ceil(F.col("events") * F.col("mains") / most_pairs)).cast("int")
    crowded = workspace.written(_pairs(*inside, F.col("cell")).select(F.col("key").alias("cell"), parts.alias("parts")).where("parts > 1"), "crowded-cells")
    events, mains = (side.join(crowded, "cell", "left") for side in (events, mains))
    part_of = lambda part: F.when(F.col("parts").isNull(), F.col("cell")).otherwise(F.xxhash64("cell", part))
    return (events.withColumn("cell", part_of(F.pmod(F.xxhash64("n"), F.col("parts")).cast("int"))).drop("parts"),
            mains.withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
            .withColumn("cell", part_of(F.col("part"))).drop("parts", "part"))


def with_mainshocks(events: DataFrame, most_pairs: int = CELL_PAIRS) -> DataFrame:
    """``events`` (id, event_time, latitude, longitude, mag, ...) with is_aftershock and mainshock_id.

    An event is placed if its time is valid, its coordinates are and its magnitude is finite; others
    get null for both. The mainshock is the largest quake whose window holds the event, of equally large
    ones the latest, then the first by id. It can be an aftershock itself.
    """
    ms = event_millis(F.col("event_time"))
    finite = ~F.isnan("mag") & (F.abs("mag") != float("inf"))
    placed = ms.isNotNull() & (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180) & finite
    order = [F.asc("_mag"), F.asc("_ms"), F.desc("id")]
    numbered = (events.withColumns({"_mag": F.when(placed, F.col("mag")), "_ms": F.when(placed, ms)})
                .repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_n", F.monotonically_increasing_id()))
    numbered = workspace.written(numbered, "numbered-events")
    slim = numbered.where("_ms IS NOT NULL").select(F.col("_n").alias("n"), F.col("_ms").alias("ms"), "latitude", "longitude", "mag")
    grids = _grids(slim.agg(F.max("mag")).first()[0])
    looking, mains = _split(_looked_in(slim, grids), _entered(slim, grids), most_pairs)
    near = ((F.col("m_mag") > F.col("mag")) & (F.col("ms") > F.col("m_ms"))
            & (F.col("ms") - F.col("m_ms") <= reach_days(F.col("m_mag")) * DAY_MS)
            & (distance_km(F.col("latitude"), F.col("longitude"), F.col("m_latitude"), F.col("m_longitude")) <= reach_km(F.col("m_mag"))))
    found = (looking.join(mains, "cell").where(near).groupBy(F.col("n").alias("_n")).agg(F.max("m_n").alias("_main")))
    names = numbered.select(F.col("_n").alias("_main"), F.col("id").alias("mainshock_id"))
    return (numbered.join(found.join(names, "_main", "left"), "_n", "left")
            .withColumn("is_aftershock", F.when(F.col("_ms").isNotNull(), F.col("_main").isNotNull()))
            .select(*events.columns, "is_aftershock", "mainshock_id"))
