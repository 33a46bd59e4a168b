"""What the event table says about a region's seismicity: how often large quakes recur, when the rate
changed, from which size on the catalog is complete, and how strong quakes spread over the globe.

The growing part of each job is one aggregate; what is searched afterwards is a short series per
region (120 months, or 121 steps of magnitude), so no task holds a region's events.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.functions.catalog import event_millis
from tremorlake.operators.aftershocks import DEGREE_KM, distance_km
from tremorlake.operators.stats import mean_magnitude_measure

FIRST_YEAR, LAST_YEAR = 2015, 2024
MONTHS = 12 * (LAST_YEAR - FIRST_YEAR + 1)
LEAST_MAG = 4.0
STEP = 0.1
MAJOR_MAG = 7.0

# What another stretch must add to the score to be worth a cut, and scores that count as equal.
CUT_PRICE, TIE = 5.0, 1e-9


def independent_quakes(events: DataFrame, least_mag: float = LEAST_MAG) -> DataFrame:
    """Events of the catalog's ten years that aren't aftershocks, from a magnitude on."""
    return events.where(~F.col("is_aftershock") & (F.col("mag") >= least_mag)
                        & F.col("year").between(str(FIRST_YEAR), str(LAST_YEAR)))


def recurrence(quakes: DataFrame) -> DataFrame:
    """Per region, the magnitude-frequency law of its independent quakes, and what follows from it.

    ``b_value`` is the law's slope of greatest likelihood for magnitudes in steps of 0.1, ``b_error`` its
    standard error, and ``return_years`` the expected years between quakes of magnitude 7.0 or more.
    """
    years = LAST_YEAR - FIRST_YEAR + 1
    n, b = F.col("num_mainshocks"), F.col("b_value")
    found = quakes.groupBy("region").agg(F.count("*").alias("num_mainshocks"), mean_magnitude_measure())
    return (found.withColumn("b_value", math.log10(math.e) / (F.col("avg_mag") - (LEAST_MAG - STEP / 2)))
            .select("region", "num_mainshocks", "b_value", (b / F.sqrt(n)).alias("b_error"),
                    (years / (n * F.pow(F.lit(10.0), -(MAJOR_MAG - LEAST_MAG) * b))).alias("return_years")))


def month_number(event_time: Column) -> Column:
    """Months since January of the first year, from a valid time text."""
    part = lambda at, length: F.substring(event_time, at, length).try_cast("int")
    return (part(1, 4) - FIRST_YEAR) * 12 + part(6, 2) - 1


def month_name(number: Column) -> Column:
    """``2015-01`` for 0, and so on."""
    return F.format_string("%04d-%02d", (F.floor(number / 12) + FIRST_YEAR).cast("int"), (F.pmod(number, F.lit(12)) + 1).cast("int"))


def monthly_counts(quakes: DataFrame) -> DataFrame:
    """(region, counts): each region's quakes in every month of the ten years, empty months included."""
    months = quakes.groupBy("region", month_number(F.col("event_time")).alias("month")).agg(F.count("*").alias("n"))
    known = F.map_from_entries(F.collect_list(F.struct("month", "n")))
    return months.groupBy("region").agg(known.alias("known")).select("region", F.transform(
        F.sequence(F.lit(0), F.lit(MONTHS - 1)), lambda m: F.coalesce(F.try_element_at("known", m), F.lit(0).cast("long"))).alias("counts"))


def stretches(counts: np.ndarray, price: float = CUT_PRICE) -> list[int]:
    """Where the stretches of a series begin that make its score greatest.

    A stretch of n months with k quakes scores k * ln(k / n), and every cut costs ``price``. The best way to cut the
    series from each month on is worked out from the end. Of equal scores, fewer cuts win, then the earlier cut.
    """
    size = len(counts)
    sums = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    best, cuts, following = np.zeros(size + 1), np.zeros(size + 1, int), np.full(size + 1, size)
    for start in range(size - 1, -1, -1):
        ends = np.arange(start + 1, size + 1)
        k, cut = sums[ends] - sums[start], ends < size
        score = k * np.log(np.where(k > 0, k, 1) / (ends - start)) * (k > 0) + best[ends] - price * cut
        number = cuts[ends] + cut
        near = np.flatnonzero(score >= score.max() - TIE)
        chosen = near[np.argmin(number[near])]
        best[start], cuts[start], following[start] = score[chosen], number[chosen], ends[chosen]
    begins = [0]
    while following[begins[-1]] < size:
        begins.append(int(following[begins[-1]]))
    return begins


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _stretches(counts: pd.Series) -> pd.Series:
    return counts.map(stretches)


def rate_changes(quakes: DataFrame) -> DataFrame:
    """Per region, the stretches of months in which its rate of quakes was steady.

    One row per stretch: first_month, last_month, num_quakes and monthly_rate; a region's stretches cover all months.
    """
    cut = monthly_counts(quakes).withColumn("begins", _stretches("counts"))
    first = F.col("first")
    last = F.coalesce(F.get("begins", F.col("i") + 1), F.lit(MONTHS)) - 1
    length = F.col("last") - first + 1
    quakes_in = F.aggregate(F.slice("counts", first + 1, length), F.lit(0).cast("long"), lambda a, b: a + b)
    return (cut.select("region", "counts", "begins", F.posexplode("begins").alias("i", "first")).withColumn("last", last)
            .withColumn("num_quakes", quakes_in)
            .select("region", month_name(first).alias("first_month"), month_name(F.col("last")).alias("last_month"), "num_quakes",
                    (F.col("num_quakes") / length).alias("monthly_rate")))


# Forecasts look back with these weights per month; the first forgets nothing. Each starts with the trust beside it.
MEMORIES, TRUST = np.array([1.0, 0.97, 0.9, 0.75]), np.array([0.85, 0.05, 0.05, 0.05])
STEADY_MONTHS = 6.0  # the long-term rate counts as much as so many months
FORECAST_MONTHS = 12


def forecasts(counts: np.ndarray) -> list[float]:
    """Expected quakes in each of a series' last 12 months, from the months before it.

    Rates with a shorter and longer memory are mixed by how well each foretold the months so far, so a lasting
    change of rate is followed and chance ups and downs aren't.
    """
    trust, quakes, months, out = np.log(TRUST), np.zeros(len(MEMORIES)), np.zeros(len(MEMORIES)), []
    for month, count in enumerate(counts):
        steady = (quakes[0] + 0.5) / max(months[0], 1)
        rates = np.where(MEMORIES == 1, steady, (quakes + STEADY_MONTHS * steady) / (months + STEADY_MONTHS))
        weights = np.exp(trust - trust.max())
        if month >= len(counts) - FORECAST_MONTHS:
            out.append(float(rates @ weights / weights.sum()))
        trust = trust + count * np.log(rates) - rates
        quakes, months = MEMORIES * (quakes + count), MEMORIES * (months + 1)
    return out


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _forecasts(counts: pd.Series) -> pd.Series:
    return counts.map(forecasts)


def region_forecasts(events: DataFrame) -> DataFrame:
    """(region, month, num_quakes, expected_quakes) for the last year's months and every region with earlier quakes."""
    month = month_number(F.col("event_time"))
    used = events.where(event_millis(F.col("event_time")).isNotNull() & (F.col("mag") >= LEAST_MAG) & (F.col("mag") < float("inf"))
                        & month.between(0, MONTHS - 1))
    start = MONTHS - FORECAST_MONTHS
    known = monthly_counts(used).where(F.exists(F.slice("counts", 1, start), lambda n: n > 0))
    return (known.select("region", "counts", F.posexplode(_forecasts("counts")).alias("i", "expected_quakes"))
            .select("region", month_name(F.col("i") + start).alias("month"), F.get("counts", F.col("i") + start).alias("num_quakes"), "expected_quakes"))


# Magnitudes that are looked at, in tenths; the least number of quakes and the largest misfit of a fit.
LOWEST, HIGHEST = -20, 100
LEAST_FIT, MOST_MISFIT = 50, 0.05


def complete_from(counts: np.ndarray) -> tuple[int, float, int] | None:
    """The first step of a histogram of magnitudes from which it follows the magnitude-frequency law:
    (step, b, quakes from there on), or None.

    For each step the law is fitted to the quakes at or above it, and its cumulative counts are compared
    with the true ones up to the largest magnitude.
    """
    filled = np.flatnonzero(counts)
    if not len(filled):
        return None
    first, last = filled[0], filled[-1]
    above = np.cumsum(counts[::-1])[::-1]
    steps = np.arange(len(counts)) / 10
    total = np.cumsum((counts * steps)[::-1])[::-1]
    for m in range(first, last + 1):
        n = above[m]
        if n < LEAST_FIT:
            break
        b = math.log10(math.e) / (total[m] / n - steps[m] + STEP / 2)
        seen = above[m:last + 1]
        if np.abs(seen - n * 10 ** (-b * (steps[m:last + 1] - steps[m]))).sum() <= MOST_MISFIT * seen.sum():
            return m, b, int(n)
    return None


@F.pandas_udf(T.StructType([T.StructField("step", T.IntegerType()), T.StructField("b_value", T.DoubleType()),
                            T.StructField("num_complete", T.LongType())]))
def _complete(counts: pd.Series) -> pd.DataFrame:
    found = [complete_from(np.asarray(c)) or (None, None, None) for c in counts]
    step, b, n = (list(column) for column in zip(*found)) if found else ([], [], [])
    return pd.DataFrame({"step": pd.array(step, "Int32"), "b_value": pd.array(b, "Float64"), "num_complete": pd.array(n, "Int64")})


def completeness(events: DataFrame) -> DataFrame:
    """Per region, the smallest magnitude from which the catalog records reliably, null where too few
    quakes or no good fit tell it: (region, num_quakes, completeness_mag, b_value, num_complete)."""
    used = events.where(F.col("mag").between(LOWEST / 10, HIGHEST / 10))
    steps = used.groupBy("region", F.floor(10 * F.col("mag") + 0.5).cast("int").alias("step")).agg(F.count("*").alias("n"))
    known = F.map_from_entries(F.collect_list(F.struct("step", "n")))
    counts = F.transform(F.sequence(F.lit(LOWEST), F.lit(HIGHEST)), lambda s: F.coalesce(F.try_element_at("known", s), F.lit(0).cast("long")))
    return (steps.groupBy("region").agg(known.alias("known"), F.sum("n").alias("num_quakes"))
            .select("region", "num_quakes", _complete(counts).alias("fit"))
            .select("region", "num_quakes", ((F.col("fit.step") + LOWEST) / 10).alias("completeness_mag"), "fit.b_value", "fit.num_complete"))


# Hazard map: cell size in degrees, how far a quake counts, and the scale of its spread in km.
CELL_DEGREES, SPREAD_LIMIT_KM, SPREAD_KM = 0.5, 150.0, 50.0


def hazard_map(quakes: DataFrame) -> DataFrame:
    """Strong independent quakes to expect per year and 10,000 km2 in each half-degree cell of the globe.

    Every quake is spread over the cells whose centres lie near it, with a bell-shaped weight; only cells
    near a quake are returned. A quake touches a bounded number of cells away from the poles, and there at most
    a few whole circles of them; sums are taken in the task before they are shuffled.
    """
    years = LAST_YEAR - FIRST_YEAR + 1
    reach = SPREAD_LIMIT_KM / DEGREE_KM + 1e-6
    rows, columns = int(180 / CELL_DEGREES), int(360 / CELL_DEGREES)
    center = lambda cell, origin: origin + (cell + 0.5) * CELL_DEGREES
    cell = lambda degrees: F.floor(degrees / CELL_DEGREES)
    latitude, longitude = F.col("latitude"), F.col("longitude")
    side = F.when(F.abs(latitude) + reach >= 90, 180.0).otherwise(
        F.degrees(F.asin(F.least(F.lit(math.sin(math.radians(reach))) / F.cos(F.radians(latitude)), F.lit(1.0)))))
    first = cell(longitude - side + 180)
    last = F.least(cell(longitude + side + 180), first + columns - 1)
    distance = distance_km(latitude, longitude, center(F.col("row"), -90), center(F.col("column"), -180))
    weight = F.exp(-F.col("km") * F.col("km") / SPREAD_KM ** 2) * (10_000 / (SPREAD_KM ** 2 * math.pi * years))
    near = (quakes.select("latitude", "longitude", F.explode(F.sequence(
                F.greatest(F.lit(0), cell(latitude - reach + 90)), F.least(F.lit(rows - 1), cell(latitude + reach + 90)))).alias("row"))
            .select("*", F.explode(F.sequence(first, last)).alias("column"))
            .withColumn("column", F.pmod("column", F.lit(columns)))
            .withColumn("km", distance).where(F.col("km") <= SPREAD_LIMIT_KM))
    return (near.groupBy("row", "column").agg(F.sum(weight).alias("yearly_rate"))
            .select(center(F.col("row"), -90).alias("latitude"), center(F.col("column"), -180).alias("longitude"), "yearly_rate"))
