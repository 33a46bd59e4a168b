"""The batch view: four statistics per (region, year) of the cleaned catalog.

All four measures come from one ``groupBy().agg()``, so the plan is a single partial hash
aggregate before one shuffle and a final aggregate after it. The partial step collapses each
task's rows to one per group, which also absorbs a region holding a large share of events.
The measures count only rows flagged valid, and groups without a valid row are dropped after
the aggregate; each row's year, magnitude and region are derived exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.operators.clean import (
    filter_valid_events, enrich_events, flag_valid_events, is_named_region,
)
from tremorlake.schemas import STRONG_THRESHOLD, VIEW_COLUMNS

GROUP_KEYS = ("region", "year")


def count_events_measure() -> Column:
    """Rows per group, repeated lines included."""
    return F.count(F.lit(1)).alias("num_quakes")


def mean_magnitude_measure(mag: str | Column = "mag") -> Column:
    """Arithmetic mean, stored unrounded; a NaN makes it NaN.

    Magnitudes with at most six decimals are summed as decimals, so the mean doesn't depend on how
    rows are partitioned. A group with any other value gets the average of doubles.
    """
    value = F.col(mag) if isinstance(mag, str) else mag
    exact = value.cast("double").try_cast("decimal(18,6)")
    inexact = F.count_if(value.isNotNull() & ~exact.cast("double").eqNullSafe(value))
    return (F.when(inexact == 0, F.try_divide(F.sum(exact).cast("double"), F.count(value)))
            .otherwise(F.avg(value)).alias("avg_mag"))


def max_magnitude_measure(mag: str = "mag") -> Column:
    """Largest value; NaN ranks above every number."""
    return F.max(F.col(mag)).alias("max_mag")


def count_strong_measure(mag: str = "mag", threshold: float = STRONG_THRESHOLD) -> Column:
    """Rows at or above the threshold, 0 when none; NaN counts as strong."""
    return F.count_if(F.col(mag) >= F.lit(threshold)).alias("num_strong_quakes")


def view_measures(mag: str = "mag", threshold: float = STRONG_THRESHOLD) -> list[Column]:
    return [count_events_measure(), mean_magnitude_measure(mag), max_magnitude_measure(mag),
            count_strong_measure(mag, threshold)]


def aggregate_events(events: DataFrame, keys: Sequence[str] = GROUP_KEYS,
                     measures: Sequence[Column] | None = None) -> DataFrame:
    """Group cleaned events by ``keys`` and compute ``measures`` (the four view measures)."""
    return events.groupBy(*keys).agg(*(measures or view_measures()))


def filter_named_regions(view: DataFrame) -> DataFrame:
    """Drop groups whose region is null or empty, as a filter after the aggregate.

    Catalyst pushes this grouping-key filter below the aggregate.
    """
    return view.where(is_named_region(F.col("region")))


def flagged_measures(threshold: float = STRONG_THRESHOLD) -> list[Column]:
    """The four view measures over the rows whose ``valid`` flag is set."""
    valid, mag = F.col("valid"), F.col("mag")
    return [F.count_if(valid).alias("num_quakes"),
            mean_magnitude_measure(F.when(valid, mag)),
            F.max(F.when(valid, mag)).alias("max_mag"),
            F.count_if(valid & (mag >= F.lit(threshold))).alias("num_strong_quakes")]


def region_year_stats(raw: DataFrame, threshold: float = STRONG_THRESHOLD) -> DataFrame:
    """The batch view over raw catalog rows: region, year and the four measures."""
    grouped = flag_valid_events(raw).groupBy(*GROUP_KEYS).agg(*flagged_measures(threshold))
    return grouped.where(F.col("num_quakes") > 0).select(*VIEW_COLUMNS)


def region_year_stats_after_grouping(raw: DataFrame) -> DataFrame:
    """The same view, written the way the filters read: group valid events, then drop
    groups without a named region."""
    return filter_named_regions(aggregate_events(filter_valid_events(enrich_events(raw)))).select(*VIEW_COLUMNS)


def region_year_measure(raw: DataFrame, measure: str) -> DataFrame:
    """One measure of the batch view per (region, year); the others are pruned from the plan."""
    return region_year_stats(raw).select(*GROUP_KEYS, measure)
