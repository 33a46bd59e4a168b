"""Reports over the batch view and the raw catalog: yearly trends and event revisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions.catalog import cast_magnitude
from tremorlake.operators.clean import drop_header_rows


def region_trend(view: DataFrame) -> DataFrame:
    """Per region and year, the counts with the previous listed year's counts and the change.

    The window partitions the view by region; the view holds one row per (region, year), so
    even the busiest region's partition is only as long as its number of years.
    """
    by_year = Window.partitionBy("region").orderBy("year")
    prev_n = F.lag("num_quakes").over(by_year)
    prev_s = F.lag("num_strong_quakes").over(by_year)
    prev_year = F.lag("year").over(by_year)
    return view.select(
        "region", "year", "num_quakes", "num_strong_quakes",
        prev_year.alias("prev_year"), prev_n.alias("prev_num_quakes"),
        (F.col("num_quakes") - prev_n).alias("change_num_quakes"),
        (F.col("num_strong_quakes") - prev_s).alias("change_num_strong_quakes"))


def catalog_revisions(raw: DataFrame) -> DataFrame:
    """Per event id seen more than once with different update times: how many versions it
    has, and its magnitude in the first and the latest update.

    Repeated lines (same update time) are one version. One aggregate per id picks the first
    and latest version with ``min_by`` and ``max_by`` on the update text, which is ISO
    formatted and so orders as time does.
    """
    rows = drop_header_rows(raw).where(F.col("id").isNotNull() & F.col("updated").isNotNull())
    # Dealt by id first, so that both aggregates find their rows in place.
    versions = (rows.select("id", "updated", cast_magnitude(F.col("mag")).alias("mag")).repartition("id")
                .groupBy("id", "updated").agg(F.max("mag").alias("mag")))
    per_id = versions.groupBy("id").agg(
        F.count(F.lit(1)).alias("num_versions"),
        F.min("updated").alias("first_updated"), F.max("updated").alias("last_updated"),
        F.min_by("mag", "updated").alias("first_mag"), F.max_by("mag", "updated").alias("last_mag"))
    return (per_id.where(F.col("num_versions") > 1)
            .withColumn("mag_change", F.col("last_mag") - F.col("first_mag")))


# Normal quantile of a two-sided 95% interval.
Z_95 = 1.959963984540054


def strong_event_share(view: DataFrame, z: float = Z_95) -> DataFrame:
    """Per region over all years: quakes, strong quakes, the strong share and its Wilson score
    interval, so regions with few events are not ranked on a noisy share alone.

    The view is grouped once more by region; it is already one row per (region, year), so the
    busiest region contributes only as many rows as it has years.
    """
    per_region = view.groupBy("region").agg(
        F.sum("num_quakes").alias("num_quakes"), F.sum("num_strong_quakes").alias("num_strong_quakes"))
    n = F.col("num_quakes").cast("double")
    p = F.col("num_strong_quakes") / n
    z2 = z * z
    denominator = 1 + z2 / n
    center = (p + z2 / (2 * n)) / denominator
    margin = z * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n)) / denominator
    return per_region.select("region", "num_quakes", "num_strong_quakes", p.alias("strong_share"),
                             (center - margin).alias("share_low"), (center + margin).alias("share_high"))


def region_year_percentiles(flagged: DataFrame) -> DataFrame:
    """Per (region, year), the median and 90th-percentile magnitude of valid events.

    Both are magnitudes that occur: the smallest one that at least that share of the group's
    events doesn't exceed. The aggregate counts equal magnitudes together, so a group takes memory
    by its distinct magnitudes, not by its events. Takes rows flagged as ``flag_valid_events`` does.
    """
    def percentile(share: float) -> Column:
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY CASE WHEN valid THEN mag END)")

    grouped = flagged.groupBy("region", "year").agg(
        F.count_if("valid").alias("num_quakes"), percentile(0.5).alias("median_mag"), percentile(0.9).alias("p90_mag"))
    return grouped.where(F.col("num_quakes") > 0)
