"""The query layer: answer (region, year) lookups in bulk from the batch and live views.

Requests are not normalized: a key is region + '_' + year exactly as typed, so case, padding
and leading zeros matter. Counts add the batch and live values, mean and maximum come from the
batch view alone, and labels fall back to the request's when the batch row has none.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.display import to_fixed
from tremorlake.functions.keys import composite_key, key_region, key_year
from tremorlake.operators.clean import is_named_region
from tremorlake.schemas import COUNTER_COLUMNS, REPORT_COLUMNS, SERVING_COLUMNS

log = logging.getLogger(__name__)

_BATCH_FIELDS = [c for c in SERVING_COLUMNS if c != "region_year"]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Every request with ``accepted`` (region and year both non-empty) and its key."""
    accepted = is_named_region(F.col("region")) & is_named_region(F.col("year"))
    return requests.select("request_id", "region", "year", accepted.alias("accepted"),
                           F.when(accepted, composite_key(F.col("region"), F.col("year"))).alias("region_year"))


def accepted_requests(requests: DataFrame) -> DataFrame:
    return validate_requests(requests).where(F.col("accepted")).drop("accepted")


def batch_lookup(requests: DataFrame, serving: DataFrame) -> DataFrame:
    """Each accepted request with the serving row of its key; ``found`` tells whether one exists."""
    batch = serving.select("region_year", F.lit(True).alias("_found"), *_BATCH_FIELDS)
    joined = accepted_requests(requests).select("request_id", "region_year").join(batch, "region_year", "left")
    return joined.select("request_id", "region_year",
                         F.coalesce(F.col("_found"), F.lit(False)).alias("found"), *_BATCH_FIELDS)


def speed_lookup(requests: DataFrame, counters: DataFrame) -> DataFrame:
    """Each accepted request with the live counters of its key, null when it has none."""
    joined = (accepted_requests(requests).select("request_id", "region_year")
              .join(counters.select(*COUNTER_COLUMNS), "region_year", "left"))
    return joined.select("request_id", *COUNTER_COLUMNS)


def _label(batch_value: Column, fallback: Column) -> Column:
    return F.when(is_named_region(batch_value), batch_value).otherwise(fallback)


def _views(serving: DataFrame, counters: DataFrame | None) -> DataFrame:
    """Batch and live rows side by side per key: one full outer join of the two small views."""
    batch = serving.select("region_year", *[F.col(c).alias(f"b_{c}") for c in _BATCH_FIELDS])
    if counters is None:
        return batch.select("*", F.lit(None).cast("bigint").alias("s_num_quakes"),
                            F.lit(None).cast("bigint").alias("s_num_strong_quakes"))
    live = counters.select("region_year", *[F.col(c).alias(f"s_{c}") for c in COUNTER_COLUMNS[1:]])
    return batch.join(live, "region_year", "full")


def _sum(a: str, b: str) -> Column:
    return F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0))


def merge_views(requests: DataFrame, serving: DataFrame, counters: DataFrame | None) -> DataFrame:
    """One merged row per accepted request.

    The two views are joined first, so the growing request table joins once; the planner
    broadcasts the joined views when their measured size allows and shuffles otherwise, and
    adaptive execution splits a key that many requests repeat. Without ``counters`` (the live
    table could not be read) the answer comes from the batch side alone.
    """
    joined = (accepted_requests(requests).select("request_id", "region", "year", "region_year")
              .join(_views(serving, counters), "region_year", "left"))
    return joined.select(
        "request_id",
        _label(F.col("b_region"), F.col("region")).alias("region"),
        _label(F.col("b_year"), F.col("year")).alias("year"),
        _sum("b_num_quakes", "s_num_quakes").cast("bigint").alias("num_quakes"),
        _sum("b_num_strong_quakes", "s_num_strong_quakes").cast("bigint").alias("num_strong_quakes"),
        F.col("b_avg_mag").alias("avg_mag"), F.col("b_max_mag").alias("max_mag"))


def merged_all_keys(serving: DataFrame, counters: DataFrame) -> DataFrame:
    """Merged statistics for every key of either view, with no requests.

    Without a usable batch label the key is split at its last underscore.
    """
    views = _views(serving, counters)
    key = F.col("region_year")
    return views.select(
        "region_year",
        _label(F.col("b_region"), key_region(key)).alias("region"),
        _label(F.col("b_year"), key_year(key)).alias("year"),
        _sum("b_num_quakes", "s_num_quakes").cast("bigint").alias("num_quakes"),
        _sum("b_num_strong_quakes", "s_num_strong_quakes").cast("bigint").alias("num_strong_quakes"),
        F.col("b_avg_mag").alias("avg_mag"), F.col("b_max_mag").alias("max_mag"))


def format_report(merged: DataFrame) -> DataFrame:
    """The six report fields per request: counts as numbers, the mean to two decimals and the
    maximum to one, ``N/A`` when absent."""
    return merged.select("request_id", "region", "year", "num_quakes", "num_strong_quakes",
                         to_fixed(F.col("avg_mag"), 2).alias("avg_mag"),
                         to_fixed(F.col("max_mag"), 1).alias("max_mag")).select(*REPORT_COLUMNS)


def open_live_side(open_counters, materialize_to: str | None = None) -> DataFrame | None:
    """Open the live counter table, or return None with a warning when it cannot be read.

    Reads are lazy, so by default only a failure to open the table is caught. With
    ``materialize_to`` (a new folder) the live side is also read in full and written there
    inside the guard, so a failure while reading its files falls back as well, and the merge
    then reads the written copy. A failure on the batch side is left to propagate, since no
    answer can be given without it.
    """
    try:
        live = open_counters()
        if materialize_to is not None:
            live.select(*COUNTER_COLUMNS).write.mode("errorifexists").parquet(materialize_to)
            live = live.sparkSession.read.parquet(materialize_to)
        return live
    except Exception as exc:  # the live side is optional; its absence is reported, not raised
        log.warning("live counter table unreadable, answering from the batch view alone: %s", exc)
        return None


def lookup_key(serving: DataFrame, counters: DataFrame | None, region: str, year: str) -> DataFrame:
    """The merged row for one (region, year) request, as an interactive lookup asks for it.

    The key is a literal, so the equality filter reaches the readers of both tables, and a
    table sorted or partitioned by key is read only where the key can be.
    """
    key = f"{region}_{year}"
    request = serving.sparkSession.createDataFrame([(0, region, year)], "request_id bigint, region string, year string")
    batch = serving.where(F.col("region_year") == F.lit(key))
    live = counters.where(F.col("region_year") == F.lit(key)) if counters is not None else None
    return merge_views(request, batch, live).drop("request_id")
