"""Cleaning of raw catalog rows: header lines, derived columns and validity filters.

Only ``event_time``, ``mag`` and ``place`` drive results; the operators name just those
columns (plus any row identifiers the caller keeps), so Catalyst prunes the rest at the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.catalog import (
    cast_magnitude, derive_region, derive_year, is_four_digit_year,
)
from tremorlake.schemas import CATALOG_HEADER_TIME


def is_data_row(event_time: Column) -> Column:
    """False for repeated header lines (time text exactly ``time``) and rows with no time."""
    return event_time.isNotNull() & (event_time != F.lit(CATALOG_HEADER_TIME))


def drop_header_rows(raw: DataFrame) -> DataFrame:
    """Drop rows whose time is null or exactly ``time``; every other row passes unchanged.

    The comparison is exact, so ``' time'`` or ``'TIME'`` stay. Both conditions reach the
    Parquet or ORC reader as pushed filters.
    """
    return raw.where(is_data_row(F.col("event_time")))


def enrich_events(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Reduce raw rows to ``event_time``, ``year`` text, numeric ``mag`` and ``region``.

    ``keep`` names identifier columns carried through in front, such as the source file and
    line number. Header lines and rows without a time are dropped; nothing else is filtered.
    """
    return drop_header_rows(raw).select(
        *[F.col(c) for c in keep],
        F.col("event_time"),
        derive_year(F.col("event_time")).alias("year"),
        cast_magnitude(F.col("mag")).alias("mag"),
        derive_region(F.col("place")).alias("region"),
    )


def is_valid_event(mag: Column, year: Column) -> Column:
    return mag.isNotNull() & is_four_digit_year(year)


def filter_valid_events(enriched: DataFrame) -> DataFrame:
    """Keep events with a magnitude and a four-digit year; regions are not checked here."""
    return enriched.where(is_valid_event(F.col("mag"), F.col("year")))


def is_named_region(region: Column) -> Column:
    """True for a region that is neither null nor empty; white space alone still names one."""
    return region.isNotNull() & (region != F.lit(""))


def flag_valid_events(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Enriched rows with a ``valid`` flag: a magnitude, a four-digit year and a named region.

    Aggregates that count only valid rows read the flag instead of filtering first. A filter
    on derived columns would be pushed below their projection with the expressions inlined,
    so every pattern match and cast would run twice per row; the flag evaluates each once.
    """
    enriched = enrich_events(raw, keep)
    valid = is_valid_event(F.col("mag"), F.col("year")) & is_named_region(F.col("region"))
    return enriched.withColumn("valid", valid)


# Reasons a raw catalog row is left out of the batch view, in the order they are checked.
REJECT_REASONS = ("no_time", "header", "bad_year", "bad_mag", "no_region")


def catalog_rejects(raw: DataFrame, keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Every raw row the batch view leaves out, with the first reason that excludes it.

    Kept rows plus rejected rows make up the whole input, repeats included.
    """
    event_time = F.col("event_time")
    year = derive_year(event_time)
    mag = cast_magnitude(F.col("mag"))
    region = derive_region(F.col("place"))
    reason = (F.when(event_time.isNull(), F.lit("no_time"))
              .when(event_time == F.lit(CATALOG_HEADER_TIME), F.lit("header"))
              .when(~is_four_digit_year(year), F.lit("bad_year"))
              .when(mag.isNull(), F.lit("bad_mag"))
              .when(~is_named_region(region), F.lit("no_region")))
    return (raw.select(*[F.col(c) for c in keep], reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def reject_summary(raw: DataFrame) -> DataFrame:
    """Rejected rows counted per export file and reason: a data-quality report of a load."""
    return (catalog_rejects(raw, keep=("file_name",))
            .groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("num_rows")))


# Export files are named ``quakes_YYYY_NNNNN.csv`` after the year they were exported for.
EXPORT_FILE_YEAR = r"^quakes_([0-9]{4})_"


def late_file_lines(raw: DataFrame) -> DataFrame:
    """Valid events whose year differs from the year their export file was named for.

    One row per (file, event year) with the number of such lines, so late-arriving (or
    misfiled) events can be traced to the exports that carried them.
    """
    file_year = F.regexp_extract(F.col("file_name"), EXPORT_FILE_YEAR, 1)
    events = flag_valid_events(raw, keep=("file_name",)).withColumn("file_year", file_year)
    late = F.col("valid") & (F.col("file_year") != "") & (F.col("year") != F.col("file_year"))
    return (events.groupBy("file_name", "file_year", "year").agg(F.count_if(late).alias("num_lines"))
            .where(F.col("num_lines") > 0))
