"""The event table: every quake of the raw catalog once, in its newest revision, with typed columns.

Exports repeat lines and carry revisions of earlier events. What counts is the rows of the batch
view; among those with one id, the version updated last is taken whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions.catalog import cast_integer, cast_magnitude, derive_region, derive_year
from tremorlake.operators.clean import catalog_rejects, is_data_row, is_named_region, is_valid_event

DOUBLES = ("latitude", "longitude", "depth", "mag", "gap", "dmin", "rms", "horizontal_error", "depth_error", "mag_error")
INTEGERS = ("nst", "mag_nst")
EVENT_COLUMNS = (
    "id", "event_time", "year", "region", "latitude", "longitude", "depth", "mag", "mag_type", "nst", "gap", "dmin", "rms",
    "net", "updated", "place", "event_type", "horizontal_error", "depth_error", "mag_error", "mag_nst", "status",
    "location_source", "mag_source",
)
LINE = ("file_name", "line_no")


def _counted() -> Column:
    """True for rows that the batch view counts."""
    year, mag = derive_year(F.col("event_time")), cast_magnitude(F.col("mag"))
    return is_data_row(F.col("event_time")) & is_valid_event(mag, year) & is_named_region(derive_region(F.col("place")))


def _has_id() -> Column:
    return F.col("id").isNotNull() & (F.col("id") != "")


def newest_versions(raw: DataFrame) -> DataFrame:
    """The raw row of each event's newest version.

    Updates compare as text, null lowest; ties go to the last export file and its last line. Spark keeps one
    row per id in each task before it shuffles, so an id with many versions costs one row a task.
    """
    newest = Window.partitionBy("id").orderBy(F.desc("updated"), F.desc("file_name"), F.desc("line_no"))
    return (raw.where(_counted() & _has_id()).withColumn("_version", F.row_number().over(newest))
            .where("_version = 1").drop("_version"))


def event_catalog(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each event once, with numbers as numbers (null where the text is none), its year and its region.

    ``keep`` names raw columns to carry in addition, such as the export file and line.
    """
    typed = ({c: cast_magnitude(F.col(c)) for c in DOUBLES} | {c: cast_integer(F.col(c)) for c in INTEGERS}
             | {"year": derive_year(F.col("event_time")), "region": derive_region(F.col("place"))})
    return newest_versions(raw).select(*[typed.get(c, F.col(c)).alias(c) for c in EVENT_COLUMNS], *keep)


def left_out(raw: DataFrame, events: DataFrame) -> DataFrame:
    """Rows that didn't become an event: (file_name, line_no, id, reason).

    Reasons are those of the batch view, ``no_id``, and ``older_version`` for rows whose id is in ``events``
    (an event table with export file and line) with another line. A repeat of the very line kept isn't listed.
    """
    rejected = catalog_rejects(raw, keep=(*LINE, "id"))
    counted = raw.where(_counted()).select(*LINE, "id")
    kept = events.select("id", *[F.col(c).alias(f"_{c}") for c in LINE])
    same_line = F.col("file_name").eqNullSafe(F.col("_file_name")) & F.col("line_no").eqNullSafe(F.col("_line_no"))
    older = counted.where(_has_id()).join(kept, "id").where(~same_line).select(*LINE, "id", F.lit("older_version").alias("reason"))
    return (rejected.unionByName(counted.where(~_has_id()).withColumn("reason", F.lit("no_id"))).unionByName(older))
