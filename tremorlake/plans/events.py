"""Jobs over single events of the catalog: the event table, aftershocks, and what the independent
quakes tell about each region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake import workspace
from tremorlake.operators import aftershocks, events, seismicity
from tremorlake.sources import stored
from tremorlake.sources.tables import CATALOG, read_table


def store_event_catalog(raw: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Store the event table and the rows left out of it as new versions under ``root``.

    Returns both read back: the events, with the export file and line that each came from, and the
    left-out rows with their reason.
    """
    found = events.event_catalog(raw, keep=events.LINE)
    kept = stored.publish_version(found, f"{root}/events", found.schema)
    rest = events.left_out(raw, kept)
    return kept, stored.publish_version(rest, f"{root}/left-out", rest.schema)


def event_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quake once, in its newest revision, stored for later queries beside the rows left out."""
    kept, _ = store_event_catalog(read_table(spark, data_dir, CATALOG), workspace.fresh_dir(spark, "event-catalog"))
    return kept.select(*events.EVENT_COLUMNS)


def _with_mainshocks(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = events.event_catalog(read_table(spark, data_dir, CATALOG))
    return aftershocks.with_mainshocks(catalog.select("id", "event_time", "year", "region", "mag", "latitude", "longitude"))


def aftershock_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with whether it is an aftershock, and of which quake."""
    return _with_mainshocks(spark, data_dir).drop("latitude", "longitude")


def region_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a major quake is to be expected in each region."""
    return seismicity.recurrence(seismicity.independent_quakes(_with_mainshocks(spark, data_dir)))


def rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each region's rate of independent quakes changed, and from what to what."""
    return seismicity.rate_changes(seismicity.independent_quakes(_with_mainshocks(spark, data_dir)))


def magnitude_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest magnitude from which each region's catalog is complete."""
    return seismicity.completeness(events.event_catalog(read_table(spark, data_dir, CATALOG)))


def hazard_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strong independent quakes to expect at each place on the globe."""
    return seismicity.hazard_map(seismicity.independent_quakes(_with_mainshocks(spark, data_dir), least_mag=5.0))


def region_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's forecast for every month of the last year, beside what came."""
    return seismicity.region_forecasts(events.event_catalog(read_table(spark, data_dir, CATALOG)))
