"""Batch layer jobs over the raw catalog table: cleaning steps, the per region and year view,
its single measures, the quarantine list, the top 20, stored tables and yearly extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake import workspace
from tremorlake.functions.catalog import cast_magnitude as cast_mag_expr
from tremorlake.functions.catalog import derive_region as region_expr
from tremorlake.functions.catalog import derive_year as year_expr
from tremorlake.functions.catalog import is_four_digit_year
from tremorlake.functions.keys import composite_key as key_expr
from tremorlake.operators import clean, ranking, stats, trends
from tremorlake.schemas import CATALOG_COLUMNS
from tremorlake.sources import stored
from tremorlake.sources.catalog_csv import read_catalog_csv, register_catalog_table
from tremorlake.sources.tables import CATALOG, read_table

ROW_ID = ("file_name", "line_no")
BATCH_VIEW_TABLE = "quake_region_year_view"
RAW_CATALOG_TABLE = "quake_catalog_raw"


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CATALOG)


def region_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each region and year: number of quakes, mean and largest magnitude, strong quakes."""
    return stats.region_year_stats(_catalog(spark, data_dir))


def count_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of valid catalog events per region and year, repeats included."""
    return stats.region_year_measure(_catalog(spark, data_dir), "num_quakes")


def mean_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean magnitude of valid catalog events per region and year."""
    return stats.region_year_measure(_catalog(spark, data_dir), "avg_mag")


def max_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest magnitude of valid catalog events per region and year."""
    return stats.region_year_measure(_catalog(spark, data_dir), "max_mag")


def count_strong_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of valid catalog events of magnitude 5.0 or more per region and year."""
    return stats.region_year_measure(_catalog(spark, data_dir), "num_strong_quakes")


def filter_named_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events grouped first, then groups without a named region dropped."""
    return stats.region_year_stats_after_grouping(_catalog(spark, data_dir))


def top_region_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 region-year rows of the batch view with the most quakes."""
    return ranking.top_region_years(region_year_stats(spark, data_dir))


def derive_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year text of each catalog row: the first four characters of its time."""
    raw = _catalog(spark, data_dir)
    return raw.select(*ROW_ID, year_expr(F.col("event_time")).alias("year"))


def derive_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region of each catalog row: the trimmed text after the last comma of its place."""
    raw = _catalog(spark, data_dir)
    return raw.select(*ROW_ID, region_expr(F.col("place")).alias("region"))


def cast_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric magnitude of each catalog row, null when the text is not a number."""
    raw = _catalog(spark, data_dir)
    return raw.select(*ROW_ID, cast_mag_expr(F.col("mag")).alias("mag"))


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog without repeated header lines and rows that have no time."""
    return clean.drop_header_rows(_catalog(spark, data_dir))


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows reduced to time, year text, numeric magnitude and region."""
    return clean.enrich_events(_catalog(spark, data_dir), keep=ROW_ID)


def filter_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched catalog rows with a magnitude and a four-digit year."""
    return clean.filter_valid_events(clean.enrich_events(_catalog(spark, data_dir), keep=ROW_ID))


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched catalog rows with their serving key, region + '_' + year."""
    enriched = clean.enrich_events(_catalog(spark, data_dir), keep=ROW_ID)
    return enriched.select(*ROW_ID, "region", "year",
                           key_expr(F.col("region"), F.col("year")).alias("region_year"))


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog row the batch view leaves out, with the first reason that excludes it."""
    return clean.catalog_rejects(_catalog(spark, data_dir), keep=ROW_ID)


def store_batch_view(view: DataFrame, root: str, table_name: str = BATCH_VIEW_TABLE) -> DataFrame:
    """Overwrite the stored batch view (ORC, versions kept under ``root``) and return it read
    back by name."""
    return stored.overwrite_table(view, table_name, root, fmt="orc")


def orc_overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch view stored as a columnar table, replacing earlier content, read back."""
    root = workspace.fresh_dir(spark, "batch-view")
    return store_batch_view(region_year_stats(spark, data_dir), root)


# Default selection of the yearly extract: whole years 2015 to 2024, magnitude 4.0 or more.
EXTRACT_FIRST_YEAR, EXTRACT_LAST_YEAR, EXTRACT_MIN_MAG = 2015, 2024, 4.0


def select_years(raw: DataFrame, first: int = EXTRACT_FIRST_YEAR, last: int = EXTRACT_LAST_YEAR,
                 min_mag: float = EXTRACT_MIN_MAG) -> DataFrame:
    """Raw rows of whole years ``first`` to ``last`` at or above ``min_mag``, plus ``year``."""
    year = year_expr(F.col("event_time"))
    mag = cast_mag_expr(F.col("mag"))
    in_range = (is_four_digit_year(year) & (year.try_cast("int") >= first) & (year.try_cast("int") <= last)
                & (mag >= F.lit(min_mag)))
    return raw.where(in_range).withColumn("year", year)


def yearly_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows of 2015 to 2024 with magnitude at least 4.0, written one folder per year."""
    raw = _catalog(spark, data_dir)
    selected = select_years(raw)
    folder = workspace.fresh_dir(spark, "yearly-extract")
    schema = selected.schema
    back = stored.write_by_year(selected, folder, schema)
    return back.select(*raw.columns, "year")


def csv_directory_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV export file in ``folder`` as the 22 text columns plus the file name."""
    return read_catalog_csv(spark, folder)


def external_table_scan(spark: SparkSession, folder: str,
                        table_name: str = RAW_CATALOG_TABLE) -> DataFrame:
    """Register ``folder`` as a named external table and read it by name through SQL."""
    register_catalog_table(spark, table_name, folder)
    return spark.sql(f"SELECT {', '.join(CATALOG_COLUMNS)} FROM {table_name}")


def batch_layer_job(spark: SparkSession, folder: str, table_name: str = BATCH_VIEW_TABLE,
                    table_root: str | None = None, show_top: bool = True) -> DataFrame:
    """The whole batch layer over a folder of CSV exports.

    Read the files with the fixed 22-column text schema, clean them, build the per region
    and year view, overwrite the stored view, and show its top 20 rows. Returns the stored
    view read back.
    """
    raw = read_catalog_csv(spark, folder, with_file_name=False)
    stored_view = store_batch_view(stats.region_year_stats(raw),
                                   table_root or workspace.fresh_dir(spark, "batch-view"), table_name)
    if show_top:
        ranking.top_region_years(stored_view).show(ranking.TOP_K, truncate=False)
    return stored_view



def catalog_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected catalog rows counted per export file and reason."""
    return clean.reject_summary(_catalog(spark, data_dir))


def late_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events filed under another year's export, per file and event year."""
    return clean.late_file_lines(_catalog(spark, data_dir))


def region_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and year, quakes and strong quakes with the change from the previous year."""
    return trends.region_trend(region_year_stats(spark, data_dir))


def catalog_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog events revised after first publication, with their magnitude change."""
    return trends.catalog_revisions(_catalog(spark, data_dir))


def strong_event_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, the share of strong quakes over all years with a 95% confidence interval."""
    return trends.strong_event_share(region_year_stats(spark, data_dir))


def region_year_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and year, the median and 90th-percentile magnitude of valid events."""
    return trends.region_year_percentiles(clean.flag_valid_events(_catalog(spark, data_dir)))
