"""Query layer jobs: validate lookup requests, fetch both views by key, merge and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake import workspace

from tremorlake.operators import aliases, lookup
from tremorlake.operators.alerts import region_names
from tremorlake.operators.counters import split_messages
from tremorlake.operators.serving import cells_to_rows, speed_cells_to_rows
from tremorlake.plans.speed import live_counter_rows
from tremorlake.operators.stats import region_year_stats
from tremorlake.sources.tables import CATALOG, MESSAGES, REQUESTS, SERVING_SNAPSHOT, STORE_CELLS, read_table
from tremorlake.streaming.speed_layer import open_counters


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REQUESTS)


def _serving(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SERVING_SNAPSHOT)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lookup request, accepted when region and year are non-empty, with its key."""
    return lookup.validate_requests(_requests(spark, data_dir))


def batch_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving row of each accepted request's exact key, with whether one was found."""
    return lookup.batch_lookup(_requests(spark, data_dir), _serving(spark, data_dir))


def speed_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live counters of each accepted request's exact key, null when it has none."""
    return lookup.speed_lookup(_requests(spark, data_dir), live_counter_rows(spark, data_dir))


def merge_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch plus live counts for every accepted request; mean and max from the batch view."""
    return lookup.merge_views(_requests(spark, data_dir), _serving(spark, data_dir),
                              live_counter_rows(spark, data_dir))


def merge_with_fallback(requests: DataFrame, serving: DataFrame, open_counters,
                        materialize_to: str | None = None) -> DataFrame:
    """The bulk merge, answering from the batch side alone when the live table cannot be
    read (with a warning); a batch side that cannot be read fails the job."""
    return lookup.merge_views(requests, serving, lookup.open_live_side(open_counters, materialize_to))


def merge_batch_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bulk merge when the live counter table cannot be read.

    The live table is opened at a location the speed layer has never written, so opening
    fails, a warning is logged, and the merge answers from the batch side alone.
    """
    never_written = workspace.fresh_dir(spark, "speed-table")
    return merge_with_fallback(_requests(spark, data_dir), _serving(spark, data_dir),
                               lambda: open_counters(spark, never_written))


def merged_all_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged statistics for every key of the serving table or the live counters."""
    return lookup.merged_all_keys(_serving(spark, data_dir), live_counter_rows(spark, data_dir))


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged lookup rows rendered as the six report fields."""
    return lookup.format_report(merge_views(spark, data_dir))


def stats_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole lookup flow over the key-value export: validate requests, read the batch and
    live cells, add the counts and render the report."""
    cells = read_table(spark, data_dir, STORE_CELLS)
    merged = merge_with_fallback(_requests(spark, data_dir), cells_to_rows(cells),
                                 lambda: speed_cells_to_rows(cells),
                                 materialize_to=workspace.fresh_dir(spark, "live-side"))
    return lookup.format_report(merged)


def region_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog's name for every region name that it, the serving table, the live topic or a request uses."""
    catalog = region_year_stats(read_table(spark, data_dir, CATALOG)).select(F.col("region").alias("name"), "num_quakes")
    live = split_messages(read_table(spark, data_dir, MESSAGES)).where("accepted")
    others = [region_names(_serving(spark, data_dir)), live, _requests(spark, data_dir)]
    first, *rest = [t.select(F.col("region").alias("name")).distinct() for t in others]
    for names in rest:
        first = first.unionByName(names)
    return aliases.official_names(catalog, first)
