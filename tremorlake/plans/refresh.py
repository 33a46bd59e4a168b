"""The full Lambda cycle: rebuild the batch view, publish it, catch the live layer up, and
report every lookup request from both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake import workspace
from tremorlake.operators import lookup
from tremorlake.operators.stats import region_year_stats
from tremorlake.plans.batch import store_batch_view
from tremorlake.plans.serving import current_serving, publish_serving
from tremorlake.plans.speed import messages_stream
from tremorlake.sources import stored
from tremorlake.sources.tables import CATALOG, REQUESTS, SERVING_SNAPSHOT, read_table
from tremorlake.streaming.speed_layer import catch_up


def refresh_and_report(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Overwrite the stored batch view, publish it over the serving table as a new version,
    bring the live counter table to the end of the topic, and report every request.

    The serving table's newest version under ``work_dir`` is the one the load goes over; the
    given snapshot stands in for it until a first version exists.

    An event present both in the catalog and on the topic counts twice: the topic carries
    no id to match on.
    """
    view = store_batch_view(region_year_stats(read_table(spark, data_dir, CATALOG)), f"{work_dir}/batch-view")
    serving_root = f"{work_dir}/serving"
    current = current_serving(spark, serving_root, initial=read_table(spark, data_dir, SERVING_SNAPSHOT))
    serving = publish_serving(view, current, serving_root)
    counters = catch_up(spark, messages_stream(spark, data_dir), f"{work_dir}/speed-table")
    merged = lookup.merge_views(read_table(spark, data_dir, REQUESTS), serving, counters)
    return lookup.format_report(merged)


def lambda_refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the batch view, catch the live layer up, and report every request."""
    return refresh_and_report(spark, data_dir, workspace.fresh_dir(spark, "refresh"))


FIGURES = ["num_quakes", "num_strong_quakes", "avg_mag", "max_mag"]


def recurring_refresh(catalog: DataFrame, messages: DataFrame, initial_serving: DataFrame, work_dir: str) -> DataFrame:
    """One run of a refresh that is repeated over the same ``work_dir``, and what it changed.

    The run overwrites the stored batch view with that of ``catalog``, publishes it over the serving table, and counts the
    messages that the stream ``messages`` holds since the last run. All three tables stay for the next run;
    ``initial_serving`` stands in for the serving table before the first. Returns one row per region_year
    of either table: counts of both added up, mean and largest magnitude from the serving table, and the
    counts after the last completed run, null for a key that it didn't have.

    A run that broke off can be repeated: messages count once, and tables are replaced as a whole.
    """
    spark = catalog.sparkSession
    view = store_batch_view(region_year_stats(catalog), f"{work_dir}/batch-view")
    serving = publish_serving(view, current_serving(spark, f"{work_dir}/serving", initial_serving), f"{work_dir}/serving")
    counters = catch_up(spark, messages, f"{work_dir}/speed-table")
    figures = lookup.merged_all_keys(serving, counters).select("region_year", *FIGURES)
    root = f"{work_dir}/figures"
    previous = stored.read_latest(spark, root, figures.schema)
    if previous is None:
        previous = spark.createDataFrame([], figures.schema)
    now = stored.publish_version(figures, root, figures.schema)
    return now.join(previous.select("region_year", *[F.col(c).alias(f"previous_{c}") for c in FIGURES[:2]]), "region_year", "left")
