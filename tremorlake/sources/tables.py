"""Named input tables: one Parquet file or folder per table inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOG = "quake_catalog"
SUBMISSIONS = "quake_submissions"
MESSAGES = "quake_messages"
REQUESTS = "stats_requests"
SERVING_SNAPSHOT = "serving_snapshot"
STORE_CELLS = "store_cells"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
