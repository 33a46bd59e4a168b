"""Corpus tables of a data folder, and written intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake import workspace
from tremorlake.sources.tables import read_table

DOCUMENTS = "documents"
PAGES = "pages"
BENCHMARK = "benchmark"
LABELS = "labels"
CONVERSATIONS = "conversations"

__all__ = ["BENCHMARK", "CONVERSATIONS", "DOCUMENTS", "LABELS", "PAGES", "read_table", "written"]


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Later steps then start from files that every executor can reach: work is neither repeated
    nor lost with an executor. The schema is given to the reader, so no file is opened for it.
    """
    spark = df.sparkSession
    path = workspace.fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
