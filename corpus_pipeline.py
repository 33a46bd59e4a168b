"""From raw documents to packed training sequences.

Five stages, each a function of a session, the documents left so far and the folder of input tables.
All but the last return the columns of ``documents`` for those that they keep. `run` writes what
each stage returns and gives it to the next one from there, so a lost executor costs no earlier stage.

Stages that hand texts to Python set the session's Arrow batches to BATCH_BYTES: Spark and a Python
worker hold each batch at the same time, and larger ones are no faster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.llm import decontamination, near_duplicates, packing, quality_model, quality_rules
from tremorlake.llm.queries import GOOD, tokenizer_file
from tremorlake.llm.tables import BENCHMARK, DOCUMENTS, LABELS, read_table, written

BATCH_BYTES = "2m"


def _with_small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the classifier, learned from all labels, takes for low quality."""
    _with_small_batches(spark)
    model = quality_model.fitted_model(docs, read_table(spark, data_dir, LABELS))
    return docs.where(quality_model.probability(F.col("text"), model) >= GOOD)


def reject_outliers(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    judged = quality_rules.judged_documents(docs, carried=docs.columns)
    return judged.where("kept").select("carried.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    _with_small_batches(spark)
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that repeat passages of the benchmark."""
    _with_small_batches(spark)
    return decontamination.without_benchmark(docs, read_table(spark, data_dir, BENCHMARK))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenizes the documents and packs them into training sequences."""
    _with_small_batches(spark)
    return packing.packed_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", reject_low_quality),
    ("quality rules", reject_outliers),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the documents that all stages keep."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
