"""The corpus operators applied to the tables of a data folder.

Each function takes a session and a folder and returns one row per input row (packing: per piece).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorlake.llm import (conversation_repair, decontamination, html_text, language, lexical_search, lm_scoring, mixing,
                            near_duplicates, packing, quality_model, quality_rules, url_filter)
from tremorlake.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES, read_table

URL_RULES = ("allow org/", "block example.org/es/", "block example.org/en/1", "allow com/fr/", "block com/de/")
TOKENIZER = "word_bpe_49k.json"
# A document counts as good from this probability on.
GOOD = 0.7
# Weights that sources get in turn, in the order of their names, and how much of the corpus the mix takes.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(doc_id: str, folds: int) -> Column:
    """Fixed fold of a document, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every page's URL, with the rule that decided."""
    return url_filter.judged_urls(read_table(spark, data_dir, PAGES), url_filter.rule_table(spark, URL_RULES))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a network trained on all of them."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return lm_scoring.pseudo_likelihood(docs, lm_scoring.trained_network(docs))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four of five folds; the fifth is held out."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    model = language.fitted_languages(docs.where(_fold("doc_id", 5) != 0))
    found = language.with_language(docs, model)
    return found.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by shingles of four words."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, DOCUMENTS), shingle_words=4)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = html_text.extracted_pages(read_table(spark, data_dir, PAGES))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = quality_rules.judged_documents(read_table(spark, data_dir, DOCUMENTS))
    return judged.select(*[c for c in judged.columns if c != "distance"], "distance")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in the training sequences."""
    pieces = packing.packed_documents(read_table(spark, data_dir, DOCUMENTS), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and of which items."""
    hits = decontamination.benchmark_hits(read_table(spark, data_dir, DOCUMENTS), read_table(spark, data_dir, BENCHMARK))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from three of four folds; one is held out."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    labels = read_table(spark, data_dir, LABELS).where(_fold("doc_id", 4) != 2)
    scores = quality_model.scored(docs.select("doc_id", "text"), quality_model.fitted_model(docs, labels))
    return scores.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "score",
                         F.when(F.col("score") >= GOOD, 1).otherwise(0).alias("predicted"))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, repair and a digest of the repaired turns for every one of ``conversations``, also those
    without ``turns``."""
    repair = conversation_repair.repaired(turns)
    report = repair.report.withColumnRenamed("conv", "conv_id")
    texts = conversation_repair.digests(repair.turns).withColumnRenamed("conv", "conv_id")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (conversations.select("conv_id").distinct().join(report, "conv_id", "left").join(texts, "conv_id", "left")
            .select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return lexical_search.ranked_documents(read_table(spark, data_dir, DOCUMENTS), read_table(spark, data_dir, BENCHMARK))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often every document is taken when sources are mixed by weight."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source")))
    weight = F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), (place - 1) % len(SOURCE_WEIGHTS))
    weights = docs.select("source").distinct().select("source", weight.alias("weight"))
    return mixing.mixture(docs, weights, share=MIX_SHARE)
