"""Documents of several sources mixed to target weights.

Every document gets a key from a hash, which puts each source in a random but repeatable order.
The keys of a source are cut into ranges; the words of each range are summed, and running sums over
the ranges find the one in which the source's budget ends. Sorting that range alone gives the
document at which the source is cut. A budget beyond the source's size takes whole epochs first.

A source has about as many ranges as each range has documents, so neither the sums nor the range
that is sorted grows beyond the square root of the source. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
SEED = 17
_KEY_BITS = 31  # leading bits of a key that choose its range


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float = 1.0, most_epochs: float = 2.0) -> DataFrame:
    """``sources`` (source_size, weight, ...) with ``target``: words to take of each.

    Together they take ``share`` of all words, in proportion to their weights. No target exceeds
    ``most_epochs`` times its source; what the others leave over goes to the rest by weight. That is
    the level at which every source takes its weight times the level or its limit: the highest that
    results from giving the sources with the lowest limits per weight their limits first. Sources
    without a weight above 0 get nothing.
    """
    limit = F.when(F.col("weight") > 0, most_epochs * F.col("source_size")).otherwise(0.0)
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(0.0)
    every = Window.partitionBy(F.lit(0))
    order = every.orderBy(F.col("_limit") / F.nullif("_weight", F.lit(0.0)), "_limit", "_weight")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    return (sources.withColumns({"_limit": limit, "_weight": weight})
            .withColumn("_left", share * F.sum("source_size").over(every) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
            .withColumn("_level", F.try_divide("_left", F.sum("_weight").over(after)))
            .withColumn("target", F.least("_limit", F.coalesce(F.max("_level").over(every), F.lit(0.0)) * F.col("_weight")))
            .drop("_limit", "_weight", "_left", "_level"))


def _keyed(docs: DataFrame, id_col: str, text_col: str, source_col: str, *more: Column) -> DataFrame:
    key = F.xxhash64(F.lit(SEED), id_col, text_col).bitwiseAND(F.lit((1 << 63) - 1))
    return docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                       key.alias("key"), *more)


def _range(key: Column, ranges: Column) -> Column:
    return F.shiftright(F.shiftright(key, 63 - _KEY_BITS) * ranges, _KEY_BITS)


def _running(by: str, words: str, *group: str) -> Column:
    """Sum of ``words`` in the rows of ``group`` before this one in the order of ``by``."""
    return F.sum(words).over(Window.partitionBy(*group).orderBy(by).rowsBetween(Window.unboundedPreceding, 0)) - F.col(words)


def _cuts(slim: DataFrame, weights: DataFrame, share: float, most_epochs: float) -> DataFrame:
    """One row per source: its size, target, whole epochs, and the key where the last epoch ends."""
    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    weights = weights.groupBy(F.col("source").alias("_source")).agg(F.max("weight").alias("weight"))
    weighed = sizes.join(weights, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    budget = F.round("target").cast("long")
    targets = source_targets(weighed, share, most_epochs).select(
        F.col("source").alias("_source"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).alias("epochs"),
        F.when(F.col("source_size") > 0, budget % F.col("source_size")).otherwise(0).alias("rest"),
        F.ceil(F.sqrt("rows")).alias("ranges"), F.monotonically_increasing_id().alias("n"))
    targets = written(targets, "targets")
    ranged = (slim.join(targets.where("rest > 0"), F.col("source").eqNullSafe(F.col("_source")))
              .select("n", "key", "size", "rest", _range(F.col("key"), F.col("ranges")).alias("range")))
    found = (ranged.groupBy("n", "range", "rest").agg(F.sum("size").alias("words"))
             .withColumn("before", _running("range", "words", "n"))
             .where("before < rest and rest <= before + words").select("n", "range", "before"))
    last = (ranged.join(written(found, "ranges"), ["n", "range"])
            .groupBy("n", "key", "rest", "before").agg(F.sum("size").alias("words"))
            .withColumn("before", F.col("before") + _running("key", "words", "n"))
            .where("before < rest and rest <= before + words")
            .select("n", F.col("key").alias("cut"), (F.col("rest") - F.col("before")).alias("cut_take"),
                    F.col("words").alias("cut_words")))
    return written(targets.join(last, "n", "left"), "cuts")


def _taken() -> Column:
    part = F.floor(F.col("cut_take") * F.col("size") / F.col("cut_words"))
    return (F.col("epochs") * F.col("size") + F.when(F.col("key") < F.col("cut"), F.col("size"))
            .when(F.col("key") == F.col("cut"), part).otherwise(0)).cast("long")


def mixture(docs: DataFrame, weights: DataFrame, share: float = 1.0, most_epochs: float = 2.0,
            id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words the mix takes of each document, repeats counted; one row per document row.

    ``weights`` (source, weight) says in which proportion sources are mixed; of a source named twice
    the larger weight counts, and sources without one aren't taken. See `source_targets` for ``share`` and
    ``most_epochs``. Returns (id, source, size, source_size, target, taken): a source's taken words add up to its
    target, rounded, and the last document taken is cut inside. Null texts have no words, and a null
    source is a source of its own. Rows that are equal in id and text are cut alike, so at
    the end of a budget they can miss it by a word each. Reruns give the same mix.
    """
    slim = written(_keyed(docs, id_col, text_col, source_col), "sizes")
    cuts = _cuts(slim, weights, share, most_epochs)
    return (slim.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", _taken().alias("taken")))


def mixed_documents(docs: DataFrame, weights: DataFrame, share: float = 1.0, most_epochs: float = 2.0,
                    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, once for each time they are taken.

    The document at which a source is cut ends with its first words, joined by spaces. Only one row
    per source is joined to the documents, so their texts aren't shuffled. See `mixture`.
    """
    slim = written(_keyed(docs, id_col, text_col, source_col), "sizes")
    cuts = _cuts(slim, weights, share, most_epochs)
    rows = _keyed(docs, id_col, text_col, source_col, F.struct("*").alias("row"))
    taken = (rows.join(cuts, F.col("source").eqNullSafe(F.col("_source"))).withColumn("taken", _taken()).where("taken > 0")
             .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")))))
    left = (F.col("taken") - (F.col("epoch") - 1) * F.col("size")).cast("int")
    text = F.col(f"row.{text_col}")
    start = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(WORD), 0), 1, left), " ")
    return (taken.withColumn("row", F.col("row").withField(text_col, F.when(left < F.col("size"), start).otherwise(text)))
            .select("row.*"))
