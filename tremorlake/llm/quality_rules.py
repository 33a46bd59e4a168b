"""Documents whose statistics are outliers among those of their language and source.

Counts over a document's whole text become a vector of five transformed statistics. For every
language and source, a robust centre and covariance are estimated from the three quarters of the
documents that lie closest together (the minimum covariance determinant), so junk in the group
doesn't widen what counts as normal. Documents too far away by Mahalanobis distance are rejected.
The same is estimated for every language and for all documents, and the fewer documents a source
has, the more its documents are judged by those.

All of it is DataFrame expressions. The estimation passes read a slim written table of vectors,
reduce it with partial aggregates, and keep one row of parameters per group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.tables import written

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# Group of this many documents whose own estimate counts half; it counts less the smaller a group is.
HALF_TRUSTED = 200
CORE_SHARE = 0.75
STEPS = 3
# Squared distance, in units where a normal group's median is that of five independent statistics.
CUTOFF = 60.0
_MEDIAN_CHI2_5 = 4.3515

# Each statistic with the least standard deviation that it is taken to have, so that a group whose
# documents are all alike in it doesn't reject the first that differs a little.
STATISTICS = {
    "x_length": (lambda: F.log1p("n_words"), 0.5),
    "x_word": (lambda: F.log(F.col("word_chars") / F.col("n_words")), 0.08),
    "x_symbols": (lambda: F.log1p(20 * F.col("n_symbols") / F.col("n_words")), 0.25),
    "x_lines": (lambda: F.log1p(F.col("n_dup_lines")), 0.5),
    "x_repeats": (lambda: F.sqrt(F.col("n_repeat_words") / F.col("n_words")), 0.12),
}
_X = list(STATISTICS)
_PAIRS = [(i, j) for i in range(len(_X)) for j in range(i + 1)]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def text_statistics(text: Column) -> Column:
    """Counts over a whole text, as a struct: n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words, all long.

    Words are runs of anything but ASCII white space, and word_chars their code points. A line
    counts as repeated if it has a word and equals an earlier line; a word, if it lies in three
    consecutive words that occur at least twice in the text. Null counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    # Plain replacements and splits are several times faster than splitting by a pattern.
    spaced = F.replace(F.when(text.rlike(r"[\x09\x0B-\x0D]"), F.translate(text, "\t\x0b\x0c\r", "    "))
                       .otherwise(text), F.lit("\n"), F.lit(" "))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    symbols = F.when(text.rlike(r"[#*$%&|<>]"), F.length(F.regexp_replace(text, "[^#*$%&|<>]+", ""))).otherwise(0)

    def counts(spaced: Column) -> Column:
        return _with(F.filter(F.split(spaced, " "), lambda w: w != ""), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.replace(spaced, F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
            symbols.cast("long").alias("n_symbols"),
            _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words")))

    return _with(spaced, counts)


# A row's array of words can't be longer: Spark holds a row in under 2 GB, at 16 bytes or more a word.
_PLACE_BITS = 27


def _repeated_words(words: Column) -> Column:
    """Number of words inside windows of three that occur more than once."""
    starts = F.sequence(F.lit(0), F.size(words) - 3)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(h: Column) -> Column:
        # Part of the hash above the place sorts equal windows together as plain numbers.
        placed = F.sort_array(F.transform(h, lambda x, i: F.shiftleft(x, _PLACE_BITS).bitwiseOR(i.cast("long"))))

        def place(x: Column) -> Column:
            return x.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).cast("int")

        def same(x: Column, other: Column) -> Column:
            return F.coalesce((F.shiftright(x.bitwiseXOR(other), _PLACE_BITS) == 0)
                              & (F.get(h, place(x)) == F.get(h, place(other))), F.lit(False))

        again = _with(placed, lambda p: F.filter(p, lambda x, i: same(x, F.get(p, i + 1)) | same(x, F.get(p, i - 1))))
        at = F.sort_array(F.transform(again, place))
        # A window adds its words up to where the next one starts.
        return _with(at, lambda a: F.aggregate(
            F.transform(a, lambda x, i: F.least(F.lit(3), F.get(a, i + 1) - x)), F.lit(0), lambda total, n: total + n))

    return F.when(F.size(words) < 4, 0).otherwise(_with(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def judged_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     source_col: str = "source", cutoff: float = CUTOFF, carried: Sequence[str] = ()) -> DataFrame:
    """(id, the five counts of `text_statistics`, base_failed, distance, kept) for every row.

    ``base_failed`` marks texts of under 50 words and those with over half of their words in
    repeated windows; they are never kept. All others are kept unless ``distance``, their squared
    Mahalanobis distance, is over ``cutoff``. It is a weighted mean of the distances from their
    language and source, from their language and from all documents. A null language or source
    counts as one of its own. Repeated rows and rows that share an id are judged each for itself. Columns
    named in ``carried`` come along as a struct of that name.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
                       F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"), F.struct(*carried).alias("carried") if carried else F.lit(0).alias("carried"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    rows = written(rows.select("id", "lang", "source", "carried", text_statistics(F.col("text")).alias("s"))
                   .select("id", "lang", "source", "carried", "s.*")
                   .withColumn("base_failed", failed)
                   .withColumns({name: F.when(~F.col("base_failed"), make()) for name, (make, _) in STATISTICS.items()}),
                   "statistics")
    vectors = written(rows.where("NOT base_failed").select(F.explode(F.array(*[g() for g in _GROUPS.values()])).alias("group"), *_X),
                      "vectors")
    # Written tables of known size: Spark sends them to every task if they are small, and splits
    # frequent sources otherwise.
    parameters = written(_parameters(rows, _robust_shapes(vectors)), "parameters")
    distance = sum((F.col(f"w_{g}") * F.coalesce(_distance(f"{g}.") / F.col(f"{g}.scale"), F.lit(0.0)) for g in _GROUPS),
                   F.lit(0.0))
    return (rows.join(parameters, ["lang", "source"]).withColumn("distance", F.when(~F.col("base_failed"), distance))
            .select(F.col("id").alias(id_col), *counts, "base_failed", "distance", *(["carried"] if carried else []),
                    (~F.col("base_failed") & F.coalesce(F.col("distance") <= cutoff, F.lit(True))).alias("kept")))


# Names of the groups that judge a document, from the narrowest to the widest.
_GROUPS = {"own": lambda: F.to_json(F.array("lang", "source")), "language": lambda: F.to_json(F.array("lang")),
           "all": lambda: F.lit("[]")}


def _parameters(rows: DataFrame, shapes: DataFrame) -> DataFrame:
    """Per language and source: the shapes of its three groups as structs, and how much each counts."""
    def trust(n: str) -> Column:
        return F.pow(F.col(n), 2) / (F.pow(F.col(n), 2) + HALF_TRUSTED ** 2)

    sizes = rows.groupBy("lang", "source").agg(F.count_if(~F.col("base_failed")).alias("n"))
    totals = sizes.groupBy("lang").agg(F.sum("n").alias("total"))
    found = (sizes.join(totals, "lang").withColumn("w_own", trust("n"))
             .withColumn("w_language", (1 - F.col("w_own")) * trust("total"))
             .withColumn("w_all", 1 - F.col("w_own") - F.col("w_language")))
    for name, group in _GROUPS.items():
        shape = shapes.select(F.col("group").alias(f"g_{name}"), F.struct(*shapes.columns[1:]).alias(name))
        found = found.withColumn(f"g_{name}", group()).join(shape, f"g_{name}", "left")
    return found.select("lang", "source", *_GROUPS, *[f"w_{g}" for g in _GROUPS])


def _robust_shapes(vectors: DataFrame) -> DataFrame:
    """Centre and covariance factor of each group's core, and the scale of its distances.

    Starts from medians and median deviations; each step takes the closest CORE_SHARE of a group
    and estimates anew from them, which never makes the covariance determinant larger.
    """
    middle = written(vectors.groupBy("group").agg(*[F.percentile_approx(x, 0.5).alias(f"m_{x}") for x in _X]), "centres")
    near = vectors.join(middle, "group")
    spread = near.groupBy("group").agg(*[
        F.percentile_approx(F.abs(F.col(x) - F.col(f"m_{x}")), 0.5).alias(f"s_{x}") for x in _X])
    shape = middle.join(spread, "group").select("group", *[f"m_{x}" for x in _X], *[
        (F.greatest(1.4826 * F.col(f"s_{_X[i]}"), F.lit(STATISTICS[_X[i]][1])) if i == j else F.lit(0.0)).alias(f"l_{i}_{j}")
        for i, j in _PAIRS])
    for _ in range(STEPS):
        shape = written(shape, "shapes")
        far = vectors.join(shape, "group").withColumn("d", _distance())
        edge = written(far.groupBy("group").agg(F.percentile_approx("d", CORE_SHARE).alias("edge")), "edges")
        core = far.join(edge, "group").where("d <= edge")
        moments = core.groupBy("group").agg(
            *[F.avg(x).alias(f"m_{x}") for x in _X],
            *[F.covar_pop(_X[i], _X[j]).alias(f"c_{i}_{j}") for i, j in _PAIRS])
        shape = _factored(moments)
    shape = written(shape, "shapes")
    scale = (vectors.join(shape, "group").groupBy("group")
             .agg(F.greatest(F.percentile_approx(_distance(), 0.5) / _MEDIAN_CHI2_5, F.lit(1.0)).alias("scale")))
    return written(shape.join(scale, "group"), "shapes")


def _factored(moments: DataFrame) -> DataFrame:
    """Replaces covariances c_i_j by their Cholesky factor l_i_j, one column at a time."""
    for i, j in _PAIRS:
        known = sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
        rest = F.col(f"c_{i}_{j}") - known
        least = STATISTICS[_X[i]][1]
        moments = moments.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + least ** 2) if i == j
                                     else rest / F.col(f"l_{j}_{j}"))
    return moments.select("group", *[f"m_{x}" for x in _X], *[f"l_{i}_{j}" for i, j in _PAIRS])


def _distance(shape: str = "") -> Column:
    """Squared Mahalanobis distance, by solving the triangular system of the covariance factor. ``shape``
    is put before the names of the shape's columns."""
    solved: list[Column] = []
    for i, x in enumerate(_X):
        rest = F.col(x) - F.col(f"{shape}m_{x}") - sum((F.col(f"{shape}l_{i}_{k}") * solved[k] for k in range(i)), F.lit(0.0))
        solved.append(rest / F.col(f"{shape}l_{i}_{i}"))
    return sum((z * z for z in solved), F.lit(0.0))
