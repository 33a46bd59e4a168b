"""Document quality from labelled examples by a generalised additive model with interactions.

A document is described by a few statistics of its whole text. The model is a sum of lookup tables:
one per statistic, and one per pair of statistics that explains what the single ones leave over.
Boosting learns them in turns, a shallow tree at a time, so that correlated statistics share the
credit. Scoring bins the statistics and adds up table entries for all documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.llm import words

FEATURES = ("log_words", "word_length", "long_word_share", "upper_share", "digit_share", "symbol_share",
            "sentence_marks", "comma_share", "distinct_words", "repeated_neighbours", "repeated_windows",
            "repeated_lines", "words_per_line", "lone_marks", "marked_words", "exclamations")
BINS = 32
PAIR_BINS = 8
PAIRS = 10
# Most labelled documents that a model is fitted on; the fit runs on Spark's driver.
FIT_ROWS = 20_000

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>{}[]\\^~_=+@/")] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_LETTER = words.ALPHANUMERIC & ~_DIGIT


def text_features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """First row and statistics (rows x FEATURES) of runs of texts. Null and empty texts give zeros."""
    for chunk in words.chunks(texts):
        data, offsets, n = chunk.data, chunk.offsets, chunk.rows
        lower = words.LOWER[data]
        found = words.find_words(words.Chunk(0, lower, offsets), words.NOT_SPACE)
        count = np.maximum(found.counts, 1)
        size = np.maximum(np.diff(offsets), 1)
        length = found.end - found.start

        def per_doc(flags: np.ndarray, doc: np.ndarray = found.doc) -> np.ndarray:
            return np.bincount(doc, weights=flags, minlength=n)

        def bytes_in(table: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
            return sums[offsets[1:]] - sums[offsets[:-1]]

        def repeats(doc: np.ndarray, h: np.ndarray) -> np.ndarray:
            """Per text, how many of its hashes occurred in it before."""
            keys = words.mix(h + (doc + 1).astype(np.uint64) * words.STEP)
            _, first = np.unique(keys, return_index=True)
            return np.bincount(doc, minlength=n) - np.bincount(doc[first], minlength=n)

        at, windows = words.window_hashes(found, 3)
        lines = words.find_words(words.Chunk(0, lower, offsets), words.NOT_NEWLINE)
        line_count = np.maximum(lines.counts, 1)
        same = np.zeros(len(found.hash), dtype=bool)
        same[1:] = (found.hash[1:] == found.hash[:-1]) & (found.doc[1:] == found.doc[:-1])
        marks = np.concatenate([[0], np.cumsum(_SYMBOL[data] | (data == 33), dtype=np.int64)])
        letters = np.concatenate([[0], np.cumsum(_LETTER[lower], dtype=np.int64)])
        marked = marks[found.end] > marks[found.start]

        def one(char: str) -> np.ndarray:
            return bytes_in(np.arange(256) == ord(char))

        yield chunk.first, np.stack([
            np.log1p(found.counts), per_doc(length) / count, per_doc(length > 14) / count,
            bytes_in(_UPPER) / size, bytes_in(_DIGIT) / size, bytes_in(_SYMBOL) / size,
            (one(".") + one("?")) / count, one(",") / count, 1 - repeats(found.doc, found.hash) / count,
            per_doc(same) / count, repeats(found.doc[at], windows) / count,
            repeats(lines.doc, lines.hash) / line_count, np.log1p(found.counts / line_count),
            per_doc(letters[found.end] == letters[found.start]) / count, per_doc(marked) / count,
            one("!") / count], axis=1)


@dataclass
class AdditiveModel:
    """Log odds of label 1 as a constant plus table entries for binned features and pairs."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray                    # features x BINS
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray               # pairs x PAIR_BINS x PAIR_BINS

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row."""
        total = np.full(len(x), self.base)
        for f, edges in enumerate(self.edges):
            total += self.tables[f][np.searchsorted(edges, x[:, f], side="right")]
        coarse = [np.searchsorted(e, x[:, f], side="right") for f, e in enumerate(self.pair_edges)]
        for (f, g), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[f], coarse[g]]
        return 1 / (1 + np.exp(-total))


def fit_additive_model(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.1,
                       pairs: int = PAIRS) -> AdditiveModel:
    """Boosts the tables in turns over the features, then over the best pairs.

    Rows with one label only, or no rows, give a model that is constant.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))

    def cut(f: int, bins: int) -> np.ndarray:
        return np.unique(np.quantile(x[:, f], np.arange(1, bins) / bins)) if len(x) else np.zeros(0)

    edges = [cut(f, BINS) for f in range(x.shape[1])]
    pair_edges = [cut(f, PAIR_BINS) for f in range(x.shape[1])]
    model = AdditiveModel(base, edges, np.zeros((x.shape[1], BINS)), pair_edges, [],
                          np.zeros((0, PAIR_BINS, PAIR_BINS)))
    if len(np.unique(y)) < 2:
        return model
    bins = [np.searchsorted(e, x[:, f], side="right") for f, e in enumerate(edges)]
    coarse = [np.searchsorted(e, x[:, f], side="right") for f, e in enumerate(pair_edges)]
    total = np.full(len(x), base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for f, own in enumerate(bins):
            g, h = slopes()
            step = rate * _tree(np.bincount(own, g, BINS), np.bincount(own, h, BINS))
            model.tables[f] += step
            total += step[own]
    cells = {(f, k): coarse[f] * PAIR_BINS + coarse[k] for f in range(len(bins)) for k in range(f)}
    g, h = slopes()
    worth = {pair: _pair_tree(np.bincount(c, g, PAIR_BINS ** 2), np.bincount(c, h, PAIR_BINS ** 2))[1]
             for pair, c in cells.items()}
    model.pairs = sorted(worth, key=worth.get, reverse=True)[:pairs]
    model.pair_tables = np.zeros((len(model.pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(rounds // 3):
        for k, pair in enumerate(model.pairs):
            g, h = slopes()
            own = cells[pair]
            step = rate * _pair_tree(np.bincount(own, g, PAIR_BINS ** 2), np.bincount(own, h, PAIR_BINS ** 2))[0]
            model.pair_tables[k] += step
            total += step.ravel()[own]
    return model


_RIDGE = 5.0  # keeps steps small where few examples speak


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values per bin of the tree of the given depth that best follows the gradients."""
    if depth == 0 or len(g) < 2:
        return np.full(len(g), g.sum() / (h.sum() + _RIDGE))
    at = _best_cut(g, h)[0]
    return np.concatenate([_tree(g[:at], h[:at], depth - 1), _tree(g[at:], h[at:], depth - 1)])


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[int, float]:
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = left_g ** 2 / (left_h + _RIDGE) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + _RIDGE)
    at = int(np.argmax(gain))
    return at + 1, float(gain[at])


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Table of the best tree that cuts one feature and then, on either side, the other."""
    g, h = g.reshape(PAIR_BINS, PAIR_BINS), h.reshape(PAIR_BINS, PAIR_BINS)
    best = None
    for turned in (False, True):
        a, b = (g.T, h.T) if turned else (g, h)
        at, _ = _best_cut(a.sum(1), b.sum(1))
        parts = [(a[s].sum(0), b[s].sum(0), s) for s in (slice(0, at), slice(at, None))]
        gain = sum(_best_cut(pg, ph)[1] for pg, ph, _ in parts)
        if best is None or gain > best[1]:
            table = np.zeros_like(g)
            for pg, ph, s in parts:
                table[s] = _tree(pg, ph, 1)
            best = (table.T if turned else table, gain)
    return best


def fitted_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "quality", fit_rows: int = FIT_ROWS) -> AdditiveModel:
    """Fits a model on labelled documents: all of them, or ``fit_rows`` picked by a hash of their id.

    Rows with a null id or label are left out, and so are labels without a document.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("y")).dropna()
    picked = labels.distinct().orderBy(F.xxhash64("id"), "id", "y").limit(fit_rows)
    # At most fit_rows pairs of numbers, so every task can have them.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, x in text_features(batch.column(1)):
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(x)), batch.column(2).slice(first, len(x)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()),
                                             pa.array(x.ravel()))], ["id", "y", "features"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = (rows.select("id", "text", "y").mapInArrow(describe, f"id {kind}, y double, features array<double>")
             .toPandas().sort_values(["id", "y"]))
    x = np.array(found["features"].tolist(), dtype=float).reshape(len(found), len(FEATURES))
    return fit_additive_model(x, found["y"].to_numpy(dtype=float))


def probability(text: Column, model: AdditiveModel) -> Column:
    """The probability that a text has label 1. Null texts score as empty ones.

    Only the texts go to Python and only numbers come back; the rest of each row stays where it is.
    """
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *[model.score(x) for _, x in text_features(texts)]]))

    return F.arrow_udf(score, "double")(text)


def scored(docs: DataFrame, model: AdditiveModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a column ``score_col``: the `probability` that the document has label 1.

    A column of that name is replaced.
    """
    return docs.withColumn(score_col, probability(F.col(text_col), model))
