"""Language of texts by their nearest centroid.

A text is a normalised TF-IDF vector of its letter trigrams, hashed to a fixed number of
dimensions. Each language has several centroids, found by clustering its training vectors, so that
different kinds of text in one language need not share an average. A text takes the language of
the centroid with the largest cosine; one too far from all of them can be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.llm import words

DIMENSIONS = 4096
CENTROIDS = 4
# Most languages learned, and most training texts altogether; clustering runs on Spark's driver.
LANGUAGES = 200
FIT_ROWS = 4_000

# Letters stay; digits, punctuation and white space all become one separator.
_LETTERS = np.where(words.ALPHANUMERIC, np.arange(256), 32).astype(np.uint8)
_LETTERS[48:58] = 32


def trigram_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """First row and hashed trigram counts (rows x DIMENSIONS) of runs of texts.

    Trigrams are of bytes in lower case, with one separator between words; those of separators
    only are not counted, so a text without letters has none."""
    lowered = pa.array([t.lower() if t else "" for t in texts.to_pylist()], pa.large_string())
    for chunk in words.chunks(lowered, max_bytes=words.CHUNK_BYTES // 2):
        for low in range(0, chunk.rows, 256):
            high = min(low + 256, chunk.rows)
            begin, end = chunk.offsets[low], chunk.offsets[high]
            data = _LETTERS[chunk.data[begin:end]]
            doc = np.repeat(np.arange(high - low), np.diff(chunk.offsets[low:high + 1]))
            new = np.ones(len(data), dtype=bool)
            new[1:] = (data[1:] != 32) | (data[:-1] != 32) | (doc[1:] != doc[:-1])
            data, doc = data[new].astype(np.uint32), doc[new]
            code = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
            whole = doc[:-2] == doc[2:]
            bucket = (code * np.uint32(2654435761) >> np.uint32(20)) & np.uint32(DIMENSIONS - 1)
            counts = np.bincount(doc[:-2][whole] * DIMENSIONS + bucket[whole], minlength=(high - low) * DIMENSIONS)
            yield chunk.first + low, counts.reshape(high - low, DIMENSIONS).astype(np.float32)


@dataclass
class CentroidModel:
    weights: np.ndarray    # inverse document frequency per dimension
    centroids: np.ndarray  # centroids x DIMENSIONS, each of length one
    langs: list[str]       # language of each centroid

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        v = np.log1p(counts) * self.weights
        return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)

    def nearest(self, counts: np.ndarray) -> tuple[list[str | None], np.ndarray]:
        """Language of the nearest centroid per row, and its cosine from 0 to 1."""
        if not self.langs:
            return [None] * len(counts), np.zeros(len(counts))
        cosine = self.vectors(counts) @ self.centroids.T
        return [self.langs[i] for i in cosine.argmax(1)], np.clip(cosine.max(1), 0, 1).astype(float)


def fit_centroids(counts: np.ndarray, langs: np.ndarray, centroids: int = CENTROIDS) -> CentroidModel:
    """Clusters each language's vectors by cosine, starting from some typical and some odd ones."""
    known = (counts > 0).sum(0)
    model = CentroidModel(np.log((1 + len(counts)) / (1 + known)).astype(np.float32) + 1,
                          np.zeros((0, counts.shape[1]), np.float32), [])
    vectors = model.vectors(counts)
    found = []
    for lang in sorted(set(langs)):
        own = vectors[langs == lang]
        order = np.argsort(own @ own.mean(0), kind="stable")
        k = min(centroids, len(own))
        centres = own[order[((np.arange(k) + 0.5) / k * len(own)).astype(int)]]
        for _ in range(10):
            nearest = (own @ centres.T).argmax(1)
            sums = np.stack([own[nearest == c].sum(0) for c in range(len(centres)) if (nearest == c).any()])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        # A centre of a few odd texts says little about the language.
        size = np.bincount((own @ centres.T).argmax(1), minlength=len(centres))
        centres = centres[size >= min(size.max(), 0.02 * len(own))]
        found.append(centres)
        model.langs += [lang] * len(centres)
    if found:
        model.centroids = np.vstack(found).astype(np.float32)
    return model


def fitted_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     fit_rows: int = FIT_ROWS, languages: int = LANGUAGES) -> CentroidModel:
    """Learns from the rows whose text and language are not null.

    Uses all of them, or about ``fit_rows``: equal parts for each of the ``languages`` most
    frequent languages, picked by a hash of the text.
    """
    docs = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    rows = docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).collect()
    if not rows:
        return fit_centroids(np.zeros((0, DIMENSIONS), np.float32), np.zeros(0, dtype=object))
    quota = fit_rows / len(rows)
    steps = 1 << 30
    parts = F.create_map(*[F.lit(x) for r in rows for x in (r["lang"], int(steps * min(1.0, quota / r["count"])))])
    picked = docs.where(F.pmod(F.xxhash64("text"), F.lit(steps)) < parts[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, counts in trigram_counts(batch.column(0)):
                yield pa.RecordBatch.from_arrays([
                    batch.column(1).slice(first, len(counts)),
                    pa.array([np.minimum(c, 65535).astype("<u2").tobytes() for c in counts])], ["lang", "counts"])

    found = picked.mapInArrow(count, "lang string, counts binary").toArrow().sort_by([("lang", "ascending"),
                                                                                    ("counts", "ascending")])
    counts = np.frombuffer(b"".join(found["counts"].to_pylist()), "<u2").reshape(-1, DIMENSIONS)
    return fit_centroids(counts.astype(np.float32), np.array(found["lang"].to_pylist(), dtype=object))


def with_language(docs: DataFrame, model: CentroidModel, id_col: str = "doc_id", text_col: str = "text",
                  least_cosine: float = 0.0, unknown: str = "und") -> DataFrame:
    """(id, lang_pred string, score double) for every row.

    ``score`` is the cosine of the nearest centroid. Texts that are null or have no letter are
    ``unknown`` with score 0, and so are texts whose score is under ``least_cosine``.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("lettered"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = batch.column(2).to_numpy(zero_copy_only=False)
            for first, counts in trigram_counts(batch.column(1)):
                langs, score = model.nearest(counts)
                known = lettered[first:first + len(counts)] & (score >= least_cosine)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(counts)),
                    pa.array([lang if k and lang else unknown for lang, k in zip(langs, known)], pa.string()),
                    pa.array(np.where(known, score, 0.0))], ["id", "lang_pred", "score"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(judge, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
