"""Benchmark passages in training documents: found by word windows, and removed.

Every window of ten consecutive words of a benchmark item goes into a hash set that all tasks
share. Documents are scanned once: each of their windows is looked up, and a match of the hash is
confirmed on the words themselves. The set that one scan carries is bounded; a larger benchmark
is scanned for in several parts, whose findings are then put together per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.llm import words
from tremorlake.llm.tables import written

WINDOW_WORDS = 10
# Benchmark windows that one scan carries to every task: some tens of megabytes.
SCAN_WINDOWS = 200_000

_FOUND = ("n_words long, items array<string>, spans array<struct<first: long, last: long>>")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS,
                   scan_windows: int = SCAN_WINDOWS) -> DataFrame:
    """What each document repeats of a benchmark, one row per document row.

    Words are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z
    lower-cased. An item with fewer words than a window is one window; one without words is none.
    Returns (id, n_words long, n_hit long, items array<string>, spans array<struct<first, last>>):
    the words of the document, those inside any window found, the items with windows found, sorted,
    and the first and last word position of runs of found windows (these can overlap if the benchmark
    took several scans). Null texts have no words; an item without an id is named "".
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("key"))
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                             F.col(item_text_col).alias("text"))
    windows = written(_item_windows(items, window), "windows")
    parts = max(1, math.ceil(windows.count() / scan_windows))
    found = [_scan(docs, [tuple(r) for r in windows.where(F.pmod("hash", F.lit(parts)) == p).collect()])
             for p in range(parts)]
    hits = found[0] if parts == 1 else _put_together(found)
    inside = F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"])))
    return hits.select(F.col("id").alias(id_col), "n_words", F.when(F.size("spans") > 0, F.size(
        F.array_distinct(inside))).otherwise(0).cast("long").alias("n_hit"), "items", "spans")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs``, with all their columns, that repeat no window of the benchmark.

    Rows that share an id stay or go together; rows with a null id are judged as one document.
    """
    hits = benchmark_hits(docs, benchmark, id_col, **options).where("n_hit > 0")
    # Written first, so that Spark knows how few they are before it plans the join.
    bad = written(hits.select(F.col(id_col).alias("_bad")).distinct(), "contaminated")
    return docs.join(bad, docs[id_col].eqNullSafe(bad["_bad"]), "left_anti")


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """(hash, size, words, items): each distinct window of the benchmark with the items that hold it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_pylist()
            for chunk in words.chunks(batch.column(1), lower=True):
                found = words.find_words(chunk, words.ALPHANUMERIC)
                rows = []
                for size in range(1, window + 1):
                    first, hashes = words.window_hashes(found, size)
                    if size < window:
                        whole = found.counts[found.doc[first]] == size
                        first, hashes = first[whole], hashes[whole]
                    rows += [(h, size, _text(chunk, found, i, size), names[chunk.first + found.doc[i]])
                             for i, h in zip(first, hashes.view(np.int64))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[c] for r in rows], t) for c, t in enumerate(
                        (pa.int64(), pa.int32(), pa.binary(), pa.string()))], ["hash", "size", "words", "item"])
    return (items.mapInArrow(cut, "hash long, size int, words binary, item string")
            .groupBy("hash", "size", "words").agg(F.sort_array(F.collect_set("item")).alias("items")))


def _text(chunk: words.Chunk, found: words.Words, first: int, size: int) -> bytes:
    return b" ".join(chunk.data[found.start[i]:found.end[i]].tobytes() for i in range(first, first + size))


def _scan(docs: DataFrame, windows: list[tuple]) -> DataFrame:
    """(id, n_words, items, spans) of every document, for the given benchmark windows."""
    windows = sorted(windows, key=lambda w: w[0] & (1 << 64) - 1)
    hashes = np.array([w[0] for w in windows], dtype=np.int64).view(np.uint64)
    maybe = np.zeros(1 << 22, dtype=bool)  # most windows of a document end at this table
    maybe[hashes & np.uint64(len(maybe) - 1)] = True
    shared = docs.sparkSession.sparkContext.broadcast((hashes, windows, np.packbits(maybe)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, windows, packed = shared.value
        maybe = np.unpackbits(packed).view(bool)
        sizes = sorted({w[1] for w in windows})
        for batch in batches:
            for chunk in words.chunks(batch.column(1), lower=True):
                found = words.find_words(chunk, words.ALPHANUMERIC)
                items: list[set] = [set() for _ in range(chunk.rows)]
                spans: list[list] = [[] for _ in range(chunk.rows)]
                begin = np.cumsum(found.counts) - found.counts
                for size in sizes:
                    first, h = words.window_hashes(found, size)
                    at = np.flatnonzero(maybe[h & np.uint64(len(maybe) - 1)])
                    place = np.searchsorted(hashes, h[at])
                    for i, value, p in zip(first[at], h[at], place):
                        while p < len(hashes) and hashes[p] == value:
                            _, length, text, names = windows[p]
                            if length == size and text == _text(chunk, found, i, size):
                                doc = found.doc[i]
                                items[doc].update(names)
                                spans[doc].append((int(i - begin[doc]), int(i - begin[doc]) + size - 1))
                            p += 1
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(chunk.first, chunk.rows), batch.column(2).slice(chunk.first, chunk.rows),
                    pa.array(found.counts, pa.int64()),
                    pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                    pa.array([[{"first": a, "last": b} for a, b in _merged(x)] for x in spans],
                             pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))],
                    ["id", "key", "n_words", "items", "spans"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(scan, f"id {kind}, key long, {_FOUND}")


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs of overlapping or adjoining word ranges."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _put_together(found: list[DataFrame]) -> DataFrame:
    """Findings of several scans joined per document; rows of equal id and text have equal ones."""
    every = found[0].where("size(spans) > 0")
    for part in found[1:]:
        every = every.unionByName(part.where("size(spans) > 0"))
    hits = (every.groupBy(F.col("id").alias("_id"), F.col("key").alias("_key"))
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans")))
    rows = found[0].select("id", "key", "n_words")
    joined = rows.join(hits, (rows["key"] == hits["_key"]) & rows["id"].eqNullSafe(hits["_id"]), "left")
    return joined.select("id", "n_words", *[
        F.coalesce(c, F.array().cast(found[0].schema[c].dataType)).alias(c) for c in ("items", "spans")])
