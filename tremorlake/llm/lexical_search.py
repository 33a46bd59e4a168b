"""The best documents for each of a set of queries, by the words they share.

Spark's tasks each rank their own documents; what they find is then merged. A task turns its texts
into postings of the queries' terms and works through each query term by term, rarest first.
Documents get an accumulator when a term finds them. Once all terms left together couldn't lift a
new document to the k-th best partial score, no accumulators are added; the existing ones are still
brought to their exact scores. Scores are integers, so results don't depend on how rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.llm import words
from tremorlake.llm.tables import written

TOP = 50
# Query terms that one scan carries to every task, and postings that a task ranks at once.
SCAN_TERMS = 500_000
BLOCK_POSTINGS = 1_000_000
MERGE_GROUPS = 256

_NONE = np.zeros(0, np.int64)


def ranked_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
                     query_col: str = "item_id", query_text_col: str = "text", scan_terms: int = SCAN_TERMS) -> DataFrame:
    """The ``top`` documents of every query: (query id, rank int, document id, score long).

    Terms are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z lower-cased. A
    term found in few documents weighs more, repeats count less each time, and long documents need
    more of them. Only scores above 0 count; equal ones are ranked by document id, a whole number.
    Rows with equal query ids are one query. Null texts have no terms, and a query without terms has
    no result. Documents without an id count in the statistics but aren't ranked. Rows that share an
    id are ranked each.

    Queries are searched in parts of about ``scan_terms`` terms, so what tasks hold stays bounded.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    terms = queries.select(F.col(query_col).alias("query"), F.col(query_text_col).alias("text"))
    asked = written(_query_terms(terms).groupBy("query").agg(F.collect_set("term").alias("terms"))
                    .select("*", F.monotonically_increasing_id().alias("n")), "queries")
    parts = max(1, math.ceil((asked.agg(F.sum(F.size("terms"))).first()[0] or 0) / scan_terms))
    found = None
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("n"), F.lit(parts)) == part).select("n", "terms").collect()
        best = written(_merged(_search(docs, {r.n: r.terms for r in rows}, top), top), "ranked")
        found = best if found is None else found.unionByName(best)
    return found.join(asked, "n").select(F.col("query").alias(query_col), "rank", F.col("id").alias(id_col), "score")


def _query_terms(queries: DataFrame) -> DataFrame:
    """(query, term): each term of each query by its hash."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in words.chunks(batch.column(1), lower=True):
                found = words.find_words(chunk, words.ALPHANUMERIC)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(found.doc + chunk.first)),
                                                  pa.array(found.hash.view(np.int64))], ["query", "term"])

    return queries.mapInArrow(cut, f"query {queries.schema['query'].dataType.simpleString()}, term long").distinct()


def _postings(batch: pa.RecordBatch, column: int, terms: np.ndarray) -> Iterator[tuple]:
    """Rows, their term counts, and per occurring term of ``terms``: the row, the term and how often.
    All of the texts' terms count; only sorted hashes in ``terms`` are looked up."""
    for chunk in words.chunks(batch.column(column), lower=True):
        found = words.find_words(chunk, words.ALPHANUMERIC)
        place = np.minimum(np.searchsorted(terms, found.hash), max(len(terms) - 1, 0))
        known = terms[place] == found.hash if len(terms) else np.zeros(len(place), bool)
        pairs, times = np.unique(found.doc[known] * np.int64(max(len(terms), 1)) + place[known], return_counts=True)
        row, term = np.divmod(pairs, max(len(terms), 1))
        yield np.arange(chunk.first, chunk.first + chunk.rows), found.counts, row, term, times


def _search(docs: DataFrame, queries: dict[int, list[int]], top: int) -> DataFrame:
    """(n, id, score): the best documents that each task finds for each query."""
    context = docs.sparkSession.sparkContext
    hashes = np.unique(np.array([t for ts in queries.values() for t in ts], np.int64).view(np.uint64))
    shared = context.broadcast(hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        holding, totals = np.zeros(len(terms), np.int64), [0, 0]
        for batch in batches:
            for _, sizes, _, term, _ in _postings(batch, 0, terms):
                holding += np.bincount(term, minlength=len(terms))
                totals[0] += int((sizes > 0).sum())
                totals[1] += int(sizes.sum())
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-1, -2, *seen], pa.int64()), pa.array([*totals, *holding[seen]], pa.int64())],
                                         ["term", "docs"])

    counted = docs.select("text").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect()
    holding = np.zeros(len(hashes) + 2, np.int64)
    for term, n in counted:
        holding[term] = n
    n_docs, n_terms = int(holding[-1]), int(holding[-2])
    holding = holding[:-2]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    rarest_first = {}
    for n, terms in queries.items():
        place = np.searchsorted(hashes, np.array(terms, np.int64).view(np.uint64))
        place = place[(weights[place] > 0) & (holding[place] > 0)]
        rarest_first[n] = place[np.lexsort((place, holding[place]))]
    plan = context.broadcast((hashes, weights, rarest_first, n_docs, n_terms))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, weights, rarest_first, n_docs, n_terms = plan.value
        best = {n: (_NONE, _NONE) for n in rarest_first}
        block: list[tuple] = []
        held = docs_held = 0

        def rank() -> None:
            postings = [np.concatenate([b[i] for b in block]) for i in range(4)]
            by_term = _Block(*postings, weights)
            for n, terms in rarest_first.items():
                best[n] = by_term.best(terms, top, *best[n])

        for batch in batches:
            ids = batch.column(0)
            named = ids.is_valid().to_numpy(zero_copy_only=False)
            ids = ids.fill_null(0).to_numpy()
            for rows, sizes, row, term, times in _postings(batch, 1, hashes):
                long = 50 + 50 * sizes.astype(np.int64) * n_docs // max(n_terms, 1)
                gain = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * long[row]))
                use = (gain > 0) & named[rows[row]]
                block.append((row[use] + docs_held, term[use], gain[use], ids[rows]))
                held += int(use.sum())
                docs_held += len(rows)
                if held >= BLOCK_POSTINGS:
                    rank()
                    block, held, docs_held = [], 0, 0
        if block:
            rank()
        for n, (scores, ids) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), n, np.int64)), pa.array(ids), pa.array(scores)],
                                             ["n", "id", "score"])

    return docs.mapInArrow(search, "n long, id long, score long")


class _Block:
    """Postings of a run of documents, grouped by term."""

    def __init__(self, row: np.ndarray, term: np.ndarray, gain: np.ndarray, ids: np.ndarray, weights: np.ndarray):
        order = np.argsort(term, kind="stable")
        self.row, self.gain, self.ids = row[order], gain[order], ids
        self.begin = np.searchsorted(term[order], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, term, gain)
        self.score = np.zeros(len(ids), np.int64)

    def best(self, terms: np.ndarray, top: int, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best of these documents and of those found before (``scores`` and ``ids``, best first)."""
        left = np.cumsum(self.most[terms][::-1])[::-1]  # what each term and those after it can add at most
        needed = int(scores[-1]) if len(scores) == top else 0
        score, found = self.score, None
        touched = []
        for i, term in enumerate(terms):
            part = slice(self.begin[term], self.begin[term + 1])
            row, gain = self.row[part], self.gain[part]
            if found is None and left[i] < needed:
                found = np.unique(np.concatenate(touched)) if touched else _NONE
            if found is None:
                score[row] += gain
                touched.append(row)
                if i + 1 < len(terms) and len(row):
                    needed = max(needed, self._kth(touched, top))
            elif len(row) and len(found):
                place = np.minimum(np.searchsorted(row, found), len(row) - 1)
                same = row[place] == found
                score[found[same]] += gain[place[same]]
        if found is None:
            found = np.unique(np.concatenate(touched)) if touched else _NONE
        here = score[found]
        score[found] = 0
        if len(here) > top:  # ties with the last place stay, to be ranked by id
            keep = here >= np.partition(here, len(here) - top)[len(here) - top]
            found, here = found[keep], here[keep]
        scores, ids = np.concatenate([scores, here]), np.concatenate([ids, self.ids[found]])
        order = np.lexsort((ids, -scores))[:top]
        return scores[order], ids[order]

    def _kth(self, touched: list[np.ndarray], top: int) -> int:
        """The k-th best partial score, 0 while fewer documents have one."""
        if sum(map(len, touched)) < top:
            return 0
        positive = self.score[self.score > 0]
        return int(np.partition(positive, len(positive) - top)[len(positive) - top]) if len(positive) >= top else 0


def _merged(found: DataFrame, top: int) -> DataFrame:
    """The best of what all tasks found, first within groups of tasks, so that no task sees all."""
    found = found.withColumn("group", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)))
    for group in (["n", "group"], ["n"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return found.select("n", "rank", "id", "score")
