"""Ranked search against scores worked out in plain Python. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from tremorlake.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best(docs, queries, top):
    counts = [(d, Counter(terms(t))) for d, t in docs]
    used = sum(bool(c) for _, c in counts)
    total = sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    merged = {}
    for q, text in queries:
        merged.setdefault(q, set()).update(terms(text))
    rows = set()
    for q, asked in merged.items():
        found = []
        for d, c in counts:
            long = 50 + 50 * sum(c.values()) * used // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * used + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * long)) for t in asked if t in c)
            if score > 0 and d is not None:
                found.append((-score, d))
        rows |= {(q, i + 1, d, -s) for i, (s, d) in enumerate(sorted(found)[:top])}
    return rows


@pytest.mark.parametrize("top, block, scan", [(5, 1_000_000, 500_000), (3, 40, 10), (500, 200, 500_000)])
def test_rankings_equal_scoring_every_document(spark, monkeypatch, top, block, scan):
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", block)
    rng = random.Random(top)
    vocabulary = [f"w{i}" for i in range(60)] + ["Étude", "X9"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, "-".join(rng.choices(vocabulary, weights, k=rng.randint(0, 40)))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(20)]  # equal scores
    docs += [(None, docs[7][1]), (2000, None), (2001, ""), (2002, " .. "), (2003, "w1 " * 70_000)]
    queries = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 12)))) for i in range(12)]
    queries += [(3, "W5 étude"), (20, None), (21, "unheard"), (None, "x9 w30")]
    got = lexical_search.ranked_documents(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS n").repartition(5),
        spark.createDataFrame(queries, "item_id long, text string"), top=top, scan_terms=scan)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == best(docs, queries, top)


def test_no_documents_or_queries(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.ranked_documents(docs, queries).collect() == []
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert lexical_search.ranked_documents(some, queries.limit(0)).collect() == []
