"""Mixing sources to weights. All texts are made up for the tests."""

import random
from collections import defaultdict

import pytest

from tremorlake.llm import mixing

SCHEMA = "doc_id long, text string, source string, target string"


def weights_of(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def reshared(sizes, weights, total, epochs):
    """Targets by giving capped sources their limit and sharing the rest again, until none is above."""
    capped = {}
    while True:
        free = {s: weights[s] for s in sizes if s not in capped}
        left = total - sum(capped.values())
        target = {s: left * w / sum(free.values()) for s, w in free.items()} | capped
        above = {s: epochs * sizes[s] for s in free if target[s] > epochs * sizes[s]}
        if not above:
            return target
        capped |= above


@pytest.mark.parametrize("seed", range(3))
def test_targets_and_budgets_are_met(spark, seed):
    rng = random.Random(seed)
    counts = {"a": 400, "b": 3, "c": 30, None: 60, "é": 1}
    rows = [(i, "w\t " * rng.choice([0, 1, 5, 60, 900]) + "end", s, "clash") for i, s in enumerate(
        s for s, n in counts.items() for _ in range(n))]
    rows += [rows[0]] * 5 + [(None, None, "a", ""), (None, "", None, "")]
    weights = {"a": 3.0, "b": 1.0, "c": 2.0, "é": 3.0, None: 1.0}
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mixture(docs, weights_of(spark, weights), share=1.5).collect()
    assert len(got) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    assert {r.doc_id: r.size for r in got if r.doc_id is not None} == {r[0]: len(r[1].split()) for r in rows if r[0] is not None}
    want = reshared(sizes, weights, 1.5 * sum(sizes.values()), 2)
    for s in sizes:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - target[s]) <= 6
    again = mixing.mixture(docs.repartition(7), weights_of(spark, weights), share=1.5).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(again, key=key) == sorted(got, key=key)


def test_mixed_documents_hold_the_words_taken(spark):
    rows = [(i, " ".join(f"d{i}w{k}" for k in range(i % 9 + 1)), "ab"[i % 2], "kept") for i in range(80)]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = weights_of(spark, {"a": 5.0, "b": 1.0})
    numbers = {r.doc_id: r.taken for r in mixing.mixture(docs, weights).collect()}
    mixed = mixing.mixed_documents(docs, weights)
    words, texts = defaultdict(int), dict((r[0], r[1]) for r in rows)
    for r in mixed.collect():
        assert texts[r.doc_id].startswith(r.text) and r.target == "kept"
        words[r.doc_id] += len(r.text.split())
    assert mixed.columns == docs.columns and {d: n for d, n in numbers.items() if n} == dict(words)


def test_no_documents_and_sources_without_weight(spark):
    weights = weights_of(spark, {"a": 1.0, "b": 0.0})
    assert mixing.mixture(spark.createDataFrame([], SCHEMA), weights).collect() == []
    got = mixing.mixture(spark.createDataFrame([(1, "one two", "b", ""), (2, "three", "c", "")], SCHEMA), weights).collect()
    assert [(r.target, r.taken) for r in got] == [(0.0, 0)] * 2
