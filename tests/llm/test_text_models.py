"""Scoring, language, quality and packing. All texts are made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tremorlake.llm import language, lm_scoring, packing, quality_model
from tremorlake.llm.queries import tokenizer_file

ODD = [(None, None), (1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "x " * 60_000), (5, "x " * 60_000), (6, "!?! 12")]
SCHEMA = "doc_id long, text string"
EN = "the of and to in is that it was for on are with as his they at be this from".split()
DE = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split()


def sentences(rng, words, n):
    return [" ".join(rng.choices(words, k=rng.randint(20, 60))) for _ in range(n)]


def test_languages_are_told_apart_and_letterless_texts_rejected(spark):
    rng = random.Random(1)
    rows = [(i, t, lang) for lang, words in (("en", EN), ("de", DE)) for i, t in enumerate(sentences(rng, words, 60))]
    docs = spark.createDataFrame(rows, SCHEMA + ", lang string")
    model = language.fitted_languages(docs)
    assert set(model.langs) == {"en", "de"} and len(model.langs) > 2
    new = spark.createDataFrame([(0, "the cat is on the mat with his hat"), (1, "DIE Katze ist nicht auf dem Dach")] + [
        (d, t) for d, t in ODD if d != 0], SCHEMA)
    got = [(r.lang_pred, r.score) for r in language.with_language(new, model).collect()]
    assert [g[0] for g in got[:2]] == ["en", "de"] and len(got) == len(ODD) + 2
    for (_, text), (lang, score) in zip(ODD, got[2:]):
        assert (lang == "und") == (text is None or not any(c.isalpha() for c in text))
        assert 0 <= score <= 1


def test_language_without_training_rows(spark):
    docs = spark.createDataFrame([], SCHEMA + ", lang string")
    model = language.fitted_languages(docs)
    assert language.with_language(docs, model).count() == 0
    assert language.with_language(spark.createDataFrame([(1, "abc")], SCHEMA), model).first().lang_pred == "und"


def test_word_order_counts_for_the_likelihood(spark):
    rng = random.Random(2)
    cycle = EN[:10]
    fluent = [" ".join(cycle[(s + k) % 10] for k in range(200)) for s in (rng.randrange(10) for _ in range(300))]
    docs = spark.createDataFrame(list(enumerate(fluent)), SCHEMA)
    network = lm_scoring.trained_network(docs)
    salad = fluent[0].split()
    rng.shuffle(salad)
    new = spark.createDataFrame([(100, fluent[1]), (101, " ".join(salad)), *ODD], SCHEMA)
    got = lm_scoring.pseudo_likelihood(new, network).collect()
    assert len(got) == len(ODD) + 2
    assert got[0].mean_log_likelihood > got[1].mean_log_likelihood + 0.5
    assert (got[3].n_words, got[3].log_likelihood, got[3].mean_log_likelihood) == (0, 0.0, None)


def test_network_probabilities_sum_to_one():
    network = lm_scoring.WindowNetwork.fresh(np.arange(5, dtype=np.uint64))
    context = np.tile([[1, 2, 3, 4]], (network.size, 1))
    p = np.exp(network.log_probabilities(context, np.arange(network.size)))
    assert p.sum() == pytest.approx(1, abs=1e-4)
    assert np.exp(network.spelling).sum(1) == pytest.approx(1)


@pytest.mark.parametrize("known", [0, 1, 2, 3000])
def test_words_are_found_by_their_hash(known):
    rng = np.random.default_rng(5)
    spread = rng.integers(0, 2 ** 64, known, np.uint64)
    crowded = np.arange(known, dtype=np.uint64) * np.uint64(3)  # many with the same first bits
    ends = np.array([0, 1, 2 ** 64 - 1], np.uint64)
    for own in (spread, crowded):
        own = np.unique(own)
        network = lm_scoring.WindowNetwork.fresh(own)
        asked = np.concatenate([own, own + np.uint64(1), ends, rng.integers(0, 2 ** 64, 500, np.uint64)])
        place = {h: i + 1 for i, h in enumerate(own.tolist())}
        assert network.word_ids(asked).tolist() == [place.get(h, len(own) + 1) for h in asked.tolist()]


def forks_passed(counts):
    """(fork, side) from every leaf to the root, by joining the two rarest parts again and again."""
    parts = sorted((size, i, [i]) for i, size in enumerate(counts))
    passed = [[] for _ in counts]
    for fork in range(len(counts) - 1):
        for side in (0, 1):
            for leaf in parts[side][2]:
                passed[leaf].append((fork, side))
        joined = (parts[0][0] + parts[1][0], len(counts) + fork, parts[0][2] + parts[1][2])
        parts = sorted([*parts[2:], joined])
    return passed


@pytest.mark.parametrize("known", [5, 400])  # all forks are at the top of the tree; most are below it
def test_training_and_likelihoods_equal_a_plain_calculation(known):
    rng = np.random.default_rng(4)
    counts = 2.0 ** np.arange(known + 2)[::-1] if known < 10 else rng.permutation(known + 2) + 1.0
    network = lm_scoring.WindowNetwork.fresh(np.arange(known, dtype=np.uint64), counts[1:-1], int(counts[-1]) - 1)
    forks = forks_passed([1.0, *counts[1:-1], counts[-1]])
    size = network.size
    context, target = rng.integers(0, size, (60, 4)), rng.integers(0, size, 60)
    context[:40, 1] = 3  # one word that is read many times
    old = network.weights.astype(float)
    slopes, used, likelihood = np.zeros_like(old), np.zeros(len(old)), np.zeros(60)
    for i in range(60):
        places = old[2 * size - 1:-1]
        units = np.tanh((old[context[i]] * places).sum(0) + old[-1])
        units[-1] = 1
        back = np.zeros_like(units)
        for fork, side in forks[target[i]]:
            chance = 1 / (1 + np.exp(-units @ old[size + fork]))
            likelihood[i] += np.log(chance if side else 1 - chance)
            slopes[size + fork] += (chance - side) * units
            back += (chance - side) * old[size + fork]
            used[size + fork] += 1
        back *= 1 - units ** 2
        for place, word in enumerate(context[i]):
            slopes[word] += back * places[place]
            slopes[2 * size - 1 + place] += back * old[word]
            used[word] += 1
        slopes[-1] += back
    used[2 * size - 1:] = 1
    assert network.log_probabilities(context, target) == pytest.approx(likelihood, abs=1e-4)
    trainer = lm_scoring.Trainer(network)
    trainer.step(context, target)
    assert trainer.net.weights == pytest.approx(old - 0.2 * slopes / np.sqrt(1 + slopes ** 2), abs=1e-4)
    assert trainer.seen.tolist() == used.tolist()


def test_every_word_has_a_likelihood_of_its_own(spark):
    rng = random.Random(6)
    made_up = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(400)]
    told = made_up[:150] * 40 + made_up[150:300] * 4
    rng.shuffle(told)
    docs = spark.createDataFrame([(i, " ".join(told[i::66])) for i in range(66)], SCHEMA)
    network = lm_scoring.trained_network(docs)
    assert len(network.known) == 300
    alone = spark.createDataFrame(list(enumerate(made_up)), SCHEMA)
    score = [r.log_likelihood for r in lm_scoring.pseudo_likelihood(alone, network).collect()]
    assert min(score[:150]) > max(score[150:300]) and min(score[150:300]) > max(score[300:])
    assert len({round(x, 6) for x in score[300:]}) == 100  # words never seen are told apart by their spelling


def test_every_position_is_trained_on_once(monkeypatch):
    seen = []
    monkeypatch.setattr(lm_scoring.Trainer, "step", lambda self, context, target: seen.extend(target.tolist()))
    network = lm_scoring.WindowNetwork.fresh(np.arange(5, dtype=np.uint64))
    texts = pa.array(["one two", None, "three", "four five six " * 1000])
    for number in range(lm_scoring.PASSES):
        seen.clear()
        list(lm_scoring._training(network, number)(iter([pa.RecordBatch.from_arrays([texts], ["text"])])))
        assert len(seen) == 3003


def test_quality_is_learned_from_labels(spark):
    rng = random.Random(3)
    good = sentences(rng, EN, 150)
    bad = [" | ".join(t.upper().split()) + " ###" for t in sentences(rng, DE, 150)]
    rows = [(i, t, i % 2) for i, t in enumerate(x for pair in zip(bad, good) for x in pair)]
    docs = spark.createDataFrame([r[:2] for r in rows], SCHEMA)
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 200] + [(None, 1), (7, None), (10**6, 1)],
                                   "doc_id long, quality int")
    model = quality_model.fitted_model(docs, labels)
    held_out = quality_model.scored(docs.where("doc_id >= 200"), model).collect()
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in held_out)
    odd = quality_model.scored(spark.createDataFrame(ODD, SCHEMA), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)


def test_pipeline_keeps_what_counts_as_good(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: None)
    monkeypatch.setattr(quality_model, "fitted_model", lambda *_: None)
    monkeypatch.setattr(quality_model, "probability", lambda text, model: F.col("doc_id") / 100)
    docs = spark.createDataFrame([(i, "text") for i in (49, 50, 69, 70, 99)], SCHEMA).withColumn("_score", F.lit("kept"))
    kept = corpus_pipeline.reject_low_quality(spark, docs, "")
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [70, 99]


def test_repeated_words_features():
    (_, x), = quality_model.text_features(pa.array(["a b c a b c", None]))
    at = quality_model.FEATURES.index
    assert x[0][at("distinct_words")] == 0.5 and x[0][at("repeated_windows")] == pytest.approx(1 / 6)
    assert x[1][at("log_words")] == 0


@pytest.mark.parametrize("lengths", [[], [1], [2048], [2049, 5], [700] * 9, [1500, 548, 1, 6000, 2047] * 40])
def test_packing_places_every_token_once(lengths):
    pieces, used = packing.pack_lengths(np.array(lengths, dtype=int))
    for doc, length in enumerate(lengths):
        own = sorted((s, n) for d, s, n, _, _ in pieces.tolist() if d == doc)
        assert [s for s, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) == length
    assert len(set(pieces[:, 3].tolist())) == used
    for s in range(used):
        own = pieces[pieces[:, 3] == s]
        assert own[:, 4].tolist() == (np.cumsum(own[:, 2]) - own[:, 2]).tolist() and own[:, 2].sum() <= 2048


def test_packing_wastes_little():
    lengths = np.random.default_rng(4).integers(1, 3000, 800)
    pieces, used = packing.pack_lengths(lengths)
    fill = np.bincount(pieces[:, 3], pieces[:, 2]).astype(int)
    padding = sum(2048 - f for f in fill if f & (f - 1))
    assert padding < 0.02 * lengths.sum()


def test_least_squares_solves_a_known_case():
    a = np.array([[1.0, 0, 1], [0, 1, 1]])
    assert packing.non_negative_least_squares(a, np.array([3.0, 3.0])) @ a.T == pytest.approx([3, 3])


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_packed_ids_are_the_tokenizers(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file())
    rng = random.Random(5)
    letters = "aB'sdlL.,!<|>endoftext09½éÉÀßſŸ×ŉJİıΣσς \t\n\x1c\x85\u0301ñ日 "
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(300)] + ["a <|endoftext|> b", "<|startoftext|>x <|ENDOFTEXT|>"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(i or 900, t) for i, t in ODD if i != 5], SCHEMA)
    found = {}
    for r in packing.packed_documents(docs, tokenizer_file()).orderBy("doc_id", "start").collect():
        found[r.doc_id] = found.get(r.doc_id, b"") + bytes(r.ids)
    for i in range(7, len(texts)):
        assert np.frombuffer(found[i], "<u4").tolist() == tokenizer.encode(texts[i], add_special_tokens=False).ids + [1]
