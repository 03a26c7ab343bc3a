"""Likelihoods of texts against a step-by-step model and plain counts; texts are made up."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from aulaflow.llm import gru
from aulaflow.llm.language_model import text_likelihoods
from pyspark.sql import functions as F


def _step_by_step(w: gru.Weights, text: np.ndarray) -> float:
    h, total, before, k = np.zeros(w.hidden), 0.0, 0, w.hidden
    for symbol in text:
        x, s = w.inputs[before].astype(float), h @ w.state
        gates = 1 / (1 + np.exp(-(x[:2 * k] + s[:2 * k])))
        new = np.tanh(x[2 * k:] + gates[:k] * s[2 * k:])
        h = gates[k:] * h + (1 - gates[k:]) * new
        group, member = divmod(int(symbol), w.n_members)
        for logits, i in ((h @ w.classes + w.class_bias, group),
                          (h @ w.members[group] + w.member_bias[group], member)):
            total += logits[i] - np.log(np.exp(logits).sum())
        before = symbol
    return total


def test_state_is_carried_through_whole_texts():
    rng = np.random.default_rng(1)
    texts = [np.append(rng.integers(1, 64, n), 0) for n in (0, 1, 15, 16, 17, 300, 2, 40)]
    w = gru.Weights(64, 8).start(np.ones(64))
    before = sum(_step_by_step(w, t) for t in texts)
    gru.train(w, texts * 20, 0, most_lanes=4)
    expected = [_step_by_step(w, t) for t in texts]
    assert sum(expected) > before
    for lanes in (1, 3, 512):
        assert gru.log_likelihoods(w, texts, 0, lanes) == pytest.approx(expected, rel=1e-4)


def test_base_scores_are_those_of_plain_counts(spark):
    texts = ["The cat sat", "the DOG\tsat down ", "", None, "unseen words é É", "the the the " * 30_000,
             "the cat sat", "down"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, n int"
                                 .replace("n int", "n_tokens string"))
    found = {r.doc_id: r for r in text_likelihoods(docs, F.col("doc_id").isin(4, 6)).collect()}
    tokens = [[*(t or "").encode().lower().split(), b""] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i not in (4, 6) for w in t)
    total = sum(counts.values())
    for i, t in enumerate(tokens):
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            i in (4, 6), len(t), sum(w in counts for w in t), total)
        assert r.base_score == pytest.approx(sum(
            math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in t))
        assert r.score < 0
    assert text_likelihoods(docs.limit(0), F.lit(False)).count() == 0


def test_each_text_keeps_its_own_unseen_words(spark):
    rng = np.random.default_rng(3)
    unseen = [rng.integers(0, 800, int(n)) for n in rng.integers(1, 400, 200)]  # repeats included
    rows = [(i, "seen " * (i % 7) + " ".join(f"new{w}" for w in words)) for i, words in enumerate(unseen)]
    docs = spark.createDataFrame([*rows, (-1, "seen")], "doc_id bigint, text string").coalesce(1)
    found = {r.doc_id: r for r in text_likelihoods(docs, F.col("doc_id") >= 0).collect()}
    divisor = 2 + 0.1 * 3  # training tokens are "seen" and one end
    for i, words in enumerate(unseen):
        known = i % 7 + 1
        assert (found[i].n_tokens, found[i].n_known) == (known + len(words), known)
        assert found[i].base_score == pytest.approx(
            known * math.log10(1.1 / divisor) + len(words) * math.log10(0.1 / divisor))
