"""Text quality by an additive model with pairwise interactions.

The score of a text is a sum of table entries: one table per feature, and one per chosen
pair of features.  Cyclic boosting fills the tables: round after round, each feature in
turn (later each pair) gets a shallow tree fitted to what the sum still misses, and the
tree's steps are added to that table.  Scoring looks up each feature's bin and adds.

Features are shares and means of a whole text's characters, words and lines, so that long
and short texts compare.  The model is fitted on at most ``FIT_ROWS`` labelled documents,
drawn by the hashes of their ids; scoring covers every document.

Defined results: a null text counts as empty and has a score like any other; labels that
are null are not learnt from; without any labels every score is 0.5; repeated rows keep
one row each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow.llm.common import read

FIT_ROWS = 40_000
THRESHOLD = 0.3
FEATURES = ("length", "word_length", "upper", "digits", "marks", "words_with_marks",
            "distinct_words", "top_word", "repeats", "distinct_lines", "line_length", "letters")
BINS, PAIR_BINS, PAIRS = 32, 8, 8
ROUNDS, PAIR_ROUNDS, RATE, LEAST_ROWS = 150, 60, 0.15, 20

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_LETTER = _UPPER | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128)
_MARK = (_BYTES > 32) & ~_DIGIT & ~_LETTER & ~np.isin(_BYTES, list(b".,"))
_ENDINGS = tuple(bytes([b]) for b in np.flatnonzero(_MARK))


def text_features(text: bytes) -> list[float]:
    """The features of a text in UTF-8, in the order of ``FEATURES``."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    lines = [line for line in text.split(b"\n") if line.strip()]
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n, size, seen = len(words), len(text), Counter(words)
    return [
        np.log(size),
        sum(map(len, words)) / n,
        counts[_UPPER].sum() / size,
        counts[_DIGIT].sum() / size,
        counts[_MARK].sum() / size,
        sum(1 for w in words if w.endswith(_ENDINGS)) / n,
        len(seen) / n,
        max(seen.values()) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        np.log(size / len(lines)),
        counts[_LETTER].sum() / size,
    ]


def _tree(gain: np.ndarray, weight: np.ndarray, rows: np.ndarray, splits: int) -> np.ndarray:
    """A step function over ordered bins: the ``splits`` best cuts, one after the other.

    ``gain``, ``weight``: sums of the loss's first and second derivatives by bin."""
    leaves, steps = [(0, len(gain))], np.zeros(len(gain))
    for _ in range(splits):
        best = (1e-9, None, None)
        for leaf, (a, b) in enumerate(leaves):
            g, w, n = (np.cumsum(x[a:b]) for x in (gain, weight, rows))
            left = g[:-1] ** 2 / (w[:-1] + 1)
            right = (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
            better = left + right - g[-1] ** 2 / (w[-1] + 1)
            better[(n[:-1] < LEAST_ROWS) | (n[-1] - n[:-1] < LEAST_ROWS)] = 0
            if len(better) and better.max() > best[0]:
                best = better.max(), leaf, a + int(better.argmax()) + 1
        if best[1] is None:
            break
        a, b = leaves.pop(best[1])
        leaves += [(a, best[2]), (best[2], b)]
    for a, b in leaves:
        steps[a:b] = gain[a:b].sum() / (weight[a:b].sum() + 1)
    return steps


def _pair_tree(gain: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Cut one of two features once, then the other on either side."""
    best, steps = -1.0, np.zeros_like(gain)
    for turned in (False, True):
        g, w, n = (x.T if turned else x for x in (gain, weight, rows))
        for cut in range(1, len(g)):
            sides = [_tree(g[s].sum(0), w[s].sum(0), n[s].sum(0), 1)
                     for s in (slice(0, cut), slice(cut, None))]
            fit = sum((2 * t * g[s].sum(0) - t * t * w[s].sum(0)).sum()
                      for t, s in zip(sides, (slice(0, cut), slice(cut, None))))
            if fit > best:
                table = np.concatenate([np.tile(sides[0], (cut, 1)),
                                        np.tile(sides[1], (len(g) - cut, 1))])
                best, steps = fit, table.T if turned else table
    return steps


@dataclass
class AdditiveModel:
    """Lookup tables over the bins of features and of pairs of features."""

    base: float
    edges: list[np.ndarray]  # by feature: the bins' borders
    tables: list[np.ndarray]  # by feature
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.base)
        for i, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, features[:, i], side="right")]
        coarse = [np.searchsorted(e, features[:, i], side="right")
                  for i, e in enumerate(self.pair_edges)]
        for (i, j), table in self.pairs.items():
            total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins))


def fit_additive(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the tables by cyclic boosting of the logistic loss: first every feature in
    turn, then the pairs that explain most of what is left."""
    n, k = features.shape if len(features) else (0, len(FEATURES))
    if not n:
        return AdditiveModel(0.0, [np.empty(0)] * k, [np.zeros(1)] * k, [np.empty(0)] * k, {})
    share = (labels.sum() + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    edges = [_edges(features[:, i], BINS) for i in range(k)]
    pair_edges = [_edges(features[:, i], PAIR_BINS) for i in range(k)]
    bins = [np.searchsorted(e, features[:, i], side="right") for i, e in enumerate(edges)]
    coarse = [np.searchsorted(e, features[:, i], side="right") for i, e in enumerate(pair_edges)]
    rows = [np.bincount(b, minlength=len(e) + 1) for b, e in zip(bins, edges)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(n, base)

    def derivatives() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for i, b in enumerate(bins):
            g, w = (np.bincount(b, x, len(tables[i])) for x in derivatives())
            steps = RATE * _tree(g, w, rows[i], 3)
            tables[i] += steps
            total += steps[b]

    def by_cell(i: int, j: int, x: np.ndarray | None = None) -> np.ndarray:
        shape = len(pair_edges[i]) + 1, len(pair_edges[j]) + 1
        return np.bincount(coarse[i] * shape[1] + coarse[j], x, shape[0] * shape[1]).reshape(shape)

    g, w = derivatives()
    left = {(i, j): (by_cell(i, j, g) ** 2 / (by_cell(i, j, w) + 1)).sum()
            for i, j in combinations(range(k), 2)}
    pairs = {p: np.zeros_like(by_cell(*p), float) for p in sorted(left, key=left.get)[-PAIRS:]}
    for _ in range(PAIR_ROUNDS):
        for (i, j), table in pairs.items():
            g, w = derivatives()
            steps = RATE * _pair_tree(by_cell(i, j, g), by_cell(i, j, w), by_cell(i, j))
            table += steps
            total += steps[coarse[i], coarse[j]]
    return AdditiveModel(base, edges, tables, pair_edges, pairs)


def _features(texts: pd.Series) -> np.ndarray:
    return np.array([text_features(t) for t in texts]).reshape(-1, len(FEATURES))


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> AdditiveModel:
    """Learn ``labels`` (doc_id, quality 0 or 1) from at most ``fit_rows`` documents."""
    drawn = labels.where("quality IN (0, 1)").select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(fit_rows)

    def features(batches):
        for rows in batches:
            yield pd.DataFrame({"quality": rows["quality"],
                                "features": list(_features(rows["text"]))})

    known = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).join(
        F.broadcast(drawn), "doc_id")  # fit_rows at most
    rows = known.select("quality", "text").mapInPandas(
        features, "quality int, features array<double>").collect()
    rows.sort()  # the same tables whatever the order of tasks
    return fit_additive(np.array([r["features"] for r in rows]),
                        np.array([r["quality"] for r in rows], float))


def quality_score(model: AdditiveModel, text: str = "text") -> Column:
    """The model's probability that a text is labelled 1."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(_features(texts)))

    return score(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for testing: a fifth, by their ids' CRC-32."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document by a model of the labels that are not held out."""
    model = fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       quality_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of ``documents``, learnt from ``labels``."""
    return quality_scores(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
