"""Hard negatives: for an anchor and each of its positives, the most similar rows of
another label within a band below the positive's own similarity.

Anchors are clustered by direction.  For each cluster, candidates are sorted once by the
angular upper bound: their length times the cosine of their angle to the centre, less the
widest angle of a member.  All members walk this list from its top; a member stops when
the bound certifies that nothing further can enter its results.  The first walk finds the
positives (the most similar rows of the anchor's label), the second one the negatives.

Components are scaled and rounded down to whole numbers, so similarities are exact inner
products.  Anchors are searched in blocks of bounded size, each against all rows.

Defined results: rows with a null id, label or vector, with a null component or one that is
not finite, or with another length than most vectors take no part; of rows with the same
id, the least by label and vector does; equal similarities go by id; an anchor without
positives, or a positive without negatives in its band, has no rows; an empty table gives
an empty result; other columns are not read.  Exact up to inner products of 2^53.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aulaflow.llm.common import store

POSITIVES, NEGATIVES = 5, 10
BAND = (30, 90)  # per cent of the positive's similarity
SCALE = 256
ANCHORS_AT_ONCE = 8192
CLUSTER_ANCHORS = 64
_STEP, _LONGEST_STEP = 256, 4096  # candidates that members meet at once, at first and later
_ROUNDS = 5
_FOUND = pa.schema([("request", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])


def labelled_vectors(table: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part."""
    rows = table.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall(
            "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(
        F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("vector") == (length["length"] if length else 0)).groupBy("vec_id").agg(
        F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.label", "row.vector")


@dataclass
class Requests:
    """What is sought, one row each: the best ``k`` rows of the anchor's label, or of any
    other, with a similarity from ``low`` to ``high``."""
    anchor: np.ndarray  # row of ``vectors``, in ascending order
    ids: np.ndarray  # of the anchors
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    k: int


@dataclass
class Cluster:
    centre: np.ndarray
    widest: float  # angle of a member to the centre
    members: np.ndarray  # rows of the anchors


def _angles(unit: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(unit @ centre, -1, 1))


def _units(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.maximum(lengths, 1e-300)[:, None], lengths


def cluster_anchors(vectors: np.ndarray, size: int = CLUSTER_ANCHORS) -> list[Cluster]:
    """Anchors grouped about centres by a few rounds of spherical k-means."""
    unit, _ = _units(vectors)
    centres = unit[::size]
    for _ in range(_ROUNDS):
        nearest = np.argmax(unit @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        centres = np.where(np.any(sums != 0, axis=1)[:, None], _units(sums)[0], centres)
    nearest = np.argmax(unit @ centres.T, axis=1)
    out = []
    for i in np.unique(nearest):
        members = np.flatnonzero(nearest == i)
        out.append(Cluster(centres[i], float(_angles(unit[members], centres[i]).max()), members))
    return out


class _Results:
    """The best rows of each request so far, best first."""

    def __init__(self, requests: Requests):
        self.low = requests.low
        self.scores = np.full((len(requests.low), requests.k), -np.inf)
        self.ids = np.zeros(self.scores.shape, np.int64)

    def least(self, requests: np.ndarray) -> np.ndarray:
        """The similarity that a new row of each request must reach."""
        return np.maximum(self.low[requests], self.scores[requests, -1])

    def add(self, requests: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge new rows with those of their requests; all others stay untouched."""
        last, k = self.scores[requests, -1], self.scores.shape[1]
        better = (scores > last) | ((scores == last) & (ids < self.ids[requests, -1]))
        met = np.unique(requests[better])
        request, score, row_id = (np.concatenate((old, new[better])) for old, new in (
            (np.repeat(met, k), requests), (self.scores[met].ravel(), scores), (self.ids[met].ravel(), ids)))
        order = np.lexsort((row_id, -score, request))
        request = request[order]
        rank = np.arange(len(request)) - np.searchsorted(request, request)
        kept = rank < k
        self.scores[request[kept], rank[kept]] = score[order][kept]
        self.ids[request[kept], rank[kept]] = row_id[order][kept]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Request, id and similarity of each row."""
        request, place = np.nonzero(self.scores > -np.inf)
        return request, self.ids[request, place], self.scores[request, place].astype(np.int64)


class Candidates:
    """A batch of rows, with what every cluster needs of them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, reach: float):
        """``reach``: the greatest length of an anchor."""
        self.ids, self.labels = ids, labels
        self.unit, self.lengths = _units(vectors)
        # Whole numbers below 2^24 are exact in single precision, and so are sums up to there.
        single = reach * self.lengths.max(initial=0) < 2**24 - 1
        self.vectors = vectors.astype(np.float32 if single else np.float64)


def walk(cluster: Cluster, requests: Requests, results: _Results, rows: Candidates) -> int:
    """Lead the cluster's members along the candidates; returns how far the last one went."""
    away = np.maximum(_angles(rows.unit, cluster.centre) - cluster.widest, 0)
    bounds = rows.lengths * np.cos(away)
    order = np.argsort(-bounds)
    bounds = bounds[order] + rows.lengths.max(initial=0) * 1e-6  # beyond rounding
    active = np.flatnonzero(np.isin(requests.anchor, cluster.members))
    reach = np.linalg.norm(requests.vectors[requests.anchor[active]], axis=1)
    at, step = 0, _STEP
    while at < len(order):
        going = reach * bounds[at] + 1 >= results.least(active)
        active, reach = active[going], reach[going]
        if not len(active):
            return at
        here = order[at:at + step]
        # An anchor's requests share its similarities; each row met goes to those that it suits.
        anchors, first, count = np.unique(requests.anchor[active], return_index=True, return_counts=True)
        scores = requests.vectors[anchors].astype(rows.vectors.dtype) @ rows.vectors[here].T
        low = np.minimum.reduceat(results.least(active), first).astype(scores.dtype)
        high = np.maximum.reduceat(requests.high[active], first).astype(scores.dtype)
        good = (scores >= low[:, None]) & (scores <= high[:, None])
        good &= (requests.labels[anchors, None] == rows.labels[here]) == requests.same_label
        anchor, place = np.nonzero(good)
        other = requests.ids[anchors[anchor]] != rows.ids[here[place]]
        anchor, place = anchor[other], place[other]
        score, ids = scores[anchor, place].astype(float), rows.ids[here[place]]
        for i in range(count.max()):
            has = np.flatnonzero(i < count[anchor])
            request = active[first[anchor[has]] + i]
            fits = (score[has] >= results.low[request]) & (score[has] <= requests.high[request])
            if fits.any():
                results.add(request[fits], score[has][fits], ids[has][fits])
        at, step = at + step, min(2 * step, _LONGEST_STEP)
    return len(order)


def _search(vectors: DataFrame, requests: Requests, clusters: list[Cluster]) -> DataFrame:
    """The best rows of every request: request, vec_id, score, rank from 1."""
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = _Results(requests)
        reach = np.linalg.norm(requests.vectors, axis=1).max(initial=0)
        for batch in batches:
            x = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
            rows = Candidates(batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), x, reach)
            for cluster in clusters:
                walk(cluster, requests, results, rows)
        request, ids, score = results.rows()
        yield pa.RecordBatch.from_arrays([pa.array(request.astype(np.int32)), pa.array(ids),
                                          pa.array(score)], schema=_FOUND)

    best = Window.partitionBy("request").orderBy(F.desc("score"), "vec_id")
    return vectors.mapInArrow(search, "request int, vec_id bigint, score bigint").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= requests.k)


def _mine(vectors: DataFrame, anchors: list, positives: int, negatives: int,
          band: tuple[int, int]) -> DataFrame:
    """The hard negatives of a block of anchors."""
    n, x = len(anchors), np.array([r["vector"] for r in anchors], float)
    ids, labels = (np.array([r[c] for r in anchors], np.int64) for c in ("vec_id", "label"))
    clusters = cluster_anchors(x)
    own = Requests(np.arange(n), ids, labels, x, np.full(n, -np.inf), np.full(n, np.inf), True, positives)
    found = _search(vectors, own, clusters).where("score >= 0").orderBy("request", "rank").collect()
    request, positive, score, _ = np.array(found, np.int64).reshape(-1, 4).T
    # Whole similarities s with band[0] * score <= 100 * s <= band[1] * score.
    others = replace(own, anchor=request, low=-(-band[0] * score // 100).astype(float),
                     high=(band[1] * score // 100).astype(float), same_label=False, k=negatives)
    pairs = vectors.sparkSession.createDataFrame(
        [(i, int(ids[r]), int(p), int(s)) for i, (r, p, s) in enumerate(zip(request, positive, score))],
        "request int, anchor_id bigint, positive_id bigint, positive_score bigint")
    return _search(vectors, others, clusters).join(pairs, "request").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def hard_negatives(table: DataFrame, is_anchor: str, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, band: tuple[int, int] = BAND,
                   at_once: int = ANCHORS_AT_ONCE) -> DataFrame:
    """Mine a table (vec_id, label, embedding) for the rows that ``is_anchor`` names:
    anchor_id, positive_id, rank from 1, negative_id, positive_score, negative_score."""
    vectors = store(labelled_vectors(table), "labelled_vectors")
    anchors = vectors.where(is_anchor)
    blocks, found = 1 + anchors.count() // at_once, []
    for block in range(blocks):
        rows = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").collect()
        if rows:
            found.append(_mine(vectors, rows, positives, negatives, band))
    return reduce(DataFrame.unionByName, found) if found else table.sparkSession.createDataFrame(
        [], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
            "positive_score bigint, negative_score bigint")
