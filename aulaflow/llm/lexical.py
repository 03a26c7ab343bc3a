"""Ranked lexical search: the documents that best match each of a set of items.

Terms are runs of letters and digits.  Documents are restricted to the terms that the
items use.  For an item, the documents of a batch form a prefix tree: each is the path of
its terms among the item's, the rarest first, so documents with the same terms share a
path, and those without any rare term lie together.  A subtree can score no more than its
greatest term frequencies and its least length factor allow.  The search goes depth first,
into the branch that has the term before the one that lacks it, and leaves out subtrees
that cannot reach the item's results so far.

The score of a document sums, over the item's terms with repeats,
``weight * (10^9 * tf div (1000 * tf + 12 * m))``, all in whole numbers: ``weight`` falls with
the number of documents that hold the term, and ``m`` rises with the document's length.

Items are searched in blocks of bounded size, each against all documents.

Defined results: null texts have no terms; a document without an id counts in the
statistics but cannot be named, so it is not returned; repeated ids are ranked row by row;
of items with the same id, the one with the least text counts; equal scores go by id;
empty tables give an empty result; other columns are not read.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulaflow.llm.common import read, store, text_bytes

RESULTS = 20
ITEMS_AT_ONCE = 2000
_LEAF = 128  # documents that are scored at once
# Letters and digits stay, capital ones as small ones; of ASCII, all else separates.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

_VECTORS = "doc_id bigint, length bigint, terms array<int>, counts array<int>"
_FOUND = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_TERM_BYTES).split()


def restricted_vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and how often it holds those in ``numbers``."""
    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts, ends = [], [], [], [0]
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                found = np.fromiter(map(numbers.get, words, repeat(-1)), np.int32, len(words))
                found, count = np.unique(found[found >= 0], return_counts=True)
                lengths.append(len(words))
                terms.append(found)
                counts.append(count)
                ends.append(ends[-1] + len(found))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64())] + [
                    pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*x, np.empty(0, np.int32)]),
                                                            pa.int32())) for x in (terms, counts)],
                names=["doc_id", "length", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes()).mapInArrow(
        vectors, _VECTORS)


@dataclass
class Item:
    """An item's terms in order of the documents that hold them, the fewest first."""
    item_id: int
    terms: np.ndarray
    weights: np.ndarray  # times how often the item holds the term
    scores: np.ndarray  # of the best documents so far, the best first
    doc_ids: np.ndarray


def _scores(weights: np.ndarray, counts: np.ndarray, m: np.ndarray | int) -> np.ndarray:
    return weights @ (10**9 * counts // (1000 * counts + 12 * m))


def search_tree(item: Item, counts: np.ndarray, m: np.ndarray, doc_ids: np.ndarray,
                k: int = RESULTS) -> None:
    """Add a batch's best documents to the item's.  ``counts``: a row per term of the item,
    a column per document."""
    present = counts > 0
    # Columns in order of their paths: those with the first term first, and so on.
    words = [np.packbits(np.resize(part, (64, part.shape[1])) if len(part) == 64 else np.concatenate(
        (part, np.zeros((64 - len(part), part.shape[1]), bool))), axis=0).T.copy().view(">u8")[:, 0]
        for part in (present[i:i + 64] for i in range(0, len(present), 64))]
    order = np.lexsort([~w.astype(np.uint64) for w in reversed(words)])
    order = order[:np.count_nonzero(present.any(axis=0))]  # those without any term come last
    counts, present, m, doc_ids = counts[:, order], present[:, order], m[order], doc_ids[order]

    nodes = [(0, len(order), 0)]  # first column, end, terms that all its columns agree on
    while nodes:
        begin, end, depth = nodes.pop()
        if begin == end:
            continue
        least = item.scores[-1] if len(item.scores) == k else 1
        if _scores(item.weights, counts[:, begin:end].max(axis=1), m[begin:end].min()) < least:
            continue
        if end - begin > _LEAF and depth < len(counts):
            middle = begin + int(np.count_nonzero(present[depth, begin:end]))
            nodes += [(middle, end, depth + 1), (begin, middle, depth + 1)]
            continue
        scores = _scores(item.weights, counts[:, begin:end], m[begin:end])
        good = scores >= least
        scores = np.concatenate((item.scores, scores[good]))
        ids = np.concatenate((item.doc_ids, doc_ids[begin:end][good]))
        best = np.lexsort((ids, -scores))[:k]
        item.scores, item.doc_ids = scores[best], ids[best]


def _searcher(items: list[Item], n_docs: int, n_terms: int, k: int) -> Callable:
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(batch.column("terms").value_lengths().to_numpy())
            terms = batch.column("terms").flatten().to_numpy()
            counts = batch.column("counts").flatten().to_numpy()
            docs = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
            m = 75 + 25 * batch.column("length").to_numpy() * n_docs // n_terms
            ids = batch.column("doc_id").to_numpy()
            by_term = np.argsort(terms, kind="stable")
            terms, counts, docs = terms[by_term], counts[by_term], docs[by_term]
            for item in items:
                own = np.zeros((len(item.terms), len(ids)), np.int64)
                for row, a, b in zip(own, np.searchsorted(terms, item.terms),
                                     np.searchsorted(terms, item.terms, "right")):
                    row[docs[a:b]] = counts[a:b]
                search_tree(item, own, m, ids, k)
        for item in items:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(item.scores), item.item_id)), pa.array(item.doc_ids),
                 pa.array(item.scores)], schema=_FOUND)
    return search


def _search_block(docs: DataFrame, asked: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    """The best documents of each task for a block of items (id, terms)."""
    numbers = {term: i for i, term in enumerate(sorted({t for _, terms in asked for t in terms}))}
    vectors = store(restricted_vectors(docs, numbers), "term_vectors")
    n_docs, n_terms = vectors.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    items = []
    for item_id, terms in asked:
        known = sorted((holders[i], i, n) for i, n in Counter(map(numbers.get, terms)).items()
                       if i in holders)
        if known:
            items.append(Item(item_id, np.array([i for _, i, _ in known]), np.array([
                n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df, _, n in known]),
                np.empty(0, np.int64), np.empty(0, np.int64)))
    return vectors.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(
        _searcher(items, n_docs, n_terms, k), "item_id bigint, doc_id bigint, score bigint")


def search_items(docs: DataFrame, items: DataFrame, k: int = RESULTS,
                 at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """The ``k`` best documents for each item (item_id, text) with a score above 0:
    item_id, rank from 1, doc_id, score."""
    items = items.groupBy(F.col("item_id").cast("bigint").alias("item_id")).agg(
        F.min("text").alias("text")).where("item_id IS NOT NULL AND text IS NOT NULL")
    blocks = 1 + items.count() // at_once
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        found.append(_search_block(docs, [(r["item_id"], terms_of(r["text"].encode())) for r in rows], k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that best match each item of ``benchmark``."""
    return search_items(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
