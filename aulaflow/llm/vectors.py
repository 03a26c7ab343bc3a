"""Approximate nearest neighbours by a permutation index.

A bounded sample of the vectors serves as pivots.  A vector is represented by its
nearest pivots in order.  Each block of the index posts its vectors in one inverted
file per pivot, with the pivot's place in the vector's order.  A query adds up the
postings of its own pivots; the sum falls as the footrule distance between the two
orders rises.  The best ``RERANK`` share of the block is then ranked by the true inner
product.  Every query meets every block, so each row can be found.

Vectors of different norms are compared as if each had a further component that makes
all norms equal; the largest inner product is then the smallest distance.

Defined results: vectors that are null or zero, hold a null or a value that is not
finite, have a null id, or another length than most (of equally many, the greater one)
take no part; equal scores go by id; a query with fewer candidates than asked for gets them
all; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulaflow.llm.common import read, store

NEIGHBOURS = 20
PIVOTS = 128  # at most 256: a posting names its pivot in one byte
ORDERED = 64  # pivots in a vector's order
RERANK = 0.15  # share of a block whose inner products are computed
# Each block of the index is sent once to each part of the queries.
BLOCK_ROWS, QUERY_ROWS = 8192, 4096

_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def usable_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows that take part."""
    rows = table.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                        F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("length")).count().orderBy(
        F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("vector") == F.lit(usual["length"] if usual else 0))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS) -> np.ndarray:
    """Vectors drawn by the hashes of their ids, spread out: each next one is the
    drawn vector whose greatest cosine to those before is least.  Copies and near
    copies of one vector, however many, thus give one pivot while others are left."""
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(8 * pivots).collect()
    if not drawn:
        return np.empty((0, 0))
    x = np.array([r["vector"] for r in drawn])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    chosen, closest = [0], unit @ unit[0]
    while len(chosen) < min(pivots, len(x)):
        chosen.append(int(np.argmin(closest)))
        closest = np.maximum(closest, unit @ unit[chosen[-1]])
    return x[chosen]


def permutation_index(vectors: DataFrame, pivots: np.ndarray, ordered: int = ORDERED,
                      queries: bool = False) -> DataFrame:
    """The vectors with their nearest pivots in order, one byte each."""
    longest = vectors.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))
    longest = longest.first()[0] or 0.0

    def level(x: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(longest - (x * x).sum(axis=1), 0))

    def orders(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("vector"))
            near = x @ pivots.T
            if not queries:
                near += np.outer(level(x), level(pivots))
            order = np.argsort(-near, axis=1, kind="stable")[:, :ordered].astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"),
                 pa.array([row.tobytes() for row in order], pa.binary())],
                names=["vec_id", "vector", "pivots"])

    return vectors.mapInArrow(orders, "vec_id bigint, vector array<double>, pivots binary")


def _orders(table: pa.Table) -> np.ndarray:
    joined = b"".join(table.column("pivots").to_pylist())
    return np.frombuffer(joined, np.uint8).reshape(table.num_rows, -1)


def _inverted_files(orders: np.ndarray, n_pivots: int) -> np.ndarray:
    """One file per pivot: how near it is to each row, from the length of the rows'
    orders for their first pivot down to 1, and 0 for rows that don't list it."""
    files = np.zeros((n_pivots, len(orders)), np.uint16)
    files[orders.T, np.arange(len(orders))] = np.arange(orders.shape[1], 0, -1)[:, None]
    return files


def _without_spare_copies(x: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Rows in order of id, without those that ``k`` equal vectors precede, which no
    search can return."""
    rows = np.argsort(ids, kind="stable")
    _, group = np.unique(x[rows], axis=0, return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    first = np.searchsorted(group[by_group], group[by_group])
    return rows[np.sort(by_group[np.arange(len(rows)) - first < k])]


def _searcher(k: int, n_pivots: int, rerank: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        if not block.num_rows or not asked.num_rows:
            return _FOUND.empty_table()
        x, ids = _matrix(block.column("vector")), block.column("vec_id").to_numpy()
        rows = _without_spare_copies(x, ids, k + 1)  # one more: the query's own row
        x, ids, orders = x[rows], ids[rows], _orders(block)[rows]
        files = _inverted_files(orders, n_pivots)
        # A query's own nearness to its pivots, as wide as the files: much faster to compare.
        own = np.repeat(np.arange(orders.shape[1], 0, -1, dtype=np.uint16)[:, None], len(ids), axis=1)
        n_candidates = min(len(ids), max(8 * k, int(rerank * len(ids))))

        found = []
        for query, vector, order in zip(asked.column("vec_id").to_numpy(),
                                        _matrix(asked.column("vector")), _orders(asked)):
            common = np.minimum(files[order], own).sum(axis=0, dtype=np.uint16).astype(np.int32)
            near = np.argpartition(-common, n_candidates - 1)[:n_candidates]
            near = near[ids[near] != query]
            scores = x[near] @ vector
            if len(near) > k:  # sort only those that reach the k-th score
                top = ~(-scores > np.partition(-scores, k - 1)[k - 1])
                near, scores = near[top], scores[top]
            best = np.lexsort((ids[near], -scores))[:k]
            found.append((np.full(len(best), query), ids[near][best], scores[best]))
        return pa.table([np.concatenate(c) for c in zip(*found)], schema=_FOUND)
    return search


def nearest(index: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, n_pivots: int = PIVOTS,
            rerank: float = RERANK) -> DataFrame:
    """The ``k`` rows of ``index`` nearest to each of ``queries``, both made by
    ``permutation_index``: query_id, rank from 1, vec_id, score."""
    blocks = max(1, -(-index.count() // BLOCK_ROWS))
    parts = max(1, -(-queries.count() // QUERY_ROWS))

    def dealt(rows: DataFrame, own: str, own_n: int, other: str, other_n: int) -> DataFrame:
        return rows.withColumns({
            own: F.pmod(F.xxhash64("vec_id"), F.lit(own_n)).cast("int"),
            other: F.explode(F.sequence(F.lit(0), F.lit(other_n - 1)))})

    found = dealt(index, "block", blocks, "part", parts).groupBy("block", "part").cogroup(
        dealt(queries, "part", parts, "block", blocks).groupBy("block", "part")).applyInArrow(
        _searcher(k, n_pivots, rerank), "query_id bigint, vec_id bigint, score double")
    ranked = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def search_table(table: DataFrame, is_query: str, k: int = NEIGHBOURS) -> DataFrame:
    """Search a table's vectors for the neighbours of those that ``is_query`` names."""
    vectors = store(usable_vectors(table), "vectors")
    pivots = choose_pivots(vectors)
    if not len(pivots):
        return table.sparkSession.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score double")
    index = store(permutation_index(vectors, pivots), "permutation_index")
    queries = store(permutation_index(vectors.where(is_query), pivots, queries=True),
                    "permutation_queries")
    return nearest(index, queries, k)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every twentieth id."""
    return search_table(read(spark, sf_dir, "embeddings"), "vec_id % 20 = 0")
