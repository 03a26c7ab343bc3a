"""Exact duplicates of whole texts through a cuckoo-filter index.

Texts are equal when they are identical without ASCII white space.  Every text
becomes the SHA-256 digest of what remains.  Digests are folded by cuckoo-filter
indexes (``cuckoo.CuckooIndex``): first one per input partition, which leaves one
row for each of its distinct digests, then one per range of digests.  A group of
copies, however large, therefore sends one row per partition.

The folded groups are the live digests of a corpus.  ``update_live`` applies later
insertions and deletions to them, partition by partition.

Defined results: a null text counts as empty; of equal texts the one with the most
code points stays, then the smallest doc_id (a null id last); rows that repeat a
doc_id are one document each and share a verdict; an empty table gives an empty
result; other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow.llm.common import SPACE, read, store, text_bytes
from aulaflow.llm.cuckoo import CuckooIndex

_NO_ID = 2**63 - 1  # orders a null id after all others
_LIVE, _REMOVE, _ADD = 0, 1, 2  # order in which a shard replays its rows
_GROUPS = pa.schema([("digest", pa.binary()), ("n_chars", pa.int64()), ("keep_id", pa.int64()),
                     ("group_size", pa.int64())])
GROUP_COLUMNS = "digest binary, n_chars bigint, keep_id bigint, group_size bigint"


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(t.as_py().translate(None, SPACE)).digest()
                   for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_chars"), pa.array(digests, pa.binary())],
            names=["doc_id", "n_chars", "digest"])


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, code points of the text, and digest of the text without white space."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_chars"),
        text_bytes(),
    ).mapInArrow(_digests, "doc_id bigint, n_chars bigint, digest binary")


def _better(a: tuple, b: tuple) -> tuple:
    """Of two (code points, id, copies): the one that stays, with all copies."""
    best = a if (-a[0], a[1]) <= (-b[0], b[1]) else b
    return best[0], best[1], a[2] + b[2]


def _rows(index: CuckooIndex, size: int = 50_000) -> Iterator[pa.RecordBatch]:
    part: list[tuple] = []
    for digest, (chars, keep, copies) in index.items():
        part.append((digest, chars, None if keep == _NO_ID else keep, copies))
        if len(part) == size:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*part), _GROUPS)], schema=_GROUPS)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*part), _GROUPS)], schema=_GROUPS)


def _fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct digest of a partition."""
    index = CuckooIndex()
    for batch in batches:
        columns = [batch.column(n).to_pylist() for n in _GROUPS.names]
        for digest, chars, keep, copies in zip(*columns):
            new = chars, _NO_ID if keep is None else keep, copies
            if index.may_contain(digest):
                live = index.get(digest)
                if live is not None:
                    new = _better(live, new)
            index.put(digest, new)
    yield from _rows(index)


def live_groups(digests: DataFrame) -> DataFrame:
    """One row per distinct digest: the document that stays and the number of copies."""
    rows = digests.select("digest", "n_chars", F.col("doc_id").alias("keep_id"),
                          F.lit(1).cast("bigint").alias("group_size"))
    folded = rows.mapInArrow(_fold, GROUP_COLUMNS)
    return folded.repartition("digest").mapInArrow(_fold, GROUP_COLUMNS)


def _replay(table: pa.Table) -> pa.Table:
    """One shard's live groups after its deletions, then its insertions."""
    index = CuckooIndex()
    columns = [table.column(n).to_pylist() for n in ["step", *_GROUPS.names]]
    for step, digest, chars, keep, copies in sorted(zip(*columns), key=lambda r: r[0]):
        if step == _REMOVE:
            index.remove(digest)
            continue
        new = chars, _NO_ID if keep is None else keep, copies
        live = index.get(digest)
        index.put(digest, new if live is None else _better(live, new))
    return pa.Table.from_batches(_rows(index), schema=_GROUPS)


def update_live(live: DataFrame, added: DataFrame | None = None,
                removed: DataFrame | None = None, shards: int = 4096) -> DataFrame:
    """The live groups after deletions (``removed``: digest), then insertions
    (``added``: rows of ``text_digests``).  A digest in both is live again with
    the new documents only.  ``shards``: parts of the digest space, each of which
    one task replays; choose it so that a shard's digests fit in memory."""
    steps = live.select(F.lit(_LIVE).alias("step"), *_GROUPS.names)
    if removed is not None:
        steps = steps.unionByName(removed.select("digest").distinct().withColumns(
            {"step": F.lit(_REMOVE), "n_chars": F.lit(0).cast("bigint"),
             "keep_id": F.lit(None).cast("bigint"), "group_size": F.lit(0).cast("bigint")}))
    if added is not None:
        steps = steps.unionByName(live_groups(added).withColumn("step", F.lit(_ADD)))
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards))
    return steps.groupBy(shard.alias("shard")).applyInArrow(_replay, GROUP_COLUMNS)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: which document of its group of equal texts stays."""
    digests = store(text_digests(docs), "text_digests")
    copies = live_groups(digests).where("group_size > 1")  # the rest stay by themselves
    joined = digests.join(copies.select("digest", "keep_id", "group_size"), "digest", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id", keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact duplicates in ``documents``: which copy of each text stays."""
    return exact_duplicates(read(spark, sf_dir, "documents"))
