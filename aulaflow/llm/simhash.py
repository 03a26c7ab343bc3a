"""Near-duplicate classes of texts by SimHash fingerprints.

A fingerprint has a bit for each of the 64 positions: 1 if the position is set in over
half of the hashes of the text's word shingles.  Texts are linked when their
fingerprints differ in at most ``distance`` bits, and a class is whatever links connect.

Candidates come from a ring of ``distance + 1`` segments.  If two fingerprints differ
in at most ``distance`` bits, then from some segment on, the first ``l`` segments
together differ in at most ``l - 1`` bits, for every ``l``.  So the first segment is
equal and the second differs in one bit at most: both, with one bit of the second left
out, make a key.  Fingerprints that share a key are tested on the growing chain of
segments before their whole distance counts.  Only links that connect something new
within a key are kept, never all pairs.

Defined results: a null or empty text has fingerprint zero, linked like any other; a
text of fewer words than a shingle is one shingle; equal texts and repeated ids share a
class; a null id takes part but names no class unless the class has no other.
A key's distinct fingerprints, 8 bytes each, must fit in a task's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow.llm.common import read, store, text_bytes
from aulaflow.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
_BITS = 64
_START, _LEFT_OUT = 58, 52  # where a key holds its segment's and left-out bit's numbers


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    words = text.lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words)) - 1
    shingles = map(joined.__getitem__, map(slice, starts[:len(starts) - k].tolist(),
                                           ends[k:].tolist()))
    n = len(words) - k
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", n)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    over_half = 2 * bits.sum(axis=0, dtype=np.int64) > n
    return int(np.packbits(over_half, bitorder="little").view("<u8")[0])


def text_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a bigint) of every text."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words)
                                 for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found.view(np.int64))],
                names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes()).mapInArrow(
        rows, "doc_id bigint, fingerprint bigint")


def _segments(distance: int) -> list[tuple[int, int]]:
    """First bit and width of each segment."""
    edges = [round(i * _BITS / (distance + 1)) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _part(values: np.ndarray, segment: tuple[int, int]) -> np.ndarray:
    return values >> np.uint64(segment[0]) & np.uint64((1 << segment[1]) - 1)


def _ring_keys(distance: int) -> Callable:
    """For each fingerprint a key per segment and left-out bit of the next one."""
    ring = _segments(distance)

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            for i, segment in enumerate(ring):
                following = ring[(i + 1) % len(ring)]
                second = _part(values, following)
                for bit in range(following[1]):
                    key = (np.uint64(i << _START | bit << _LEFT_OUT)
                           | _part(values, segment) << np.uint64(following[1])
                           | second & ~np.uint64(1 << bit))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.view(np.int64)), batch.column("fingerprint")],
                        names=["key", "fingerprint"])
    return keys


def _near(differ: np.ndarray, start: int, ring: list[tuple[int, int]]) -> np.ndarray:
    """Which differences keep the budgets along the chain that begins at ``start``."""
    near, seen = np.arange(len(differ)), 0
    for length in range(1, len(ring) + 1):  # the last chain is the whole fingerprint
        first, width = ring[(start + length - 1) % len(ring)]
        seen |= ((1 << width) - 1) << first
        near = near[np.bitwise_count(differ[near] & np.uint64(seen)) < length]
    return near


def _connect(members: np.ndarray, start: int, ring: list) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect what is near each other among the members of a key."""
    while len(members) > 1:
        seed, members, reached = members[0], members[1:], [members[0]]
        while reached and len(members):
            near = _near(members ^ reached.pop(), start, ring)
            if len(near):
                yield seed, members[near]
                reached.extend(members[near])
                members = np.delete(members, near)


def _key_links(keys: np.ndarray, values: np.ndarray, ring: list) -> pa.RecordBatch:
    """Links within each run of equal keys."""
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(first, len(keys)))
    starts = keys[first] >> _START
    nodes, others = [], []
    for i in range(len(ring)):  # most runs of more than one are pairs: all at once
        at = first[(sizes == 2) & (starts == i)]
        at = at[_near(values[at] ^ values[at + 1], i, ring)]
        nodes.append(values[at])
        others.append(values[at + 1])
    for run in np.flatnonzero(sizes > 2):
        members = values[first[run]:first[run] + sizes[run]]
        for seed, near in _connect(members, int(starts[run]), ring):
            nodes.append(np.full(len(near), seed))
            others.append(near)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(x).view(np.int64)) for x in (nodes, others)],
        names=["node", "other"])


def _links(distance: int) -> Callable:
    ring = _segments(distance)

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:  # in order of key
            keys = np.concatenate((keys, batch.column("key").to_numpy()))
            values = np.concatenate((values,
                                     batch.column("fingerprint").to_numpy().view(np.uint64)))
            last = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            if last:  # the last key may go on in the next batch
                yield _key_links(keys[:last], values[:last], ring)
                keys, values = keys[last:], values[last:]
        if len(keys):
            yield _key_links(keys, values, ring)
    return links


def fingerprint_links(fingerprints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (node, other) that connect all distinct ``fingerprints`` (fingerprint
    bigint) that differ in at most ``distance`` bits, directly or through others."""
    if not 2 <= distance <= 7:
        raise ValueError("distance must be from 2 to 7 bits")
    keyed = fingerprints.mapInArrow(_ring_keys(distance), "key bigint, fingerprint bigint")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(
        _links(distance), "node bigint, other bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: its fingerprint in hexadecimal, and its class, named by
    the class's smallest doc_id."""
    marked = store(text_fingerprints(docs, shingle_words), "fingerprints")
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(nodes.select("fingerprint"), distance))
    rooted = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    classes = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(classes, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate classes of ``documents``."""
    return near_duplicates(read(spark, sf_dir, "documents"))
