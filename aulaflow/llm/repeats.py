"""Removal of passages that documents with smaller ids already hold.

Every ``window`` bytes of a text are a suffix cut off at that depth.  A depth-limited
radix sort orders the suffixes digit by digit, the leading one first, and goes on only
with those that still share all digits so far; suffixes that are equal after the last
digit are exactly the repeated windows.  Bytes under a window that also starts in a
document with a smaller id are removed.

The first digit decides which task sorts a suffix.  It is the anchor: of all short grams
in the window, the one with the least hash.  Neighbouring windows mostly share it, so
they travel together as one run of text.  A run that no other resembles on either side of
the anchor needs no further pass.

Texts are dealt into blocks.  A block sends each distinct run once, whatever the number
of its copies, and gets back which windows an earlier document holds.  So passages that
very many documents share cost one run a block.

Defined results: a null text counts as empty; texts shorter than the window stay whole;
documents without an id come after all others and take nothing from each other, like
documents with the same id; an empty table gives an empty result; other columns are not
read.  Rows that are equal in id and text share a block.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow.llm.common import read, text_bytes

WINDOW = 50
BLOCK_BYTES = 2**22  # text of a block
SHARE_BYTES = 2**23  # text whose runs one task sorts
_GRAM = 12  # bytes of an anchor: two digits, which overlap
_DIGIT = 8
_CODEC = pa.Codec("zstd", compression_level=5)
_AT_ONCE = 2**19  # windows whose anchors are sought at once
_HALF = np.uint64(32)
_NO_ID = np.iinfo(np.int64).max
_PRIMES = [np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]

_SENT = "share int, block int, sizes binary, ids binary, anchors binary, texts binary"
_FOUND = "block int, share int, ranges binary"
_KEPT = "doc_id bigint, n_bytes bigint, kept binary, removed array<struct<start: bigint, end: bigint>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _packed(values: np.ndarray | bytes) -> bytes:
    raw = values if isinstance(values, bytes) else values.tobytes()
    return len(raw).to_bytes(8, "little") + _CODEC.compress(raw, asbytes=True)


def _unpacked(packed: bytes) -> bytes:
    return _CODEC.decompress(packed[8:], int.from_bytes(packed[:8], "little"), asbytes=True)


def _digits(text: bytes) -> np.ndarray:
    """The eight bytes from each place on as a number; the last places are left out."""
    return np.ndarray(len(text) - _DIGIT + 1, "<u8", text, 0, (1,))


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * _PRIMES[0] + second * _PRIMES[1]
    mixed ^= mixed >> np.uint64(31)
    mixed *= _PRIMES[2]
    return mixed


def _anchors(text: bytes, windows: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the anchor's place changes from one window to the next, the new anchors'
    hashes (32 bits) and their places.  ``text`` goes on for a window's length."""
    digits, span, last = _digits(text), window - _GRAM + 1, None
    changes = []
    for at in range(0, windows, _AT_ONCE):
        grams = min(_AT_ONCE, windows - at) + span - 1
        least = _mixed(digits[at:at + grams], digits[at + _GRAM - _DIGIT:][:grams])
        least = least >> _HALF << _HALF | np.arange(at, at + grams, dtype=np.uint64)
        width = 1
        while width < span:  # the least of ever wider stretches, the first of equal ones
            step = min(width, span - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        new = np.flatnonzero(np.concatenate(([least[0] != last], least[1:] != least[:-1])))
        last = least[-1]
        changes.append((new + at, least[new] >> _HALF, (least[new] << _HALF >> _HALF).astype(np.int64)))
    return tuple(np.concatenate(c) for c in zip(*changes))


@dataclass
class _Block:
    """A block's texts and the runs in them; of equal runs, the first stands for all."""
    doc_ids: pa.Array
    text: bytes
    ends: np.ndarray  # of the texts
    ids: np.ndarray  # of the runs' documents
    starts: np.ndarray  # of the runs
    windows: np.ndarray  # in each run
    run: np.ndarray  # number of the equal first run
    first: np.ndarray  # places of the first runs
    anchors: np.ndarray  # where in the first runs the anchors are
    shares: np.ndarray  # tasks of the first runs


def _block(docs: pa.Table, shares: int, window: int) -> _Block:
    docs = docs.take(pc.sort_indices(docs, [("doc_id", "ascending"), ("text", "ascending")]))
    texts = docs.column("text").to_pylist()
    text = b"".join([*texts, bytes(window)])
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    begins = np.concatenate(([0], ends[:-1]))
    starts, hashes, places = _anchors(text, max(int(ends[-1]), 1), window)
    # A text's first window begins a run too, and the one after its last window ends it.
    beyond = np.maximum(ends - window + 1, begins)
    cuts = np.unique(np.concatenate((starts, begins, beyond)))
    cuts = cuts[cuts < ends[-1]]
    at = np.searchsorted(starts, cuts, "right") - 1
    doc = np.searchsorted(ends, cuts, "right")
    inside = cuts < beyond[doc]
    windows = np.diff(np.append(cuts, ends[-1]))[inside]
    cuts, at, doc = cuts[inside], at[inside], doc[inside]
    runs = pa.array([text[a:b] for a, b in zip(cuts.tolist(), (cuts + windows + window - 1).tolist())],
                    pa.binary()).dictionary_encode().indices.to_numpy()
    seen = np.maximum.accumulate(runs) if len(runs) else runs
    first = np.flatnonzero(np.diff(seen, prepend=-1))
    anchors = places[at[first]] - cuts[first]
    hashes = hashes[at[first]] * _PRIMES[0] >> _HALF
    ids = docs.column("doc_id").fill_null(_NO_ID).to_numpy()
    return _Block(docs.column("doc_id"), text, ends, ids[doc], cuts, windows, runs, first, anchors,
                  (hashes * np.uint64(shares) >> _HALF).astype(np.int32))


def _sender(shares: int, window: int) -> Callable:
    def send(key: tuple, docs: pa.Table) -> pa.Table:
        block, rows = _block(docs, shares, window), []
        order = np.argsort(block.shares, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(block.shares[order])) + 1):
            if len(part):
                runs = block.first[part]
                starts, sizes = block.starts[runs], block.windows[runs] + window - 1
                texts = b"".join([block.text[a:b] for a, b in
                                  zip(starts.tolist(), (starts + sizes).tolist())])
                rows.append((int(block.shares[part[0]]), key[0].as_py(),
                             _packed(sizes.astype("<i4")), _packed(block.ids[runs].astype("<i8")),
                             _packed(block.anchors[part].astype("<i4")), _packed(texts)))
        schema = pa.schema([("share", pa.int32()), ("block", pa.int32())] + [
            (name, pa.binary()) for name in ("sizes", "ids", "anchors", "texts")])
        return pa.Table.from_arrays([pa.array([r[i] for r in rows], f.type)
                                     for i, f in enumerate(schema)], schema=schema)
    return send


def equal_windows(text: bytes, starts: np.ndarray, labels: np.ndarray,
                  window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``starts`` begin windows that are not alone, and their groups.

    Windows with different ``labels`` are known to differ.  Each pass orders those that
    are left by the next digit within their group, and drops what is then alone."""
    digits, left = _digits(text), np.arange(len(starts))
    for at in [*range(0, window - _DIGIT, _DIGIT), window - _DIGIT]:
        digit = digits[starts[left] + at]
        order = np.lexsort((digit, labels))
        left, labels, digit = left[order], labels[order], digit[order]
        new = np.concatenate(([True], (labels[1:] != labels[:-1]) | (digit[1:] != digit[:-1])))[:len(left)]
        labels = np.cumsum(new)
        shared = np.bincount(labels)[labels] > 1
        left, labels = left[shared], labels[shared]
    return left, labels


def _stretches(rows: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, first places and ends of unbroken places within a row; both are in order."""
    new = np.flatnonzero(np.concatenate(([True], (np.diff(rows) != 0) | (np.diff(places) != 1)))[:len(rows)])
    last = np.append(new[1:], len(rows)) - 1
    return rows[new], places[new], places[last] + 1 if len(rows) else places[new]


def _many(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """0, 0, 1, 2 ... and 0, 1, 0, 0 ...: each row repeated, and the place in it."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)


def _company(digits: np.ndarray, starts: np.ndarray, sizes: np.ndarray, anchors: np.ndarray,
             window: int) -> np.ndarray:
    """Runs that may share a window with another run.

    Of a window's bytes outside its anchor, half or more lie on one side of it, so two
    runs with a common window agree on the anchor and that many bytes on that side."""
    half = (window - _GRAM + 1) // 2
    at, shared = starts + anchors, np.zeros(len(starts), bool)
    for room, begin in ((anchors, -half), (sizes - anchors - _GRAM, _GRAM)):
        rows = np.flatnonzero(room >= half)
        side = at[rows] + begin
        key = _mixed(_mixed(digits[at[rows]], digits[at[rows] + _GRAM - _DIGIT]),
                     _mixed(digits[side], digits[side + half - _DIGIT]))
        _, group, count = np.unique(key, return_inverse=True, return_counts=True)
        shared[rows[count[group] > 1]] = True
    return np.flatnonzero(shared)


def _sorter(window: int) -> Callable:
    def sort(key: tuple, sent: pa.Table) -> pa.Table:
        def joined(name: str, kind: str) -> np.ndarray:
            return np.frombuffer(b"".join(_unpacked(v) for v in sent.column(name).to_pylist()), kind)

        sizes, ids, anchors = joined("sizes", "<i4"), joined("ids", "<i8"), joined("anchors", "<i4")
        text = b"".join([*map(_unpacked, sent.column("texts").to_pylist()), bytes(_GRAM)])
        ends = np.cumsum(sizes, dtype=np.int64)
        coded = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(sizes), [None, pa.py_buffer(np.concatenate(([0], ends))),
                                            pa.py_buffer(text)]).dictionary_encode()
        run = coded.indices.to_numpy()
        first = np.flatnonzero(np.diff(np.maximum.accumulate(run), prepend=-1))
        earliest = np.full(len(first), _NO_ID)
        np.minimum.at(earliest, run, ids)

        starts, digits = (ends - sizes)[first], _digits(text)
        crowded = _company(digits, starts, sizes[first], anchors[first], window)
        grams = (starts + anchors[first])[crowded]
        _, gram = np.unique(_mixed(digits[grams], digits[grams + _GRAM - _DIGIT]), return_inverse=True)
        row, place = _many(sizes[first[crowded]] - window + 1)
        gram, row = gram[row], crowded[row]
        # Equal windows have their anchor at the same place.
        labels = gram * window + anchors[first[row]] - place
        left, group = equal_windows(text, starts[row] + place, labels, window)
        holder = np.full(group.max(initial=0) + 1, _NO_ID)
        np.minimum.at(holder, group, earliest[row[left]])
        held = np.sort(left[holder[group] < earliest[row[left]]])
        rows, lows, highs = _stretches(row[held], place[held])

        # Back to the blocks: whole runs that an earlier document has, else such stretches.
        whole = np.flatnonzero(ids > earliest[run])
        own = np.flatnonzero(ids == earliest[run])
        from_, to = np.searchsorted(rows, run[own]), np.searchsorted(rows, run[own], "right")
        again, at = _many(to - from_)
        at += from_[again]
        runs = np.concatenate((whole, own[again]))
        ranges = np.stack((runs, np.concatenate((np.zeros(len(whole), np.int64), lows[at])),
                           np.concatenate((sizes[whole] - window + 1, highs[at]))), axis=1)
        ranges = ranges[np.argsort(runs, kind="stable")]
        counts = [int.from_bytes(v[:8], "little") // 4 for v in sent.column("sizes").to_pylist()]
        edges = np.concatenate(([0], np.cumsum(counts)))
        cuts = np.searchsorted(ranges[:, 0], edges)
        found = [(block, _packed((ranges[a:b] - [edge, 0, 0]).astype("<i4")))
                 for block, edge, a, b in zip(sent.column("block").to_pylist(), edges, cuts, cuts[1:])
                 if a < b]
        return pa.table({"block": pa.array([f[0] for f in found], pa.int32()),
                         "share": pa.array([key[0].as_py()] * len(found), pa.int32()),
                         "ranges": pa.array([f[1] for f in found], pa.binary())})
    return sort


def _cutter(shares: int, window: int) -> Callable:
    def cut(docs: pa.Table, found: pa.Table) -> pa.Table:
        block = _block(docs, shares, window)
        change = np.zeros(len(block.text) + 1, np.int64)

        def cover(runs: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> None:
            np.add.at(change, block.starts[runs] + lows, 1)
            np.add.at(change, block.starts[runs] + highs + window - 1, -1)

        # Of equal runs in a block, those in later documents go without being asked for.
        later = np.flatnonzero(block.ids > block.ids[block.first][block.run]) if len(
            block.run) else block.run
        cover(later, np.zeros(len(later), np.int64), block.windows[later])
        order = np.argsort(block.shares, kind="stable")
        by_run = np.argsort(block.run, kind="stable")
        for share, ranges in zip(found.column("share").to_pylist(), found.column("ranges").to_pylist()):
            number, low, high = np.frombuffer(_unpacked(ranges), "<i4").reshape(-1, 3).T
            number = order[np.searchsorted(block.shares[order], share) + number]
            from_ = np.searchsorted(block.run[by_run], number)
            again, at = _many(np.searchsorted(block.run[by_run], number, "right") - from_)
            cover(by_run[from_[again] + at], low[again], high[again])

        gone = np.cumsum(change)[:len(block.text)] > 0
        flat, kept, spans, begin = np.frombuffer(block.text, np.uint8), [], [], 0
        lengths = np.diff(block.ends, prepend=0)
        for end in block.ends.tolist():
            here = gone[begin:end]
            if here.any():
                kept.append(flat[begin:end][~here].tobytes())
                edges = np.flatnonzero(np.diff(here, prepend=False, append=False)).reshape(-1, 2)
                spans.append([{"start": a, "end": b} for a, b in edges.tolist()])
            else:
                kept.append(block.text[begin:end])
                spans.append([])
            begin = end
        return pa.table({"doc_id": block.doc_ids, "n_bytes": lengths, "kept": pa.array(kept, pa.binary()),
                         "removed": pa.array(spans, _SPANS)})
    return cut


def without_repeats(docs: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
                    share_bytes: int = SHARE_BYTES) -> DataFrame:
    """One row per document: the bytes kept, and the stretches removed.

    Measures ``docs`` first, then reads it once."""
    if window < _GRAM + 2 * _DIGIT:
        raise ValueError(f"the window must have {_GRAM + 2 * _DIGIT} bytes or more")
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, shares = 1 + volume // block_bytes, 1 + volume // share_bytes
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes())
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    sent = rows.groupBy("block").applyInArrow(_sender(shares, window), _SENT)
    found = sent.groupBy("share").applyInArrow(_sorter(window), _FOUND)
    return rows.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        _cutter(shares, window), _KEPT)


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each of ``documents`` without passages of 50 bytes and more that
    an earlier document holds."""
    return without_repeats(read(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
