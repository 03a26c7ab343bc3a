"""Encoding and decoding of texts with merge-type piece vocabularies.

The symbols of a text start as its characters.  An agenda holds every adjacent pair that
makes a piece of the vocabulary, best score first, then leftmost; the pair on top becomes
one symbol and puts its new neighbours on the agenda, until it is empty.  Characters
without a piece become byte pieces.

Short texts, and words are such, have their agendas side by side in arrays: every round
takes the top of each.  A longer run of characters has a heap of its own.

Pieces hold a blank at their start only, and no line break, so the parts of a text between
those are encoded each by itself, and recent parts are remembered.  The new parts of every
batch are checked against the sentencepiece library; ``agrees`` says whether the agenda gave
its ids for all parts of a text, and a part for which it did not keeps the library's.

Defined results: null and empty texts have no ids; repeated rows and ids keep one row each;
an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import hashlib
import os
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow.llm.common import read

VOCABULARY = "piece_bpe_32k.model"
BLANK = "▁"  # how pieces write a blank
_CACHED_PARTS = 600_000  # about 150 MB
_TEXTS = 256  # that are encoded at once
_AGENDAS = 8192  # that are in arrays at once
_NEVER = (1 << 63) - 1  # an agenda entry of no pair
_SHORT = 64  # characters of a part whose agenda is kept in arrays
_PART = re.compile(r" *[^ \n]+|\n| +")


class ShortAgendas:
    """The agendas of many short parts, in arrays.  Symbols are numbered: first the pieces by
    their ids, then characters that are no pieces."""

    def __init__(self, ids: dict[str, int], scores: dict[str, float], byte_ids: list[int]):
        self._pieces, self._bytes = max(ids.values()) + 1, np.array(byte_ids)
        symbols = dict(ids)
        for char in sorted(set("".join(ids)) - set(ids)):
            symbols[char] = self._pieces + len(symbols) - len(ids)
        self._other = self._pieces + len(symbols) - len(ids)  # every character in no piece
        self._of_char = np.full(0x110000, self._other, np.int64)
        for symbol, number in symbols.items():
            if len(symbol) == 1:
                self._of_char[ord(symbol)] = number
        ranks = {score: at for at, score in enumerate(sorted(set(scores.values())))}
        pairs = sorted((symbols[p[:at]] << 32 | symbols[p[at:]], ranks[score], ids[p])
                       for p, score in scores.items() for at in range(1, len(p))
                       if p[:at] in symbols and p[at:] in symbols)
        self._pairs, self._ranks, self._merged = np.array([*pairs, (1 << 62, 0, 0)]).T.copy()

    def _entries(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Agenda entries of pairs: rank, then place; the greatest number if they make no piece."""
        pair = left << 32 | right
        at = np.searchsorted(self._pairs, pair)
        return np.where(self._pairs[at] == pair, self._ranks[at] << 32 | place, _NEVER)

    def merge(self, parts: list[str]) -> list[list[int]]:
        """The ids of each part."""
        chars = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
        symbols, sizes = self._of_char[chars], np.fromiter(map(len, parts), np.int64, len(parts))
        ends = np.cumsum(sizes)
        # Places of the symbols that are left, and of the first in each part that has any pair.
        after, before = np.arange(1, len(chars) + 1), np.arange(-1, len(chars) - 1)
        after[ends - 1] = before[ends - sizes] = len(chars)
        symbols = np.append(symbols, self._other)  # what stands before and after each part
        after, before = np.append(after, len(chars)), np.append(before, len(chars))
        width = int(sizes.max())
        agenda = np.full((len(parts), width), _NEVER)
        row = np.repeat(np.arange(len(parts)), sizes)
        starts = ends - sizes
        column = np.arange(len(chars)) - starts[row]
        agenda[row, column] = self._entries(symbols[:-1], symbols[after[:-1]], column)
        busy = np.arange(len(parts))
        while True:
            top = agenda.min(axis=1)
            going = top != _NEVER
            if not going.all():
                agenda, busy, top = agenda[going], busy[going], top[going]
            if not len(busy):
                break
            rows, column = np.arange(len(busy)), top & 0xFFFFFFFF
            left = starts[busy] + column
            right = after[left]
            symbols[left] = self._merged[
                np.searchsorted(self._pairs, symbols[left] << 32 | symbols[right])]
            following, first = after[right], before[left]
            symbols[right], after[left], before[following] = -1, following, left
            agenda[rows, right - starts[busy]] = _NEVER
            agenda[rows, column] = self._entries(symbols[left], symbols[following], column)
            inner = first < len(chars)
            rows, first, left = rows[inner], first[inner], left[inner]
            column = first - starts[busy[inner]]
            agenda[rows, column] = self._entries(symbols[first], symbols[left], column)
        return self._ids(symbols[:-1], chars, row, len(parts))

    def _ids(self, symbols: np.ndarray, chars: np.ndarray, row: np.ndarray,
             n: int) -> list[list[int]]:
        """The symbols that are left, those without a piece as bytes."""
        kept = symbols >= 0
        symbols, chars, row = symbols[kept], chars[kept], row[kept]
        spelt = symbols >= self._pieces
        if spelt.any():
            size = np.where(spelt, 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF), 1)
            text = chars[spelt].tobytes().decode("utf-32-le").encode()
            symbols, row, spelt = (np.repeat(x, size) for x in (symbols, row, spelt))
            symbols[spelt] = self._bytes[np.frombuffer(text, np.uint8)]
        ids, ends = symbols.tolist(), accumulate(np.bincount(row, minlength=n).tolist(), initial=0)
        start = next(ends)
        return [ids[start:(start := end)] for end in ends]


class Pieces(dict):
    """A vocabulary; as a dictionary, the ids of parts of texts."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        super().__init__()
        self.differing: set[str] = set()  # parts for which the library gives other ids
        self.library = lib = SentencePieceProcessor(model_file=path)
        every = range(lib.get_piece_size())
        special = {i for i in every if lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i)}
        self._ids = {lib.id_to_piece(i): i for i in every if i not in special}
        self._scores = {p: -lib.get_score(i) for p, i in self._ids.items()}
        if any(BLANK in p.lstrip(BLANK) or "\n" in p for p in self._ids):
            raise ValueError("pieces may hold blanks at their start only, and no line breaks")
        self._bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._short = ShortAgendas(self._ids, self._scores, self._bytes)
        self.decimal = [str(i).encode() for i in every]
        self._surface = [lib.id_to_piece(i).replace(BLANK, " ").encode() for i in every]
        for i in special:
            self._surface[i] = " ⁇ ".encode() if lib.is_unknown(i) else b""
        for b, i in enumerate(self._bytes):
            self._surface[i] = bytes([b])

    def learn(self, parts: set[str]) -> None:
        """Encode new parts by the agenda, and check them against the library."""
        if len(self) >= _CACHED_PARTS:
            self.clear()
        new = sorted(parts.difference(self), key=len)
        short = bisect_right(new, _SHORT, key=len)
        symbols, own = [p.replace(" ", BLANK) for p in new], []
        for at in range(0, short, _AGENDAS):
            own += self._short.merge(symbols[at:min(at + _AGENDAS, short)])
        own += [list(self._merge(list(p))) for p in symbols[short:]]
        # After a line break the library adds no blank of its own.
        expected = self.library.encode(["\n" + p for p in new], num_threads=1)
        for part, ids, found in zip(new, expected, own):
            if found != ids[2:]:
                self.differing.add(part)
            self[part] = tuple(found)

    def _merge(self, symbols: list[str]) -> Iterator[int]:
        scores, n = self._scores, len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(scores[p], i, i + 1, p) for i in range(n - 1)
                  if (p := symbols[i] + symbols[i + 1]) in scores]
        heapify(agenda)
        while agenda:
            _, left, right, piece = heappop(agenda)
            if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != piece:
                continue  # one of the two has gone into another symbol meanwhile
            symbols[left], symbols[right] = piece, ""
            after[left] = following = after[right]
            if following < n:
                before[following] = left
                if (p := piece + symbols[following]) in scores:
                    heappush(agenda, (scores[p], left, following, p))
            if (first := before[left]) >= 0 and (p := symbols[first] + piece) in scores:
                heappush(agenda, (scores[p], first, left, p))
        for symbol in symbols:
            if symbol in self._ids:
                yield self._ids[symbol]
            elif symbol:
                yield from [self._bytes[b] for b in symbol.encode()]

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[bool]]:
        """The ids of some texts, and whether the library agrees with each."""
        parts = [_PART.findall(" " + t.replace(BLANK, " ")) if t else [] for t in texts]
        self.learn(set().union(*parts))
        return ([list(chain.from_iterable([self[p] for p in text])) for text in parts],
                [self.differing.isdisjoint(text) if self.differing else True for text in parts])

    def decode(self, ids: list[int]) -> bytes:
        """The text of some ids in UTF-8, without the blank that encoding puts first."""
        text = b"".join([self._surface[i] for i in ids])
        return text.removeprefix(b" ").decode(errors="replace").encode()


_vocabularies: dict[str, Pieces] = {}  # of this Python worker, kept from task to task


def _encoded(vocabulary: str, batches: Iterable[pa.RecordBatch],
             ) -> Iterator[tuple[pa.Array, Pieces, list[list[int]], list[bytes], list[bool]]]:
    """Some doc_ids at a time with their ids, the texts these decode to, and whether the
    library agrees."""
    pieces = _vocabularies.get(vocabulary)
    if pieces is None:
        pieces = _vocabularies[vocabulary] = Pieces(vocabulary)
    for batch in batches:
        for at in range(0, batch.num_rows, _TEXTS):
            part = batch.slice(at, _TEXTS)
            ids, agrees = pieces.encode(part.column("text").to_pylist())
            yield part.column("doc_id"), pieces, ids, [pieces.decode(x) for x in ids], agrees


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))


def encoded_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Every text's ids, and the text that they decode to."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, _, ids, decoded, agrees in _encoded(vocabulary, batches):
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(ids, pa.list_(pa.int32())),
                 pa.array(decoded, pa.binary()).cast(pa.string()), pa.array(agrees)],
                names=["doc_id", "ids", "decoded", "agrees"])

    return _texts(docs).mapInArrow(
        rows, "doc_id bigint, ids array<int>, decoded string, agrees boolean")


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Of every text: the number of its ids, the SHA-256 digests of the ids (decimal,
    joined by commas) and of the text that they decode to."""
    def sha(text: bytes) -> str:
        return hashlib.sha256(text).hexdigest()

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, pieces, ids, decoded, agrees in _encoded(vocabulary, batches):
            numbers = [b",".join([pieces.decimal[i] for i in x]) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(map(len, ids), pa.int64()), pa.array(map(sha, numbers)),
                 pa.array(map(sha, decoded)), pa.array(agrees)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "agrees"])

    return _texts(docs).mapInArrow(
        rows, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string, "
              "agrees boolean")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``documents`` encoded and decoded again, as digests."""
    return encoding_digests(read(spark, sf_dir, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
