"""Packing of tokenised documents into sequences of fixed length.

Best-fit decreasing: the pieces of a block go in order of length, longest first,
each into the open sequence with the least room that still holds it.  A segment
tree over the possible amounts of room finds that sequence in logarithmic time.
Documents longer than a sequence are cut into whole sequences and a rest.

Blocks of at most about ``BLOCK_ROWS`` pieces and ``BLOCK_TOKENS`` tokens are dealt out
evenly and packed side by side, so a block's last, partly filled sequences are the only
cost of working in parallel.

Every piece carries its token ids (``ids``: little-endian, 32 bits each).  A sequence is
the ids of its pieces in order of ``offset``.

Defined results: a null or empty text is its closing token alone; documents with
equal ids or texts are packed one by one; an empty table gives an empty result;
other columns are not read.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from aulaflow.llm.common import read, store, text_bytes

CAPACITY = 4096
END_ID = 1
BLOCK_ROWS = 100_000
BLOCK_TOKENS = 2**24  # 64 MB of ids, which a task holds
VOCABULARY = "word_bpe_49k.json"
_CACHED_WORDS = 1_000_000  # about 150 MB
_TEXTS = 1024  # that are tokenised at once
# Behind a word; a special token's name ends in none of them, an elision may begin with "'".
_MARKS = b"!\"#$%&()*+,-./:;<=?@[\\]^_`{}~"
# Texts whose capitals stay: they may name a special token, or a capital and the mark
# on it may have no common character where the small letter has one.
_CASED = "<\\||[A-Z][\u0300-\u036f]"

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                     ("length", pa.int64()), ("ids", pa.binary())])
PIECE_COLUMNS = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class WordIds(dict):
    """Token ids (little-endian, 32 bits each) of white-space separated words.

    For vocabularies that drop white space and never join tokens across it: a text's
    ids are those of its words in a row.  They also lower letters, take a run of plain
    letters as a whole, and part it from marks behind it.  Holds a bounded number of words."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark gives a task one core
        from tokenizers import Tokenizer
        super().__init__()
        tokenizer = Tokenizer.from_file(path)
        self._encode = tokenizer.encode_batch_fast
        self._merge = tokenizer.model.tokenize
        # A special token keeps words apart that are encoded in one go.
        self._separator, token = next(
            (i, t) for i, t in tokenizer.get_added_tokens_decoder().items() if t.special)
        self._between = token.content

    def texts(self, texts: list[bytes]) -> list[bytes]:
        column = pa.array(texts, pa.large_string())
        words = pc.ascii_split_whitespace(
            pc.if_else(pc.match_substring_regex(column, _CASED), column, pc.ascii_lower(column)))
        places = words.values.dictionary_encode()  # each distinct word is looked up once
        distinct = places.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self._learn([w for w in distinct if w not in self])
        ids = pa.array([self[w] for w in distinct], pa.large_binary()).take(places.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids),
                              pa.scalar(b"", pa.large_binary())).to_pylist()

    def _learn(self, words: list[bytes]) -> None:
        """A word with marks behind it is put together from both; plain letters need
        the vocabulary's merges only, without its far slower rules for other text."""
        marked, parts = [], set()
        for word in words:
            front = word.rstrip(_MARKS)
            if front != word and front[-1:].isalnum():
                marked.append((word, front, word[len(front):]))
                parts.update(marked[-1][1:])
            else:
                parts.add(word)
        others = []
        for part in parts.difference(self):
            if part.isalpha() and part.islower():  # a to z only
                ids = [token.id for token in self._merge(part.decode())]
                self[part] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                others.append(part)
        self._learn_joined([w for w in others if b"<|" not in w], 200)
        self._learn_joined([w for w in others if b"<|" in w], 1)
        self.update((word, self[front] + self[marks]) for word, front, marks in marked)

    def _learn_joined(self, words: list[bytes], at_once: int) -> None:
        groups = [words[i:i + at_once] for i in range(0, len(words), at_once)]
        joined = [self._between.join([w.decode() for w in group]) for group in groups]
        for group, found in zip(groups, self._encode(joined, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            cuts = np.flatnonzero(ids == self._separator).tolist() if at_once > 1 else []
            packed = ids.tobytes()
            self.update((w, packed[4 * a + 4:4 * b])
                        for w, a, b in zip(group, [-1, *cuts], [*cuts, len(ids)]))


_word_ids: dict[str, WordIds] = {}  # of this Python worker, kept from task to task


def _tokenizer(path: str) -> WordIds:
    if path not in _word_ids:
        _word_ids[path] = WordIds(path)
    return _word_ids[path]


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """The documents' ids, closed by ``END_ID`` and cut to ``capacity``: one row
    per piece with its place in the document, its length and its ids."""
    end = np.array([END_ID], "<u4").tobytes()

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokenizer(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                rows = []
                docs_at = batch.slice(at, _TEXTS)
                encoded = words.texts(docs_at.column("text").to_pylist())
                for doc_id, ids in zip(docs_at.column("doc_id").to_pylist(), encoded):
                    ids += end
                    for k, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start:start + 4 * capacity]
                        rows.append((doc_id, k, start // 4, len(part) // 4, part))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes()).mapInArrow(
        pieces, PIECE_COLUMNS)


class RoomTree:
    """Open sequences by remaining room, in a segment tree over 0..capacity."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._any = [False] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, room: int) -> None:
        self._open[room].append(sequence)
        node = room + self._leaves
        while node and not self._any[node]:
            self._any[node] = True
            node >>= 1

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room that is ``need`` or
        more, with that room; None if there is none."""
        node = need + self._leaves
        if not self._any[node]:
            while node > 1 and (node & 1 or not self._any[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._any[2 * node] else 2 * node + 1
        room = node - self._leaves
        sequence = self._open[room].pop()
        if not self._open[room]:
            self._any[node] = False
            while node > 1 and not (self._any[node] or self._any[node ^ 1]):
                node >>= 1
                self._any[node] = False
        return sequence, room


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths``: longest first."""
    tree, opened = RoomTree(capacity), 0
    sequences, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        found = tree.take_tightest(length)
        if found is None:
            found, opened = (opened, capacity), opened + 1
        sequence, room = found
        sequences[i], offsets[i] = sequence, capacity - room
        if room > length:
            tree.add(sequence, room - length)
    return sequences, offsets


def _packer(capacity: int) -> Callable:
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        order = pc.sort_indices(rows, [("length", "descending")] + [
            (name, "ascending") for name in rows.column_names if name != "length"]).to_numpy()
        places = np.empty((2, len(rows)), np.int64)  # the rows stay where they are
        places[:, order] = best_fit(rows.column("length").to_numpy()[order], capacity)
        places[0] += TaskContext.get().partitionId() << 40  # numbers of different blocks differ
        rows = rows.append_column("sequence_id", pa.array(places[0]))
        yield from rows.append_column("offset", pa.array(places[1])).to_batches()
    return pack


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY,
                block_rows: int = BLOCK_ROWS, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Give each piece a sequence and its offset there, gapless from 0.

    Needs the column ``length`` only and carries all others along.  Counts ``pieces``,
    so hand over a stored table."""
    rows, tokens = pieces.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    blocks = max(1, -(-rows // block_rows), -(-tokens // block_tokens))
    return pieces.repartition(blocks).mapInArrow(
        _packer(capacity), StructType([*pieces.schema, StructField("sequence_id", LongType()),
                                       StructField("offset", LongType())]))


def _vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def pack_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Tokenise and pack; ``vocabulary``: file of the tokenizers library, by
    default ``VOCABULARY`` in the folder that TOKENIZER_DIR names."""
    return pack_pieces(store(token_pieces(docs, _vocabulary(vocabulary)), "token_pieces"))


def packing_layout(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Where ``pack_texts`` would put each piece, with the CRC-32 of its ids
    (``ids_crc32``) in their stead, so that no ids are stored or moved."""
    pieces = token_pieces(docs, _vocabulary(vocabulary)).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(store(pieces, "piece_lengths"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Layout of ``documents`` packed into sequences of 4096 tokens."""
    return packing_layout(read(spark, sf_dir, "documents"))
