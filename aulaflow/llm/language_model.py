"""Log-likelihood of whole texts under a gated recurrent language model.

Words are counted over all training documents.  The ``OWN`` most frequent words are
symbols of the recurrent model (``gru``); every other word belongs to one of ``GROUPS``
groups by its ending, and its probability is that of its group, as the model predicts it,
times the word's share of the group's counts.  So every text has a probability, words that
were never seen included.  A text without context, the base, is scored by counts alone.

The counts of the ``LISTED`` most frequent words go to every task; all other words of a
text meet their counts in a join.  Each text is looked up once and stored as symbols, from
which the model learns and scores.  The recurrent weights are learnt side by side, each task
from its own documents, and averaged after each of ``PASSES`` passes.  Each pass reads its
own part of the training documents, and together they read every one once.

Defined results: a null text counts as empty, which is one end token; a null id is not held
out; repeated ids keep one row each; without training documents every word is unknown; an
empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow.llm import gru
from aulaflow.llm.common import read, store

CLASSES, OWN, GROUPS = 32, 767, 256  # with the end token: classes of equal size
END = 0  # its symbol; as a word it is empty, which no word is
LISTED = 2**18
SMOOTH = 0.1
PASSES = 2
SYMBOL = np.dtype("<u2")


def _text() -> Column:
    return F.coalesce("text", F.lit("")).alias("text")


def _tokens(texts: pa.Array) -> pa.ListArray:
    """Each text's words in lower case (A-Z only), then the end, as binary values."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    ended = pc.binary_join_element_wise(texts, "", " ")  # what follows the last space is the end
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), texts, ended))
    return lists.cast(pa.list_(pa.binary()))


def _groups(words: pa.Array) -> np.ndarray:
    """The group of each word, by the CRC-32 of its last three bytes."""
    endings = pc.binary_slice(words, -3).dictionary_encode()
    groups = np.array([zlib.crc32(e) % GROUPS for e in endings.dictionary.to_pylist()], np.int32)
    return groups[endings.indices.to_numpy()]


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n, grp) over all texts of ``docs``; the end token is the empty word."""
    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = pc.value_counts(_tokens(batch.column("text")).flatten())
            yield pa.RecordBatch.from_arrays(seen.flatten(), names=["word", "n"])

    ending = F.expr("substring(word, greatest(length(word) - 2, 1), 3)")
    return docs.select(_text()).mapInArrow(counts, "word binary, n bigint").groupBy(
        "word").agg(F.sum("n").alias("n")).withColumn(
        "grp", (F.crc32(ending) % GROUPS).cast("int"))


@dataclass
class Vocabulary:
    """Word statistics that every task holds: of ``LISTED`` words and the groups."""

    words: pa.Array  # by falling count
    counts: np.ndarray
    total: int  # training tokens
    distinct: int
    group_counts: np.ndarray  # of the words without a symbol of their own
    group_sizes: np.ndarray

    def __post_init__(self) -> None:
        """Give each listed word its symbol."""
        self.symbols = OWN + 1 + _groups(self.words)
        filled = np.flatnonzero(pc.not_equal(self.words, b"").to_numpy(zero_copy_only=False))[:OWN]
        self.symbols[filled] = np.arange(1, len(filled) + 1)
        self.symbols[pc.equal(self.words, b"").to_numpy(zero_copy_only=False)] = END

    @property
    def base_total(self) -> float:
        """Divides smoothed counts into base probabilities."""
        return self.total + SMOOTH * (self.distinct + 1)

    def frequencies(self) -> np.ndarray:
        """Training tokens of each symbol."""
        own = np.zeros(OWN + 1)
        alone = self.symbols <= OWN
        own[self.symbols[alone]] = self.counts[alone]
        return np.concatenate((own, self.group_counts)) + SMOOTH


def vocabulary(counts: DataFrame) -> Vocabulary:
    """``counts``: a stored table of ``word_counts``."""
    top = counts.orderBy(F.desc("n"), "word").limit(LISTED).toArrow()
    order = np.lexsort((np.arange(len(top)), -top.column("n").to_numpy()))
    words, n = top.column("word").combine_chunks().take(order), top.column("n").to_numpy()[order]
    groups = counts.where("word != X''").groupBy("grp").agg(
        F.sum("n").alias("n"), F.count("*").alias("size")).collect()  # GROUPS rows at most
    sums, sizes = np.zeros(GROUPS), np.zeros(GROUPS)
    for row in groups:
        sums[row["grp"]], sizes[row["grp"]] = row["n"], row["size"]
    distinct = int(sizes.sum()) + counts.where("word = X''").count()
    end = [i for i, w in enumerate(words[:OWN + 1].to_pylist()) if not w]
    total = int(sums.sum()) + (counts.where("word = X''").agg(F.sum("n")).first()[0] or 0)
    for i, word in enumerate([w for w in words[:OWN + 1].to_pylist() if w][:OWN]):
        group = zlib.crc32(word[-3:]) % GROUPS
        sums[group] -= n[i + bool(end and i >= end[0])]
        sizes[group] -= 1
    return Vocabulary(words, n, total, distinct, sums, sizes)


def _averaged(rows: DataFrame) -> np.ndarray | None:
    """The tasks' weights, averaged by the number of their tokens."""
    means = rows.groupBy("at").agg((F.sum("value") / F.sum("tokens")).alias("mean")).toArrow()
    if not len(means):
        return None
    return means.column("mean").to_numpy()[np.argsort(means.column("at").to_numpy())]


def text_symbols(docs: DataFrame, known: Vocabulary) -> DataFrame:
    """The texts as symbols of the recurrent model, two bytes each, with all that word
    statistics add to their scores, and the words that are not listed (``others``)."""
    def read_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        logs = np.log10(known.counts + SMOOTH)
        group_total = np.log10(known.group_counts + SMOOTH * (known.group_sizes + 1))
        for batch in batches:
            rows = batch.num_rows
            if not rows:
                continue
            lists = _tokens(batch.column("text"))
            words, n = lists.flatten(), pc.list_value_length(lists).to_numpy()
            text = np.repeat(np.arange(rows), n)
            at = pc.index_in(words, value_set=known.words).fill_null(-1).to_numpy()
            listed = at >= 0
            rare, symbols = words.filter(pa.array(~listed)), np.empty(len(at), np.int32)
            symbols[listed] = known.symbols[at[listed]]
            symbols[~listed] = np.where(pc.equal(rare, b"").to_numpy(zero_copy_only=False), END,
                                        OWN + 1 + _groups(rare))

            grouped = symbols > OWN
            within = np.zeros(len(at))
            within[grouped & listed] = logs[at[grouped & listed]]
            within[grouped] -= group_total[symbols[grouped] - OWN - 1]
            # Equal rare words of a text count together.
            others = pa.table({"text": text[~listed], "word": rare}).group_by(
                ["text", "word"], use_threads=False).aggregate([([], "count_all")]).sort_by("text").combine_chunks()
            met = np.bincount(others.column("text").to_numpy(), minlength=rows)
            pairs = pa.StructArray.from_arrays(
                [others.column(c).combine_chunks() for c in ("word", "count_all")], names=["word", "times"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + rows)), batch.column("doc_id"), batch.column("held_out"),
                 pa.array(n, pa.int64()), pa.array(np.bincount(text[listed], minlength=rows)),
                 pa.array(np.bincount(text[listed], logs[at[listed]], rows) - n * np.log10(known.base_total)),
                 pa.array(np.bincount(text, within, rows)),
                 pa.array([s.tobytes() for s in np.split(symbols.astype(SYMBOL), np.cumsum(n)[:-1])], pa.binary()),
                 pa.ListArray.from_arrays(np.append(0, np.cumsum(met)).astype(np.int32), pairs)],
                names=["row", "doc_id", "held_out", "n_tokens", "n_listed", "base", "within",
                       "symbols", "others"])
            row += rows

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "held_out", _text()).mapInArrow(
        read_texts, "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_listed bigint, "
                    "base double, within double, symbols binary, "
                    "others array<struct<word: binary, times: bigint>>")


def _sequences(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(s.as_py(), SYMBOL) for s in batch.column("symbols")]


def fit_model(training: DataFrame, known: Vocabulary) -> np.ndarray:
    """Weights of the recurrent model, as one array; ``training`` holds ``text_symbols``."""
    weights = gru.Weights(OWN + 1 + GROUPS, CLASSES).start(known.frequencies()).flat

    def learner(start: np.ndarray) -> Callable:
        def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model, tokens = gru.Weights(OWN + 1 + GROUPS, CLASSES).load(start), 0
            adam = gru.Adam(model)
            for batch in batches:
                texts = _sequences(batch)
                tokens += sum(map(len, texts))
                gru.train(model, texts, END, adam=adam)
            if tokens:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(start), dtype=np.int32)),
                     pa.array(model.flat.astype(float) * tokens),
                     pa.array(np.full(len(start), tokens, np.int64))],
                    names=["at", "value", "tokens"])
        return learn

    for number in range(PASSES):
        part = training.where(F.pmod(F.xxhash64("doc_id", "symbols"), F.lit(PASSES)) == number)
        means = _averaged(part.select("symbols").mapInArrow(
            learner(weights), "at int, value double, tokens bigint"))
        weights = weights if means is None else means.astype(np.float32)
    return weights


def _scorer(weights: np.ndarray) -> Callable:
    """Adds the recurrent model's part of each text's score."""
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = gru.Weights(OWN + 1 + GROUPS, CLASSES).load(weights)
        for batch in batches:
            recurrent = gru.log_likelihoods(model, _sequences(batch), END) / np.log(10)
            names = ["row", "doc_id", "held_out", "n_tokens", "n_listed", "base"]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, names), pa.array(batch.column("within").to_numpy() + recurrent)],
                names=[*names, "score"])
    return score


def text_likelihoods(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text of ``docs``, learning from those that are not ``held_out``:
    log10 probabilities by counts (``base_score``) and by the model (``score``)."""
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = store(word_counts(docs.where("not held_out")), "word_counts")
    known = vocabulary(counts)
    texts = store(text_symbols(docs, known), "text_symbols")
    weights = fit_model(texts.where("not held_out"), known)
    scored = store(texts.drop("others").mapInArrow(_scorer(weights), (
        "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_listed bigint, "
        "base double, score double")), "text_scores")
    others = texts.select("row", F.inline("others")).join(counts.select("word", "n"), "word", "left")
    seen = F.coalesce("n", F.lit(0))
    sums = others.groupBy("row").agg(
        F.sum(F.col("times") * F.log10(seen + SMOOTH)).alias("logs"),
        F.sum(F.when(seen > 0, F.col("times")).otherwise(0)).alias("n_known"))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(sums, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_listed") + F.coalesce("n_known", F.lit(0))).alias("n_known"),
        F.lit(known.total).cast("bigint").alias("train_tokens"),
        (F.col("base") + logs).alias("base_score"), (F.col("score") + logs).alias("score"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-likelihoods of ``documents``; a tenth of them, by their ids' CRC-32, is held
    out of learning."""
    return text_likelihoods(read(spark, sf_dir, "documents"),
                            F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0)
