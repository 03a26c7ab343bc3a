"""From raw documents to packed training sequences.

``STAGES`` run in order.  Each takes the documents that its predecessor kept and the
snapshot folder; all but the last return documents with the same columns, to which the
first adds ``row_id``.  ``run`` writes
each stage's result to the shared folder before the next reads it, so a lost executor
costs no more than part of one stage.

``row_id`` is unique and follows the order of ``doc_id``, nulls last.  The duplicate stages
decide and drop by it, so documents without an id, or with one that others share, are
treated like all others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow.llm.common import read
from aulaflow.llm.exact_dedup import exact_duplicates
from aulaflow.llm.packing import pack_texts
from aulaflow.llm.quality import THRESHOLD, fit_quality, quality_score
from aulaflow.llm.simhash import near_duplicates
from aulaflow.runtime import fresh_dir, materialize


def numbered(docs: DataFrame) -> DataFrame:
    """Add ``row_id``.  Store the result before use: the numbers hold for one evaluation."""
    # The first numbers only spread rows of equal or no id over the sorted partitions.
    return docs.withColumn("row_id", F.monotonically_increasing_id()).orderBy(
        F.asc_nulls_last("doc_id"), "row_id").withColumn("row_id", F.monotonically_increasing_id())


def _by_row(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("row_id").alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    rows = dropped.select(F.col("doc_id").alias("row_id"))
    return docs.join(rows, "row_id", "left_anti").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, learnt from ``labels``, rejects."""
    model = fit_quality(docs, read(spark, sf_dir, "labels"))
    return numbered(docs).where(quality_score(model) >= THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those with equal texts."""
    return _without(docs, exact_duplicates(_by_row(docs)).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate class."""
    return _without(docs, near_duplicates(_by_row(docs)).where("doc_id != component_id"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_texts(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_texts),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs, folder = read(spark, sf_dir, "documents"), fresh_dir(spark, "llm/corpus")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
