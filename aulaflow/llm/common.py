"""Shared pieces of the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow.runtime import fresh_dir, materialize

# ASCII white space: what separates words, as ``bytes.split`` does.
SPACE = b" \t\n\x0b\x0c\r"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def text_bytes(text: str = "text") -> Column:
    """A text as UTF-8 bytes, null as the empty text."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back, so
    that it is computed once and survives the loss of an executor."""
    return materialize(df, fresh_dir(df.sparkSession, f"llm/{name}"))
