"""Typed access to the platform and registrar tables stored as parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aulaflow.sources.schemas import SCHEMAS


class Catalog:
    """The tables of one platform snapshot, read from ``root/<name>.parquet``.

    Each table is read with its declared schema, so types never depend on
    the files; Catalyst prunes columns and pushes filters into every scan.
    """

    def __init__(self, spark: SparkSession, root: str, paths: dict[str, str] | None = None):
        """``paths`` points tables elsewhere, e.g. ``{"event_log": <folder>}``
        for a log loaded by ``load_event_log`` (partitioned by local day, so
        period filters prune whole day folders)."""
        self.spark = spark
        self.root = root
        self.paths = dict(paths or {})
        self._tables: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if name in self.paths:
                # A table this library wrote: its own schema, partitions discovered.
                self._tables[name] = self.spark.read.parquet(self.paths[name])
            else:
                reader = self.spark.read
                schema = SCHEMAS.get(name)
                if schema is not None:
                    reader = reader.schema(schema)
                self._tables[name] = reader.parquet(self.path(name))
        return self._tables[name]

    def with_table(self, name: str, df: DataFrame) -> "Catalog":
        """A catalog that reads ``name`` from ``df`` instead of the folder
        (a newer state version, or a stream's micro-batch)."""
        other = Catalog(self.spark, self.root, self.paths)
        other._tables = dict(self._tables)
        other._tables[name] = df
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def scan_platform(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Typed read of one platform table."""
    return Catalog(spark, root).table(table)
