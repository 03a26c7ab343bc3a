"""Versioned job state on plain parquet.

Plain parquet tables cannot be merged into, so a job publishes a whole new
version of each table it changes and then one commit record naming where
every table of that version lives.  Readers only follow commit records,
so a version is visible all at once or not at all; a retried batch writes
the same version again and commits it once.

One job owns a store at a time; it reads the commit log once and keeps it
current as it commits.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

COMMITS = "_commits"


class StateStore:
    """Tables of one job under ``path``, versioned by an increasing number."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._version: int | None = None
        self._locations: dict[str, str] | None = None
        self._staged: dict[str, str] = {}
        # Of the current tables that this store wrote itself: Spark need not
        # read files to learn them.
        self._schemas: dict[str, StructType] = {}

    def _load(self) -> None:
        if self._locations is not None:
            return
        commits = os.path.join(self.path, COMMITS)
        try:
            log = self.spark.read.option("basePath", commits).parquet(commits)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":  # unreadable is not the same as new
                raise
            self._version, self._locations = None, {}
            return
        latest = log.agg(F.max("version")).first()[0]
        if latest is None:
            self._version, self._locations = None, {}
            return
        # Only the latest record is collected: one row per table.
        rows = log.filter(F.col("version") == latest).collect()
        self._version = int(latest)
        self._locations = {r["table"]: r["location"] for r in rows}

    def version(self) -> int | None:
        """The latest committed version, or None before the first commit."""
        self._load()
        return self._version

    def locations(self) -> dict[str, str]:
        """Table name -> folder, as of the latest commit."""
        self._load()
        return dict(self._locations)

    def read(self, name: str, default: DataFrame | None = None) -> DataFrame | None:
        loc = self.locations().get(name)
        if loc is None:
            return default
        return self._open(loc)

    def _open(self, location: str) -> DataFrame:
        schema = self._schemas.get(location)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(location)

    def _target(self, version: int, name: str) -> str:
        return os.path.join(self.path, f"v{version:012d}", name)

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table of the next version ahead of its commit and read it
        back, so that the version's other tables can be derived from it."""
        path = self._target((self.version() or 0) + 1, name)
        df.write.mode("overwrite").parquet(path)
        self._staged[name], self._schemas[path] = path, df.schema
        return self._open(path)

    def history(self, name: str) -> DataFrame | None:
        """The rows that each committed version wrote to table ``name``."""
        if name not in self.locations():
            return None
        log = self.spark.read.parquet(os.path.join(self.path, COMMITS)).filter(F.col("table") == name)
        # One short text per version.
        return self.spark.read.parquet(*[r[0] for r in log.select("location").distinct().collect()])

    def commit(self, version: int, tables: dict[str, DataFrame]) -> None:
        """Write ``tables`` as ``version`` and publish it.

        Tables not given keep their previous location.  Writing a version
        that is already committed does nothing, so a replayed batch is
        harmless.
        """
        current = self.version()
        if current is not None and version <= current:
            return
        locs = self.locations()
        targets = {name: self._target(version, name) for name in tables}
        # The tables of a version are independent: write them as concurrent
        # Spark jobs so small tables do not leave the cluster idle.
        with ThreadPoolExecutor(max_workers=min(8, max(1, len(tables)))) as pool:
            done = [pool.submit(df.write.mode("overwrite").parquet, targets[name])
                    for name, df in tables.items()]
            for f in done:
                f.result()
        locs.update(self._staged | targets)
        # Literals, as ``createDataFrame`` would start Python workers for a few rows.
        places = F.create_map(*[F.lit(x) for item in sorted(locs.items()) for x in item])
        record = self.spark.range(0, 1, numPartitions=1).select(
            F.explode(places).alias("table", "location"))
        record.write.mode("overwrite").parquet(
            os.path.join(self.path, COMMITS, f"version={int(version)}"))
        written = self._schemas | {targets[name]: df.schema for name, df in tables.items()}
        self._schemas = {x: written[x] for x in locs.values() if x in written}
        self._version, self._locations, self._staged = int(version), locs, {}
