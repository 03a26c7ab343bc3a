"""Where jobs keep intermediate tables and state.

Jobs write intermediate results and job state under the shared folder the
cluster names in ``spark.checkpoint.dir``; nothing goes to a machine-local
temporary folder, so a lost executor never loses a table another stage
still needs.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Rows that a task sorts or groups at once: a few hundred MB.
ROWS_PER_TASK = 1 << 19


def task_count(spark: SparkSession, rows: int) -> int:
    """Tasks over which ``rows`` are dealt, so that a task's share does not
    grow with the table: at least one per core."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


@contextmanager
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Joins that run meanwhile shuffle both sides.  A broadcast table passes
    through the driver, which adds up in jobs that join it again and again."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    names = [n for n in (name, "spark.sql.adaptive.autoBroadcastJoinThreshold")
             if n == name or spark.conf.get(n, None) is not None]
    before = {n: spark.conf.get(n) for n in names}
    for n in names:
        spark.conf.set(n, "-1")
    try:
        yield
    finally:
        for n, value in before.items():
            spark.conf.set(n, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: name a shared folder for job state")
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name``."""
    return os.path.join(checkpoint_root(spark), "aulaflow", name, uuid.uuid4().hex)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and read it back.

    Cuts the lineage at a stage boundary several reports share, and makes
    the shared result durable: a retry after an executor loss reads the
    files instead of recomputing the scan of the log.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
