"""Typed, validated load of the platform event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow import config
from aulaflow.functions.time import epoch_to_local, epoch_to_local_date
from aulaflow.runtime import fresh_dir
from aulaflow.sources.catalog import Catalog

REQUIRED = ("id", "userid", "courseid", "contextlevel", "action", "target", "timecreated")
COLUMNS = ("id", "userid", "courseid", "contextid", "contextlevel", "contextinstanceid",
           "component", "action", "target", "objectid", "timecreated")


def split_event_log(log: DataFrame, tz: str = config.TIME_ZONE) -> tuple[DataFrame, DataFrame]:
    """(good events, quarantined rows).

    A row is bad when a field every report relies on is NULL.  Reloaded
    copies (same id, same values) are still present in the good rows;
    ``event_log_layout`` drops them.
    """
    bad_row = F.lit(False)
    for c in REQUIRED:
        bad_row = bad_row | F.col(c).isNull()
    good = (log.filter(~bad_row).select(*COLUMNS)
            .withColumn("local_time", epoch_to_local("timecreated", tz))
            .withColumn("local_day", epoch_to_local_date("timecreated", tz)))
    return good, log.filter(bad_row)


def event_log_layout(good: DataFrame) -> DataFrame:
    """One row per id, laid out for a day-partitioned write.

    Range partitioning on (day, id) spreads a heavy day over several tasks
    and keeps each task to a few day folders; copies of an id share its
    day, so they meet in one partition and are dropped there without a
    second shuffle.
    """
    return (good.repartitionByRange("local_day", "id")
            .dropDuplicates(["local_day", "id"])
            .sortWithinPartitions("local_day", "id"))


def load_event_log(spark: SparkSession, root: str, out_dir: str,
                   tz: str = config.TIME_ZONE) -> DataFrame:
    """Load the log with its declared schema into ``out_dir``: good events
    partitioned by local day under ``events``, bad rows under
    ``quarantine``.  Rerunning on the same input rewrites the same tables."""
    good, bad = split_event_log(Catalog(spark, root).event_log, tz)
    event_log_layout(good).write.mode("overwrite").partitionBy("local_day") \
        .parquet(f"{out_dir}/events")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/events").select(*COLUMNS, "local_time", "local_day")


def load_event_log_run(spark: SparkSession, root: str) -> DataFrame:
    """Load a snapshot's log into a fresh folder and return the events."""
    return load_event_log(spark, root, fresh_dir(spark, "load_event_log"))
