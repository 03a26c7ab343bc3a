"""Time spent in each course, estimated from the gaps between log events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulaflow.functions.time import epoch_to_local_date
from aulaflow.runtime import task_count
from aulaflow.sources.catalog import Catalog

LONGEST_GAP = 1800  # seconds


def study_time(log: DataFrame, longest_gap: int = LONGEST_GAP) -> DataFrame:
    """Per (user, course, local day): seconds, events and sessions.

    An event lasts until the user's next one, or no time if that is further
    away than ``longest_gap``; an event after such a pause opens a session.
    Events are ordered within a user's day, so that a user with a large share
    of the log is spread over tasks; the days' first and last times, one row
    a day, carry gaps across midnight.  The number of tasks follows the log's
    number of rows, which is counted first.
    """
    day = ["userid", "day"]
    events = (log.select("id", "userid", "courseid", "timecreated",
                         epoch_to_local_date("timecreated").alias("day"))
              .repartition(task_count(log.sparkSession, log.count()), *day)
              .dropDuplicates([*day, "id"]))
    days = Window.partitionBy("userid").orderBy("day")
    edges = log.groupBy("userid", epoch_to_local_date("timecreated").alias("day")).agg(
        F.min("timecreated").alias("first"), F.max("timecreated").alias("last")).select(
        *day, F.lag("last").over(days).alias("day_before"),
        F.lead("first").over(days).alias("day_after"))
    w = Window.partitionBy(*day).orderBy("timecreated", "id")
    t = F.col("timecreated")
    gap_after = F.coalesce(F.lead(t).over(w), F.col("day_after")) - t
    gap_before = t - F.coalesce(F.lag(t).over(w), F.col("day_before"))
    timed = events.join(edges, day).select(
        *day, "courseid", "timecreated", "id",
        F.when(gap_after <= longest_gap, gap_after).otherwise(0).alias("duration"),
        F.when(gap_before <= longest_gap, 0).otherwise(1).alias("opens"))
    # Sessions are numbered within the day; 0 is one that began before it.
    return (timed.withColumn("session", F.sum("opens").over(w)).filter("courseid != 0")
            .groupBy("userid", "courseid", "day", "session")
            .agg(F.sum("duration").alias("duration"), F.count(F.lit(1)).alias("events"))
            .groupBy("userid", "courseid", "day")
            .agg(F.sum("duration").alias("duration"), F.sum("events").alias("events"),
                 F.count(F.lit(1)).alias("sessions")))


def study_time_run(spark: SparkSession, root: str) -> DataFrame:
    """Study time over the whole log."""
    return study_time(Catalog(spark, root).event_log)
