"""Weekly active days and views per user and course, as a stream.

Weeks run Tuesday 00:00 to Monday 24:00 local time.  A log row counts when
its time is at most seven days behind the greatest time among rows with
smaller ids; that rule depends only on the log's id order, so the result is
the same however the stream is cut into micro-batches or restarted.

Spark's own watermark is advanced per micro-batch, which would make late
rows count or not depending on batch boundaries, so each micro-batch is
handled by ``foreachBatch`` with the running maximum carried in versioned
state.  Within a batch the running maximum is exact and distributed: ids
are cut into fixed ranges, each range takes a windowed maximum over its
own rows, and only one maximum per range passes through a global window.
Counted view rows stay in state until their week can no longer change,
then the week is appended to the output and dropped from state.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulaflow import config
from aulaflow.functions.time import epoch_to_local_date, local_midnight_epoch
from aulaflow.operators.views import ACCESS_TARGETS
from aulaflow.runtime import fresh_dir, task_count
from aulaflow.sinks.state import StateStore
from aulaflow.sources.schemas import SCHEMAS

LATENESS = 7 * 86400
# Smallest id range a task takes when the running maximum is computed.
MIN_ID_RANGE = 1 << 12
VIEW_KEY = ["userid", "courseid", "week_start"]


def id_range_size(spark: SparkSession, lo: int | None, hi: int | None, rows: int) -> int:
    """Ids per range: the id span [lo, hi] of ``rows`` rows cut into a few ranges
    per task, never fewer ids than ``MIN_ID_RANGE``."""
    if lo is None:
        return MIN_ID_RANGE
    parts = 4 * task_count(spark, rows)
    return max(MIN_ID_RANGE, -(-(hi - lo + 1) // parts))


def running_max(rows: DataFrame, carried: int | None, id_range: int | None = None) -> DataFrame:
    """Each row with ``run_max``: the greatest timecreated among rows of
    the same or a smaller id, and the ``carried`` maximum of earlier batches.

    A row is never behind itself (and its copies share its time), so
    testing it against this maximum is the same as testing it against the
    rows of smaller id, and the frame is a plain running maximum.
    """
    spark = rows.sparkSession
    lo, hi, n = rows.agg(F.min("id"), F.max("id"), F.count(F.lit(1))).first()
    if id_range is None:
        id_range = id_range_size(spark, lo, hi, n)
    r = rows.withColumn("_range", F.floor(F.col("id") / id_range))
    per_range = r.groupBy("_range").agg(F.max("timecreated").alias("_rmax"))
    before = per_range.select(
        "_range", F.max("_rmax").over(Window.orderBy("_range")
                                      .rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"))
    in_range = Window.partitionBy("_range").orderBy("id")
    inside = F.max("timecreated").over(in_range.rowsBetween(Window.unboundedPreceding, 0))
    # Copies of a row sit next to it in id order: flag all but the first,
    # in the same window pass.
    repeat = F.coalesce(F.lag("id").over(in_range) == F.col("id"), F.lit(False))
    # Tasks sort their ranges and hold one of them once more for the window, so
    # they get a quarter of the usual rows: about a range each in a large batch.
    r = (r.repartition(task_count(spark, 4 * n), "_range")
         .withColumn("_inside", inside).withColumn("repeat", repeat)
         .join(before, "_range"))
    top = F.greatest(F.col("_inside"), F.col("_before"),
                     F.lit(carried).cast("bigint") if carried is not None else F.lit(None)
                     .cast("bigint"))
    return r.withColumn("run_max", top).drop("_range", "_inside", "_before")


def counted_views(rows: DataFrame, carried: int | None, tz: str = config.TIME_ZONE,
                  id_range: int | None = None) -> DataFrame:
    """View rows that count, with their local day and week start."""
    r = running_max(rows, carried, id_range)
    on_time = (F.col("timecreated") >= F.col("run_max") - LATENESS) & ~F.col("repeat")
    v = r.filter(on_time & (F.col("action") == "viewed") & F.col("target").isin(*ACCESS_TARGETS)
                 & (F.col("courseid") != 0))
    day = epoch_to_local_date("timecreated", tz)
    return v.select("id", "userid", "courseid", day.alias("day")).withColumn(
        "week_start", F.date_sub(F.next_day("day", "TUE"), 7))


def weekly_totals(views: DataFrame) -> DataFrame:
    """Distinct days and distinct ids per (user, course, week).

    A log id has one day, so distinct ids per week are the sum of distinct
    ids per day: one distinct count per day, then plain sums, instead of
    two distinct counts that would duplicate every row.
    """
    per_day = (views.groupBy(*VIEW_KEY, "day")
               .agg(F.count_distinct("id").alias("n")))
    return (per_day.groupBy(*VIEW_KEY)
            .agg(F.count(F.lit(1)).alias("active_days"), F.sum("n").alias("views")))


def weekly_access_batch(log: DataFrame, tz: str = config.TIME_ZONE) -> DataFrame:
    """The whole log at once: the result every streamed run must equal."""
    return weekly_totals(counted_views(log, None, tz))


class WeeklyAccessSink:
    """``foreachBatch`` handler keeping the running maximum and open weeks
    in a ``StateStore``; batch ``n`` commits state version ``n + 1``."""

    def __init__(self, spark: SparkSession, state_dir: str, tz: str = config.TIME_ZONE):
        self.store = StateStore(spark, state_dir)
        self.tz = tz

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        if (store.version() or 0) >= batch_id + 1:
            return  # replay of a committed batch
        spark = batch.sparkSession
        mark = store.read("mark")
        carried = mark.first()["max_time"] if mark is not None else None
        open_rows = store.read("open_views")
        top = batch.agg(F.max("timecreated")).first()[0]
        # Copies within a batch are dropped by ``counted_views``.  A copy in
        # a later batch shares its original's id, day and week, so the
        # distinct counts of ``weekly_totals`` absorb it; one arriving after
        # its week was finalized is always past the lateness bound.
        fresh = counted_views(batch, carried, self.tz)
        rows = fresh if open_rows is None else open_rows.unionByName(fresh)
        cached = rows.persist()
        known = [x for x in (carried, top) if x is not None]
        max_time = max(known) if known else None
        # A week is final once no later row can count in it.  The open
        # weeks are few (they span the lateness bound), so they are judged
        # on the driver and the rows filtered by the resulting list.
        weeks = [r[0] for r in cached.select("week_start").distinct().collect()]
        final = [w for w in weeks if max_time is not None and
                 local_midnight_epoch(w + dt.timedelta(days=7), self.tz) + LATENESS <= max_time]
        rows = cached.withColumn("_done", F.col("week_start").isin(final))
        finished = weekly_totals(rows.filter("_done"))
        still_open = rows.filter(~F.col("_done")).drop("_done")
        weeks_dir = os.path.join(store.path, "weeks", f"batch={batch_id}")
        finished.write.mode("overwrite").parquet(weeks_dir)
        store.commit(batch_id + 1, {
            "open_views": still_open,
            "mark": spark.createDataFrame([(max_time,)], "max_time bigint"),
        })
        cached.unpersist()

    def result(self) -> DataFrame:
        """Finalized weeks of committed batches plus the weeks still open."""
        spark = self.store.spark
        v = self.store.version() or 0
        open_rows = self.store.read("open_views")
        parts = []
        weeks = os.path.join(self.store.path, "weeks")
        if v:
            done = (spark.read.option("basePath", weeks).parquet(weeks)
                    .filter(F.col("batch") < v).drop("batch"))
            parts.append(done)
        if open_rows is not None:
            parts.append(weekly_totals(open_rows))
        if not parts:
            return spark.createDataFrame([], "userid bigint, courseid bigint, week_start date, "
                                             "active_days bigint, views bigint")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def stream_weekly_access(spark: SparkSession, source: str, state_dir: str,
                         files_per_batch: int | None = None,
                         tz: str = config.TIME_ZONE) -> DataFrame:
    """Run the stream over the log files at ``source`` until they are all
    processed (restartable from ``state_dir``) and return the result."""
    reader = spark.readStream.schema(SCHEMAS["event_log"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    sink = WeeklyAccessSink(spark, os.path.join(state_dir, "state"), tz)
    q = (reader.parquet(source).writeStream.foreachBatch(sink)
         .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return sink.result()


def stream_weekly_access_run(spark: SparkSession, root: str) -> DataFrame:
    """The stream over a snapshot's log folder, from fresh state."""
    return stream_weekly_access(spark, os.path.join(root, "event_log*.parquet"),
                                fresh_dir(spark, "stream_weekly_access"))
