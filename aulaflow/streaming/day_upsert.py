"""A persisted table of views per (user, course, local day), kept current
by one run per day.

Each run compares every day's rows with what the last run counted there, by
their number and a digest of their ids, and counts the days that differ again.
Rows that arrive late are thus found whatever their id.  The days are replaced
in a new table version, so a repeated run changes nothing and the table always
equals one computation over the whole log.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow import config
from aulaflow.functions.time import Period
from aulaflow.operators.views import view_events
from aulaflow.runtime import fresh_dir
from aulaflow.sinks.state import StateStore
from aulaflow.sources.catalog import Catalog

KEY = ["userid", "courseid", "day"]


def upsert_access_day(log: DataFrame, store: StateStore, day: dt.date,
                      tz: str | None = None) -> DataFrame:
    """Merge the log rows up to ``day`` into the stored table; returns the
    published table."""
    spark = log.sparkSession
    upto = Period(dt.date(1969, 12, 31), day, tz or config.TIME_ZONE)  # time 0 is on that day
    rows = view_events(log, upto).select("id", "userid", "courseid", "day")
    days = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("id", "userid", "courseid")).alias("digest"))
    table, known = store.read("access_day"), store.read("days")
    new = days if known is None else days.join(known, ["day", "n", "digest"], "left_anti")
    changed = [r["day"] for r in new.select("day").collect()]  # at most one value per day
    if not changed:
        return table if table is not None else spark.createDataFrame(
            [], "userid bigint, courseid bigint, day date, views bigint")
    # Only the days whose rows changed are counted again; their range reaches the scan.
    span = view_events(log, Period(min(changed), max(changed), upto.tz))
    recomputed = (span.filter(F.col("day").isin(changed)).groupBy(*KEY)
                  .agg(F.count_distinct("id").alias("views")))
    merged = recomputed if table is None else (
        table.filter(~F.col("day").isin(changed)).unionByName(recomputed))
    store.commit((store.version() or 0) + 1, {"access_day": merged, "days": days})
    return store.read("access_day")


def access_day_upsert_run(spark: SparkSession, root: str) -> DataFrame:
    """Build the table in fresh state with a mid-term run, a run for the
    log's last day and a replay of it; returns the final table."""
    lms = Catalog(spark, root)
    store = StateStore(spark, fresh_dir(spark, "access_day_upsert"))
    log = lms.event_log
    last = log.agg(F.max("timecreated")).first()[0]
    last_day = dt.datetime.fromtimestamp(last, ZoneInfo(config.TIME_ZONE)).date()
    mid = last_day - dt.timedelta(days=60)
    for d in (mid, last_day, last_day):
        out = upsert_access_day(log, store, d)
    return out
