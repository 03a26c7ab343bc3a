"""Views in the platform event log: per day, per member, per activity.

The log is the largest table.  Every operator here filters the raw epoch
column with constant bounds (pushed into the parquet scan), keeps only the
columns it needs, and aggregates before anything is joined to it.  Copies
of a log row share id and values, so "a log id counts once" is a distinct
count of ids inside a key that already contains the row's day.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow import config
from aulaflow.functions.time import Period, epoch_to_local_date, term_period
from aulaflow.sources.catalog import Catalog

ACCESS_TARGETS = ("course", "course_module")


def view_events(log: DataFrame, p: Period | None, targets: Iterable[str] = ACCESS_TARGETS,
                site_events: bool = False, tz: str = config.TIME_ZONE) -> DataFrame:
    """'viewed' rows of the given targets in the period (all time when
    ``p`` is None), with the local day."""
    v = log.filter((F.col("action") == "viewed") & F.col("target").isin(list(targets)))
    if not site_events:
        v = v.filter(F.col("courseid") != 0)
    if p is not None:
        v = p.log_rows(v)
        tz = p.tz
    day = epoch_to_local_date("timecreated", tz)
    return v.select("id", "userid", "courseid", "target", "timecreated", day.alias("day"))


def daily_views(log: DataFrame, p: Period | None) -> DataFrame:
    """Per (user, course, local day): distinct viewed log ids, and how many
    of them were views of the course page itself.

    This is the day-level aggregate every access report shares.  The first
    aggregation removes reloaded copies keyed with the id, so a user who
    floods one course on one day is spread over many tasks; the second
    only sums per-day partial counts.
    """
    per_id = (view_events(log, p)
              .groupBy("userid", "courseid", "day", "id")
              .agg(F.max((F.col("target") == "course").cast("int")).alias("is_course")))
    return (per_id.groupBy("userid", "courseid", "day")
            .agg(F.count(F.lit(1)).alias("views"), F.sum("is_course").alias("course_views")))


def member_access(daily: DataFrame) -> DataFrame:
    """Per (user, course): active days and their dates, views, and the
    same for course-page views only.  Date arrays hold at most one entry
    per period day."""
    course_day = F.when(F.col("course_views") > 0, F.col("day"))
    return (daily.groupBy("userid", "courseid")
            .agg(F.count(F.lit(1)).alias("active_days"),
                 F.sum("views").alias("views"),
                 F.array_sort(F.collect_list("day")).alias("active_dates"),
                 F.count(course_day).alias("course_days"),
                 F.array_sort(F.collect_list(course_day)).alias("course_dates")))


def active_days(log: DataFrame, p: Period | None) -> DataFrame:
    """Per (user, course) with a view in the period: distinct local days
    and distinct viewed log ids."""
    return (daily_views(log, p).groupBy("userid", "courseid")
            .agg(F.count(F.lit(1)).alias("active_days"), F.sum("views").alias("views")))


def access_dates(log: DataFrame, p: Period | None) -> DataFrame:
    """Per (user, course): distinct local dates with a course-page view, as
    ascending 'yyyy-MM-dd' text joined by ','."""
    days = (view_events(log, p, targets=("course",))
            .select("userid", "courseid", "day").distinct())
    return (days.groupBy("userid", "courseid")
            .agg(F.array_join(F.array_sort(F.collect_list(F.date_format("day", "yyyy-MM-dd"))),
                              ",").alias("dates"),
                 F.count(F.lit(1)).alias("n_dates")))


def activity_views(log: DataFrame, p: Period | None) -> DataFrame:
    """Views of each activity object per user and course: distinct log ids
    of 'viewed' rows of a 'mod_*' component with an object id."""
    v = log.filter((F.col("action") == "viewed") & F.col("component").startswith("mod_")
                   & F.col("objectid").isNotNull())
    if p is not None:
        v = p.log_rows(v)
    return (v.groupBy("userid", "courseid", "component", "target", "objectid")
            .agg(F.count_distinct("id").alias("views")))


# Default runs over a snapshot folder: the whole term.

def active_days_table(spark: SparkSession, root: str) -> DataFrame:
    """Active days and views per user and course over the term."""
    return active_days(Catalog(spark, root).event_log, term_period())


def access_dates_table(spark: SparkSession, root: str) -> DataFrame:
    """Course-page access dates per user and course over the term."""
    return access_dates(Catalog(spark, root).event_log, term_period())


def activity_views_table(spark: SparkSession, root: str) -> DataFrame:
    """Activity object views per user and course over the term."""
    return activity_views(Catalog(spark, root).event_log, term_period())
