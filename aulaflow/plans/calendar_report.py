"""Use of every course per period of the academic calendar.

Periods may overlap, touch or leave gaps.  Their borders, in order, cut the time into
segments that lie wholly inside or outside each period.  Log and participation rows are
reduced per segment; only these sums meet the periods.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow import config
from aulaflow.functions.time import Period, epoch_to_local_date
from aulaflow.operators.activities import activity_interactions
from aulaflow.operators.views import view_events
from aulaflow.sources.catalog import Catalog

_DAY = dt.timedelta(days=1)


@dataclass(frozen=True)
class Named:
    """A labelled period, both dates included."""
    label: str
    start: dt.date
    end: dt.date


def term_calendar(start: dt.date = config.TERM_WEEK1, weeks: int = config.TERM_WEEKS,
                  recess: dt.date | None = dt.date(2025, 4, 14)) -> list[Named]:
    """The term's weeks, interrupted by a recess of one week, an extra week, and the
    whole term."""
    out, day = [], start
    for label in [config.WEEK_LABEL.format(n=i + 1) for i in range(weeks)] + [config.EXTRA_WEEK_LABEL]:
        if day == recess:
            out.append(Named("RECESO", day, day + 6 * _DAY))
            day += 7 * _DAY
        out.append(Named(label, day, day + 6 * _DAY))
        day += 7 * _DAY
    return out + [Named("PERIODO", start, day - _DAY)]


def _segment(day: Column, borders: list[dt.date]) -> Column:
    """How many borders are not after ``day``, by halving."""
    if not borders:
        return F.lit(0)
    middle = len(borders) // 2
    return F.when(day < F.lit(borders[middle]), _segment(day, borders[:middle])).otherwise(
        F.lit(middle + 1) + _segment(day, borders[middle + 1:]))


def calendar_report(lms: Catalog, calendar: list[Named]) -> DataFrame:
    """Per course and period: users with a view, views, and participation rows."""
    borders = sorted({p.start for p in calendar} | {p.end + _DAY for p in calendar})
    spark, whole = lms.spark, Period(borders[0], borders[-1] - _DAY)
    inside = spark.createDataFrame(
        [(i + 1, p.label) for p in calendar for i, b in enumerate(borders) if p.start <= b <= p.end],
        "segment int, etiqueta string")

    viewed = (view_events(lms.event_log, whole)
              .groupBy("courseid", "userid", _segment(F.col("day"), borders).alias("segment"))
              .agg(F.count_distinct("id").alias("vistas")).join(inside, "segment")
              .groupBy("courseid", "etiqueta", "userid").agg(F.sum("vistas").alias("vistas"))
              .groupBy("courseid", "etiqueta").agg(F.count(F.lit(1)).alias("usuarios"),
                                                   F.sum("vistas").alias("vistas")))
    taken = (activity_interactions(lms).filter(whole.contains("time"))
             .groupBy("courseid", _segment(epoch_to_local_date("time"), borders).alias("segment"))
             .agg(F.count(F.lit(1)).alias("n")).join(inside, "segment")
             .groupBy("courseid", "etiqueta").agg(F.sum("n").alias("participaciones")))
    periods = F.array(*[F.struct(F.lit(p.label).alias("etiqueta"), F.lit(p.start).alias("desde"),
                                 F.lit(p.end).alias("hasta")) for p in calendar])
    return (lms.lms_course.select(F.col("id").alias("courseid"), F.inline(periods))
            .join(viewed, ["courseid", "etiqueta"], "left").join(taken, ["courseid", "etiqueta"], "left")
            .select("courseid", "etiqueta", "desde", "hasta",
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in ("usuarios", "vistas", "participaciones")]))


def calendar_weeks_run(spark: SparkSession, root: str) -> DataFrame:
    """Use of every course in each period of the term's calendar."""
    return calendar_report(Catalog(spark, root), term_calendar())
