"""Who stayed away, came back or is new, per course and week, from stored summaries.

One theta sketch per course and week holds its users approximately, in bounded space.
Sketches of different days or loads can be united, and their differences estimated, so
weeks are compared without the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow import config
from aulaflow.functions.time import Period
from aulaflow.operators.views import view_events
from aulaflow.runtime import fresh_dir, materialize
from aulaflow.sources.catalog import Catalog

_WEEK = dt.timedelta(days=7)
FIRST_MONDAY = config.TERM_WEEK1 + 2 * _WEEK
LAST_MONDAY = config.TERM_END + dt.timedelta(days=1)


def weekly_audience(log: DataFrame, p: Period) -> DataFrame:
    """(courseid, period_end, users): a sketch of the users with a view in the week from
    Tuesday to the Monday ``period_end``."""
    return (view_events(log, p)
            .groupBy("courseid", F.next_day(F.date_sub("day", 1), "MON").alias("period_end"))
            .agg(F.theta_sketch_agg("userid").alias("users")))


def audience_drift(weeks: DataFrame, first: dt.date = FIRST_MONDAY,
                   last: dt.date = LAST_MONDAY) -> DataFrame:
    """About how many users came the week before and in the week, stayed away and are new,
    for each week that ends from ``first`` to ``last``; ``weeks`` as stored."""
    now = weeks.filter(F.col("period_end").between(F.lit(first), F.lit(last)))
    before = weeks.select("courseid", F.date_add("period_end", 7).alias("period_end"),
                          F.col("users").alias("earlier")).filter(
        F.col("period_end").between(F.lit(first), F.lit(last)))
    both = now.join(before, ["courseid", "period_end"], "full")

    def only(a: str, b: str) -> Column:
        return F.coalesce(F.theta_sketch_estimate(F.theta_difference(a, b)), F.theta_sketch_estimate(a))

    out = {"antes": F.theta_sketch_estimate("earlier"), "ahora": F.theta_sketch_estimate("users"),
           "perdidos": only("earlier", "users"), "nuevos": only("users", "earlier")}
    return both.select("courseid", "period_end", *[
        F.coalesce(n.cast("bigint"), F.lit(0)).alias(name) for name, n in out.items()])


def audience_drift_run(spark: SparkSession, root: str) -> DataFrame:
    """Store the weekly summaries of the term and compare them."""
    p = Period(FIRST_MONDAY - dt.timedelta(days=13), LAST_MONDAY)
    weeks = weekly_audience(Catalog(spark, root).event_log, p)
    return audience_drift(materialize(weeks, fresh_dir(spark, "weekly_audience")))
