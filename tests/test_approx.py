"""Approximate dashboards stay within their stated error."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from aulaflow.functions.time import term_period
from aulaflow.operators.approx import approx_daily_active_users, approx_view_quantiles
from aulaflow.operators.audience import audience_drift_run
from aulaflow.operators.views import view_events
from aulaflow.sources.catalog import Catalog


def test_daily_active_users_error(spark, root):
    log = Catalog(spark, root).event_log
    est = approx_daily_active_users(log)
    exact = (view_events(log, None).groupBy("courseid", "day")
             .agg(F.count_distinct("userid").alias("exact")))
    j = exact.join(est, ["courseid", "day"], "full")
    assert j.filter(F.col("exact").isNull() | F.col("active_users").isNull()).count() == 0
    err = F.abs(F.col("active_users") - F.col("exact"))
    n = j.count()
    within = j.filter(err <= 0.05 * F.col("exact") + 1).count()
    assert within >= 0.95 * n
    assert j.filter(err > 0.15 * F.col("exact") + 1).count() == 0


def test_view_quantile_ranks(spark, root):
    log = Catalog(spark, root).event_log
    p = term_period()
    q = approx_view_quantiles(log, p)
    per = (view_events(log, p).groupBy("courseid", "userid")
           .agg(F.count_distinct("id").alias("v")))
    users = per.groupBy("courseid").agg(F.count("*").alias("users"))
    assert q.join(users, ["courseid", "users"], "left_anti").count() == 0
    # rank range of each returned value among the course's counts
    ranked = per.withColumn("r", F.row_number().over(Window.partitionBy("courseid").orderBy("v")))
    for col, frac in (("p50", 0.5), ("p90", 0.9)):
        span = (ranked.join(q.select("courseid", "users", F.col(col).alias("val")), "courseid")
                .filter(F.col("v") == F.col("val"))
                .groupBy("courseid", "users").agg(F.min("r").alias("lo"), F.max("r").alias("hi")))
        target = F.ceil(F.lit(frac) * F.col("users"))
        tol = F.greatest(F.lit(1), F.ceil(0.01 * F.col("users")))
        bad = span.filter((target < F.col("lo") - tol) | (target > F.col("hi") + tol))
        assert span.count() == q.count() and bad.count() == 0


def test_audience_drift_is_within_its_error(spark, root):
    found = {(r.courseid, r.period_end): r for r in audience_drift_run(spark, root).collect()}
    day = F.to_date(F.timestamp_add("SECOND", F.col("timecreated") - 5 * 3600,
                                    F.lit("1970-01-01").cast("timestamp_ntz")))
    came = defaultdict(set)
    for r in Catalog(spark, root).event_log.filter(
            "action = 'viewed' AND target IN ('course', 'course_module') AND courseid != 0").select(
            "courseid", "userid", day.alias("day")).distinct().collect():
        came[r.courseid, r.day + dt.timedelta(days=-r.day.weekday() % 7)].add(r.userid)
    expected, week = {}, dt.timedelta(days=7)
    for course, end in list(came):
        for monday in (end, end + week):
            if dt.date(2025, 2, 17) <= monday <= dt.date(2025, 6, 9):
                a, b = came.get((course, monday - week), set()), came.get((course, monday), set())
                expected[course, monday] = (len(a), len(b), len(a - b), len(b - a), len(a | b))
    assert found.keys() == expected.keys()
    for key, (*exact, size) in expected.items():
        r = found[key]
        for estimate, n in zip((r.antes, r.ahora, r.perdidos, r.nuevos), exact):
            assert abs(estimate - n) <= 0.05 * size + 1
