"""Follow-up sheet: how far each student is with the activities already due."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow import config
from aulaflow.functions.time import local_midnight_epoch
from aulaflow.operators.activities import (activity_catalog, gradebook_lookup, participation_time,
                                           submissions_with_activity)
from aulaflow.sources.catalog import Catalog

HANDED_IN = ("submitted", "draft")


def course_progress(lms: Catalog, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    """One row per student role assignment: activities closed before ``as_of``, those
    delivered in time, late or not at all, the mean grade on them, and the last view.

    Deliveries, grades and views are reduced to one row per user and course before
    they meet the members, so a course with very many members is not a hot key."""
    now = local_midnight_epoch(as_of)
    due = activity_catalog(lms).filter((F.col("closetime") > 0) & (F.col("closetime") < now)).select(
        "cmid", "courseid", "closetime")
    n_due = due.groupBy("courseid").agg(F.count(F.lit(1)).alias("vencidas"))

    time = F.col("time")
    counts = (F.col("module") != "assign") | F.col("status").isNull() | F.col("status").isin(*HANDED_IN)
    first = (submissions_with_activity(lms).withColumn("time", participation_time("interactions"))
             .filter((time != 0) & (time < now) & counts).groupBy("userid", "cmid").agg(F.min("time").alias("time")))
    delivered = first.join(due, "cmid").groupBy("userid", "courseid").agg(
        F.count_if(time <= F.col("closetime")).alias("a_tiempo"),
        F.count_if(time > F.col("closetime")).alias("tarde"))
    # The sum is exact, so the mean is rounded once.
    grade = F.col("grade")
    grades = (gradebook_lookup(lms).filter(grade.isNotNull()).join(due, "cmid").groupBy("userid", "courseid")
              .agg(F.round(F.sum(grade) / F.count(grade), 2).cast("decimal(10,2)").alias("promedio")))
    seen = (lms.event_log.filter((F.col("action") == "viewed") & (F.col("timecreated") < now))
            .groupBy("userid", "courseid").agg(F.max("timecreated").alias("ultimo_acceso")))

    students = (lms.role_assignment
                .filter((F.col("contextlevel") == config.CONTEXT_COURSE)
                        & F.col("roleid").isin(*config.WITHDRAWABLE_ROLES))
                .select(F.col("id").alias("assignment_id"), "userid", F.col("instanceid").alias("courseid"))
                .join(lms.lms_user.select(F.col("id").alias("userid"), F.col("username").alias("codigo")), "userid")
                .join(lms.lms_course.select(F.col("id").alias("courseid")), "courseid"))
    pair = ["userid", "courseid"]
    out = (students.join(delivered, pair, "left").join(grades, pair, "left").join(seen, pair, "left")
           .join(n_due, "courseid", "left"))
    n = {c: F.coalesce(c, F.lit(0)) for c in ("vencidas", "a_tiempo", "tarde")}
    return out.select(
        "assignment_id", "codigo", F.col("courseid").alias("id_curso"), *[v.alias(c) for c, v in n.items()],
        (n["vencidas"] - n["a_tiempo"] - n["tarde"]).alias("pendientes"), "promedio", "ultimo_acceso")


def course_progress_run(spark: SparkSession, root: str) -> DataFrame:
    """Follow-up sheet of every course at the default run date."""
    return course_progress(Catalog(spark, root))
