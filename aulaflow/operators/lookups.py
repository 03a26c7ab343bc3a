"""Registrar keys resolved against the platform.

The registrar names a course by its group id and a person by their
document number.  These lookups turn both into platform ids with set joins
(never a query per row): a group id resolves only when exactly one course
carries it, and a document resolves to the lowest user id with that
username.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulaflow import config
from aulaflow.functions.text import strip
from aulaflow.sources.catalog import Catalog


def unique_course_by_summary(lms: Catalog) -> DataFrame:
    """(group id, course) for group ids that name exactly one course through
    the course's trimmed summary."""
    c = lms.lms_course.select(strip("summary").alias("idgrupo"), F.col("id").alias("courseid"),
                              "fullname")
    return (c.groupBy("idgrupo")
            .agg(F.count(F.lit(1)).alias("n"), F.min("courseid").alias("courseid"),
                 F.min("fullname").alias("fullname"))
            .filter(F.col("n") == 1).drop("n"))


def user_by_username(lms: Catalog, live_only: bool) -> DataFrame:
    u = lms.lms_user
    if live_only:
        u = u.filter(F.col("deleted") == 0)
    return (u.groupBy("username")
            .agg(F.min_by(F.struct(F.col("id").alias("userid"), "email"), "id").alias("u"))
            .select("username", "u.userid", "u.email"))


def course_members(lms: Catalog) -> DataFrame:
    return (lms.role_assignment.filter(F.col("contextlevel") == config.CONTEXT_COURSE)
            .select("userid", F.col("instanceid").alias("courseid")).distinct())
