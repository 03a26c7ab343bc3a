"""Course membership, teachers and profile attributes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow import config
from aulaflow.sources.catalog import Catalog


def course_roster(lms: Catalog) -> DataFrame:
    """Every course-level role assignment with the user and the course.

    One row per assignment whose user and course exist; deleted users stay,
    and a user holding two roles in a course has two rows.
    """
    ra = (lms.role_assignment
          .filter(F.col("contextlevel") == config.CONTEXT_COURSE)
          .select(F.col("id").alias("assignment_id"), "userid",
                  F.col("instanceid").alias("courseid"), "roleid",
                  F.col("timemodified").alias("assigned_at")))
    users = lms.lms_user.select(F.col("id").alias("userid"), "username", "idnumber",
                                "firstname", "lastname", "email", "institution",
                                "department", "deleted")
    courses = lms.lms_course.select(F.col("id").alias("courseid"), "fullname")
    return ra.join(users, "userid").join(courses, "courseid")


def members(lms: Catalog, roles: Iterable[int] | None = None,
            courses: Iterable[int] | None = None,
            exclude_users: Iterable[int] = (config.SUPPORT_USER_ID,)) -> DataFrame:
    """The roster narrowed to roles and courses, without excluded accounts."""
    r = course_roster(lms)
    if roles is not None:
        r = r.filter(F.col("roleid").isin(list(roles)))
    if courses is not None:
        r = r.filter(F.col("courseid").isin(list(courses)))
    excluded = list(exclude_users)
    if excluded:
        r = r.filter(~F.col("userid").isin(excluded))
    return r


def distinct_members(lms: Catalog, roles: Iterable[int] | None = None,
                     courses: Iterable[int] | None = None,
                     exclude_users: Iterable[int] = (config.SUPPORT_USER_ID,),
                     extra: Iterable[str] = ()) -> DataFrame:
    """One row per (user, course, role) with the user's identity and the
    course name.

    Keys are deduplicated on the three id columns first (a hash
    aggregation), and only then joined to the user and course tables.
    """
    ra = lms.role_assignment.filter(F.col("contextlevel") == config.CONTEXT_COURSE)
    if roles is not None:
        ra = ra.filter(F.col("roleid").isin(list(roles)))
    if courses is not None:
        ra = ra.filter(F.col("instanceid").isin(list(courses)))
    excluded = list(exclude_users)
    if excluded:
        ra = ra.filter(~F.col("userid").isin(excluded))
    keys = ra.select("userid", F.col("instanceid").alias("courseid"), "roleid").distinct()
    users = lms.lms_user.select(F.col("id").alias("userid"), "username", "firstname",
                                "lastname", "email", *extra)
    crs = lms.lms_course.select(F.col("id").alias("courseid"), "fullname")
    return keys.join(users, "userid").join(crs, "courseid")


def course_teacher(lms: Catalog) -> DataFrame:
    """One teacher document per course: the username on the course's
    lowest-id teacher assignment whose user exists, else '0'.

    The lowest id is found on id columns alone (a hash aggregation) and the
    username joined afterwards.
    """
    users = lms.lms_user.select(F.col("id").alias("userid"), "username")
    teachers = (lms.role_assignment
                .filter((F.col("roleid") == config.ROLE_TEACHER)
                        & (F.col("contextlevel") == config.CONTEXT_COURSE))
                .select(F.col("id").alias("aid"), "userid", F.col("instanceid").alias("courseid"))
                .join(users.select("userid"), "userid", "left_semi"))
    first = teachers.groupBy("courseid").agg(F.min("aid").alias("aid"))
    named = (first.join(teachers.select("aid", "userid"), "aid").join(users, "userid")
             .select("courseid", F.col("username").alias("teacher")))
    return (lms.lms_course.select(F.col("id").alias("courseid"))
            .join(named, "courseid", "left")
            .select("courseid", F.coalesce("teacher", F.lit("0")).alias("teacher")))


def pivot_attributes(lms: Catalog, fields: dict[int, str] | None = None) -> DataFrame:
    """Profile field rows to one row per user with one column per field.

    Several values of one field take the greatest text in binary order.
    The pivot values are given explicitly, so Spark plans one conditional
    aggregation (with map-side partial aggregation) instead of a distinct
    scan to discover them.
    """
    fields = fields or config.PROFILE_FIELDS
    ids = list(fields)
    wide = (lms.user_info_data
            .filter(F.col("fieldid").isin(ids))
            .groupBy("userid")
            .pivot("fieldid", ids)
            .agg(F.max("data")))
    return wide.select("userid", *[F.col(str(i)).alias(name) for i, name in fields.items()])


# Default runs over a snapshot folder.

def course_roster_table(spark: SparkSession, root: str) -> DataFrame:
    """The course membership table of a snapshot."""
    return course_roster(Catalog(spark, root)).select(
        "assignment_id", "userid", "username", "firstname", "lastname", "email", "deleted",
        "courseid", "fullname", "roleid")


def course_teacher_table(spark: SparkSession, root: str) -> DataFrame:
    """One teacher document per course of a snapshot."""
    return course_teacher(Catalog(spark, root))


def pivot_attributes_table(spark: SparkSession, root: str) -> DataFrame:
    """Profile columns per user of a snapshot."""
    return pivot_attributes(Catalog(spark, root))
