"""Roster enrolment: match the registrar's roster to users and courses,
report each pair's outcome, and enrol the missing students.

The plan (outcomes, new rows) is pure DataFrames; a live run commits the
new role assignments, enrolments and the outcome list as one version of a
``StateStore``; a dry run is the plan alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulaflow import config
from aulaflow.functions.text import strip, title_case
from aulaflow.functions.time import local_wallclock_epoch
from aulaflow.operators.lookups import course_members, unique_course_by_summary, user_by_username
from aulaflow.runtime import fresh_dir
from aulaflow.sinks.files import write_csv
from aulaflow.sinks.state import StateStore
from aulaflow.sources.catalog import Catalog
from aulaflow.sources.registrar import scan_registrar

TERM_NOW = config.TERM_NOW
_ID_BLOCK = 65536  # user ids that are numbered in one task


def reconcile_roster(lms: Catalog, prefix: str = config.TERM_PREFIX,
                     level: str = config.TERM_LEVEL, dry_run: bool = False,
                     programme: str | None = None, semester: str | None = None) -> DataFrame:
    """Outcome per distinct (document, group) of the eligible roster.

    First match wins: unknown or deleted user; group naming no single
    course; already holding a role in the course; else enrolled (or
    validated in a dry run).  Course columns are filled only for the last
    two outcomes.
    """
    r = scan_registrar(lms, prefix, level, programme, semester).select(
        strip("numerodocumento").alias("username"), strip("idgrupo").alias("idgrupo"),
        "nombres", "apellidos", "email")
    pairs = (r.groupBy("username", "idgrupo")
             .agg(F.min_by(F.struct("nombres", "apellidos", "email"),
                           F.struct("nombres", "apellidos", F.col("email").isNull(),
                                    F.coalesce("email", F.lit("")))).alias("p"))
             .select("username", "idgrupo", "p.*"))
    users = user_by_username(lms, live_only=True).select("username", "userid")
    courses = unique_course_by_summary(lms)
    enrolled = course_members(lms).withColumn("already", F.lit(True))
    out = (pairs.join(users, "username", "left").join(courses, "idgrupo", "left")
           .join(enrolled, ["userid", "courseid"], "left"))
    ok = config.ROSTER_VALIDATED if dry_run else config.ROSTER_ENROLLED
    result = (F.when(F.col("userid").isNull(), F.lit(config.ROSTER_NO_USER))
              .when(F.col("courseid").isNull(), F.lit(config.ROSTER_NO_COURSE))
              .when(F.col("already"), F.lit(config.ROSTER_ALREADY))
              .otherwise(F.lit(ok)))
    done = result.isin(config.ROSTER_ENROLLED, config.ROSTER_VALIDATED)
    return out.select(
        "username", title_case("nombres").alias("nombres"),
        title_case("apellidos").alias("apellidos"), "email",
        F.when(done, F.col("courseid")).alias("courseid"),
        F.when(done, F.col("fullname")).alias("coursename"),
        "idgrupo", result.alias("resultado"), F.when(done, F.col("userid")).alias("userid"))


def write_enrolments(lms: Catalog, outcomes: DataFrame) -> DataFrame:
    """New student enrolments for outcomes reconciled as enrolled, skipping
    (user, course) pairs that already hold a course-level role."""
    new = (outcomes.filter(F.col("resultado") == config.ROSTER_ENROLLED)
           .select("userid", "courseid").distinct()
           .join(course_members(lms), ["userid", "courseid"], "left_anti"))
    return new.select("userid", "courseid", F.lit(config.ROLE_STUDENT).cast("bigint")
                      .alias("roleid"), F.lit("enrol_manual").alias("component"),
                      F.lit(0).alias("status"))


def course_contexts(lms: Catalog) -> DataFrame:
    """(course, its level-50 context id) as recorded on role assignments."""
    return (lms.role_assignment.filter(F.col("contextlevel") == config.CONTEXT_COURSE)
            .groupBy(F.col("instanceid").alias("courseid"))
            .agg(F.min("contextid").alias("contextid")))


def with_fresh_ids(df: DataFrame, taken: DataFrame, *more: str) -> DataFrame:
    """``df`` (courseid, userid, ...) with an ``id`` column of dense ids above
    every id in ``taken``, in the order of courseid, userid and ``more``.

    Rows are numbered within a course's block of user ids, so that a course
    with very many new rows is spread over tasks.  Blocks are offset by those
    before them in the course, and courses by one global window over one row
    per course.
    """
    top = taken.agg(F.max("id")).first()[0] or 0  # one scalar
    before = (Window.unboundedPreceding, -1)
    rows = df.withColumn("_block", F.floor(F.col("userid") / _ID_BLOCK))
    blocks = rows.groupBy("courseid", "_block").agg(F.count(F.lit(1)).alias("_n"))
    courses = blocks.groupBy("courseid").agg(F.sum("_n").alias("_n")).select(
        "courseid", F.sum("_n").over(Window.orderBy("courseid").rowsBetween(*before))
        .alias("_course"))
    in_course = Window.partitionBy("courseid").orderBy("_block").rowsBetween(*before)
    offsets = (blocks.withColumn("_in", F.sum("_n").over(in_course)).join(courses, "courseid")
               .select("courseid", "_block", (F.coalesce("_course", F.lit(0))
                                              + F.coalesce("_in", F.lit(0))).alias("_off")))
    place = F.row_number().over(Window.partitionBy("courseid", "_block").orderBy("userid", *more))
    return (rows.withColumn("_rn", place).join(offsets, ["courseid", "_block"])
            .withColumn("id", F.lit(top) + F.col("_off") + F.col("_rn"))
            .drop("_block", "_off", "_rn"))


def enrol(lms: Catalog, new: DataFrame, now_epoch: int) -> dict[str, DataFrame]:
    """New role-assignment and enrolment snapshots with ``new`` appended."""
    ra = lms.role_assignment
    rows = (new.join(course_contexts(lms), "courseid", "left")
            .select("userid", "courseid", "roleid", "contextid", "component"))
    rows = with_fresh_ids(rows, ra)
    added = rows.select("id", "roleid", "contextid",
                        F.lit(config.CONTEXT_COURSE).cast("bigint").alias("contextlevel"),
                        F.col("courseid").alias("instanceid"), "userid",
                        F.lit(now_epoch).cast("bigint").alias("timemodified"),
                        F.lit(0).cast("bigint").alias("modifierid"), "component",
                        F.lit(0).cast("bigint").alias("itemid"))
    enrolments = new.select("userid", "courseid", F.lit("manual").alias("enrol"),
                            F.lit(0).alias("status"),
                            F.lit(now_epoch).cast("bigint").alias("timecreated"))
    return {"role_assignment": ra.unionByName(added), "enrolment": enrolments}


def reconcile_roster_job(spark: SparkSession, root: str, state_dir: str,
                         prefix: str = config.TERM_PREFIX, level: str = config.TERM_LEVEL,
                         dry_run: bool = False, run_at: dt.datetime = TERM_NOW,
                         paths: dict[str, str] | None = None) -> DataFrame:
    """Plan and (unless a dry run) commit the roster enrolment.

    A live run publishes the role assignments with the new students, the
    added enrolments and the outcome list; it also writes the outcome list
    as semicolon CSV and returns the outcomes read back from the state.
    A dry run writes nothing and returns the planned outcomes.  ``paths``: tables
    that lie elsewhere, as for ``Catalog``.
    """
    lms, store = Catalog(spark, root, paths), StateStore(spark, state_dir)
    roles = store.read("role_assignment")
    if roles is not None:  # students whom earlier runs enrolled
        lms = lms.with_table("role_assignment", roles)
    outcomes = reconcile_roster(lms, prefix, level, dry_run)
    if dry_run:
        return outcomes.drop("userid")
    outcomes = store.stage("roster_outcome", outcomes)
    new = write_enrolments(lms, outcomes)
    tables = enrol(lms, new, local_wallclock_epoch(run_at))
    earlier = store.read("enrolment")
    if earlier is not None:
        tables["enrolment"] = earlier.unionByName(tables["enrolment"], allowMissingColumns=True)
    tables["roster_summary"] = outcomes.groupBy("resultado").agg(F.count(F.lit(1)).alias("n"))
    store.commit((store.version() or 0) + 1, tables)
    published = store.read("roster_outcome")
    write_csv(published.drop("userid"),
              f"{state_dir}/reports/roster_outcome/v{store.version():012d}", sep=";", bom=False)
    return published.drop("userid")


# Default runs over a snapshot folder.

def reconcile_roster_run(spark: SparkSession, root: str) -> DataFrame:
    """Live roster enrolment of the default term and level into fresh state."""
    return reconcile_roster_job(spark, root, fresh_dir(spark, "reconcile_roster"))


def write_enrolments_run(spark: SparkSession, root: str) -> DataFrame:
    """Enrolments a live roster run with defaults inserts, appended to the
    role assignments and enrolments as one new version of fresh state."""
    lms = Catalog(spark, root)
    new = write_enrolments(lms, reconcile_roster(lms))
    store = StateStore(spark, fresh_dir(spark, "write_enrolments"))
    tables = enrol(lms, new, local_wallclock_epoch(TERM_NOW))
    tables["enrolment_rows"] = new
    store.commit(1, tables)
    return store.read("enrolment_rows")
