"""Activities of a course, participation in them, and their grades.

Seven module types live in one ``course_module`` catalog keyed by
(module, instance); instance numbers repeat across types, so every join to
participation or grades uses both.  Which time column dates a
participation row differs by report; that is data in ``TIME_BY_MODIFIED``
rather than separate code paths.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulaflow import config
from aulaflow.functions.text import decode_module, labelled_value
from aulaflow.functions.time import Period, academic_week, term_period
from aulaflow.sources.catalog import Catalog

# Per report kind, the modules whose participation rows are dated by their
# last modification (a quiz's finish time, a SCORM track's update, ...);
# every other module uses the creation time.
TIME_BY_MODIFIED = {
    "interactions": ("quiz", "scorm", "workshop"),
    "grades": ("quiz", "scorm"),
    "visits": ("quiz", "scorm", "assign"),
    "weeks": ("quiz", "assign", "scorm", "workshop"),
}


def activity_catalog(lms: Catalog, modules: Iterable[str] = config.ALL_MODULES) -> DataFrame:
    """One row per activity of the given types, without announcement forums."""
    cm = lms.course_module.filter(F.col("module").isin(list(modules))
                                  & ~((F.col("module") == "forum")
                                      & (F.col("name") == config.ANNOUNCEMENTS_FORUM)))
    return cm.select(F.col("id").alias("cmid"), F.col("course").alias("courseid"), "module",
                     decode_module("module").alias("label"), "instance", "name", "opentime",
                     "closetime",
                     F.coalesce(F.col("gradingmethod") == "rubric", F.lit(False)).alias("rubric"))


def participation_time(kind: str) -> Column:
    """The time that dates a participation row for report ``kind``."""
    return (F.when(F.col("module").isin(list(TIME_BY_MODIFIED[kind])), F.col("timemodified"))
            .otherwise(F.col("timecreated")))


def submissions_with_activity(lms: Catalog) -> DataFrame:
    """Participation rows with the course module they belong to."""
    cm = lms.course_module.select(F.col("id").alias("cmid"), F.col("course").alias("courseid"),
                                  "module", "instance", F.col("name").alias("activity_name"))
    return lms.activity_submission.join(cm, ["module", "instance"])


def activity_interactions(lms: Catalog) -> DataFrame:
    """Who took part in which activity and when; unfinished rows (time 0)
    left out."""
    s = submissions_with_activity(lms).withColumn("time", participation_time("interactions"))
    return (s.filter(F.col("time") != 0)
            .select(F.col("id").alias("submission_id"), "userid", "courseid", "cmid", "module",
                    "time"))


def participation_stats(interactions: DataFrame, p: Period | None) -> DataFrame:
    """Per (user, activity): participation rows in the period and the latest time."""
    i = interactions if p is None else interactions.filter(p.contains("time"))
    return (i.groupBy("userid", "cmid")
            .agg(F.count_distinct("submission_id").alias("submissions"),
                 F.max("time").alias("latest")))


def gradebook_lookup(lms: Catalog) -> DataFrame:
    """Grade, grade time and feedback flag per (user, activity).

    An activity may have several grade items; the lowest item id wins, so
    the result never multiplies rows.
    """
    cm = lms.course_module.select(F.col("id").alias("cmid"), F.col("module").alias("itemmodule"),
                                  F.col("instance").alias("iteminstance"))
    g = (lms.grade_grade.filter(F.col("itemtype") == "mod")
         .join(cm, ["itemmodule", "iteminstance"]))
    best = F.min_by(F.struct("itemid", "finalgrade", "timemodified", "feedback"), "itemid")
    return (g.groupBy("userid", "cmid").agg(best.alias("g"))
            .select("userid", "cmid", F.col("g.itemid").alias("itemid"),
                    F.col("g.finalgrade").alias("grade"),
                    F.col("g.timemodified").alias("grade_time"),
                    F.coalesce(F.col("g.feedback") != "", F.lit(False)).alias("has_feedback")))


def glossary_dates(lms: Catalog) -> DataFrame:
    """Opening and closing dates written in glossary descriptions."""
    g = lms.course_module.filter(F.col("module") == "glossary")
    return g.select(F.col("id").alias("cmid"),
                    labelled_value("intro", "Fecha de apertura:").alias("apertura"),
                    labelled_value("intro", "Fecha de cierre:").alias("cierre"))


def label_week(lms: Catalog, term_start: dt.date = config.TERM_WEEK1) -> DataFrame:
    """Academic week label of every participation row's creation time."""
    return lms.activity_submission.select(
        F.col("id").alias("submission_id"),
        academic_week("timecreated", term_start).alias("week"))


def user_activity_ordinal(lms: Catalog, p: Period) -> DataFrame:
    """Number the activities each user took part in during the period,
    within (user, course, module), by name then course-module id."""
    s = submissions_with_activity(lms).filter(p.contains("timecreated"))
    taken = s.select("userid", "cmid", F.col("courseid").alias("course"), "module",
                     "activity_name").distinct()
    w = Window.partitionBy("userid", "course", "module").orderBy("activity_name", "cmid")
    return taken.select("userid", "cmid", "course", "module",
                        F.row_number().over(w).alias("ordinal"))


def activity_slots(lms: Catalog, templates: Iterable[int] | None = None,
                   metrics: Iterable[str] = ("fecha_apertura", "fecha_cierre", "visitas",
                                             "numero_envios", "nota_final",
                                             "retroalimentada")) -> DataFrame:
    """Column manifest of the activity matrix of each template course.

    Activities are numbered within module from 1 by name (binary order),
    then course-module id; each (activity, metric) is one column named
    ``<module>_<n>_<metric>``.
    """
    cat = activity_catalog(lms, config.REPORT_MODULES)
    if templates is not None:
        cat = cat.filter(F.col("courseid").isin(list(templates)))
    numbered = number_within_module(cat)
    m = F.explode(F.array(*[F.lit(x) for x in metrics])).alias("metric")
    out = numbered.select("cmid", "courseid", "module", "slot_number",
                          F.col("name").alias("activity_name"), m)
    return out.withColumn("column_name", F.concat_ws("_", "module",
                                                     F.col("slot_number").cast("string"),
                                                     "metric"))


def number_within_module(catalog: DataFrame) -> DataFrame:
    """Position of each activity within its course and module."""
    w = Window.partitionBy("courseid", "module").orderBy("name", "cmid")
    return catalog.withColumn("slot_number", F.row_number().over(w))


def staff_response_flag(lms: Catalog, any_course_staff: bool = False,
                        grade_feedback: bool = True) -> DataFrame:
    """Whether course staff responded to a user's forum, glossary or SCORM
    participation.

    Staff authors are reduced per thread (a forum discussion, a glossary, a
    SCORM package's comment track) to their count and lowest id; a thread
    was answered for a user when it has two staff authors, or one who is
    not that user.  No pairs of rows are ever formed.  ``any_course_staff``
    keeps the legacy rule, where teaching staff of any course count.  Without ``grade_feedback`` only staff rows count (for callers
    that judge grade comments themselves).
    """
    s = (submissions_with_activity(lms)
         .filter(F.col("module").isin("forum", "glossary", "scorm"))
         .withColumn("thread", F.when(F.col("module") == "forum", F.col("discussion"))
                     .otherwise(F.col("cmid"))))
    staff = (lms.role_assignment
             .filter(F.col("roleid").isin(list(config.STAFF_ROLES))
                     & (F.col("contextlevel") == config.CONTEXT_COURSE))
             .select("userid", F.col("instanceid").alias("courseid")).distinct())
    staff_key = ["userid"] if any_course_staff else ["userid", "courseid"]
    staff_rows = (s.filter((F.col("module") != "scorm") | (F.col("element") == "cmi.comments"))
                  .join(staff.select(*staff_key).distinct(), staff_key, "left_semi"))
    marks = (staff_rows.groupBy("module", "thread")
             .agg(F.count_distinct("userid").alias("n_staff"), F.min("userid").alias("a_staff")))
    own = s.select("userid", "cmid", "module", "thread").distinct()
    answered = ((F.col("n_staff") >= 2)
                | ((F.col("n_staff") == 1) & (F.col("a_staff") != F.col("userid"))))
    flags = (own.join(marks, ["module", "thread"], "left")
             .groupBy("userid", "cmid", "module")
             .agg(F.max(F.coalesce(answered, F.lit(False))).alias("by_staff")))
    if not grade_feedback:
        return flags.select("userid", "cmid", "module", F.col("by_staff").alias("responded"))
    fb = gradebook_lookup(lms).select("userid", "cmid", "has_feedback")
    return (flags.join(fb, ["userid", "cmid"], "left")
            .select("userid", "cmid", "module",
                    (F.col("by_staff") | ((F.col("module") == "scorm")
                                          & F.coalesce("has_feedback", F.lit(False))))
                    .alias("responded")))


def course_families(lms: Catalog) -> DataFrame:
    """Courses grouped into families of one subject (shortname before
    '-G'); the family's lowest course id is its template."""
    c = lms.lms_course.select(F.col("id").alias("courseid"), "shortname")
    c = c.withColumn("family", F.split("shortname", "-G")[0])
    return c.withColumn("template", F.min("courseid").over(Window.partitionBy("family")))


def families_of(lms: Catalog, groups: list[list[int]] | None) -> DataFrame:
    """(courseid, template) for explicit ordered course lists, or for every
    family of the catalog when ``groups`` is None."""
    if groups is None:
        return course_families(lms).select("courseid", "template")
    rows = [(c, g[0]) for g in groups for c in g]
    return lms.spark.createDataFrame(rows, "courseid bigint, template bigint")



# Default runs over a snapshot folder.

def activity_catalog_table(spark: SparkSession, root: str) -> DataFrame:
    """Activity catalog of a snapshot."""
    return activity_catalog(Catalog(spark, root))


def activity_interactions_table(spark: SparkSession, root: str) -> DataFrame:
    """Participation rows of a snapshot."""
    return activity_interactions(Catalog(spark, root))


def participation_stats_table(spark: SparkSession, root: str) -> DataFrame:
    """Participation per user and activity over the term."""
    return participation_stats(activity_interactions(Catalog(spark, root)), term_period())


def gradebook_lookup_table(spark: SparkSession, root: str) -> DataFrame:
    """Grade per user and activity of a snapshot."""
    return gradebook_lookup(Catalog(spark, root))


def glossary_dates_table(spark: SparkSession, root: str) -> DataFrame:
    """Glossary dates of a snapshot."""
    return glossary_dates(Catalog(spark, root))


def label_week_table(spark: SparkSession, root: str) -> DataFrame:
    """Academic week of every participation row, from the term's week 1."""
    return label_week(Catalog(spark, root))


def user_activity_ordinal_table(spark: SparkSession, root: str) -> DataFrame:
    """Activity ordinals per user over the term."""
    return user_activity_ordinal(Catalog(spark, root), term_period())


def staff_response_flag_table(spark: SparkSession, root: str) -> DataFrame:
    """Staff responses per user and activity of a snapshot."""
    return staff_response_flag(Catalog(spark, root))
