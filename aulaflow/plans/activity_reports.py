"""Per member and activity reports: grades, academic weeks, visits, and the
induction course's completion.

Each report is a grid of (role assignment, activity of its course) with the
member's facts attached.  Facts are first reduced to one row per
(user, activity) — views, participation, grade — by a single aggregation
over their union, then joined to the grid once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow import config
from aulaflow.functions.report import grade_verdict
from aulaflow.functions.text import yes_no
from aulaflow.functions.time import (Period, academic_week, epoch_to_local_date, period,
                                     term_period, unset_date)
from aulaflow.operators.activities import (activity_catalog, gradebook_lookup,
                                           participation_time, submissions_with_activity)
from aulaflow.operators.membership import members
from aulaflow.sources.catalog import Catalog


def _grid(lms: Catalog, roles: Iterable[int], courses: Iterable[int] | None,
          modules: Iterable[str]) -> DataFrame:
    """(role assignment, activity of its course)."""
    m = members(lms, roles, courses, exclude_users=())
    cat = activity_catalog(lms, modules)
    if courses is not None:
        cat = cat.filter(F.col("courseid").isin(list(courses)))
    return m.join(cat, "courseid")


def visit_metrics(lms: Catalog, p: Period, kind: str = "visits") -> DataFrame:
    """Per (user, activity): views in the period, submissions in the
    period and the latest one (all time for quizzes), final grade and
    feedback flag.

    Views match the log's component and object id to the activity's module
    and instance, whatever the target.  With ``kind`` 'visits' quizzes
    count finished attempts only and assignments are dated by their last
    change; with 'interactions' every row is dated as in
    ``activity_interactions`` (an unfinished attempt has no time).
    """
    cat = activity_catalog(lms, config.REPORT_MODULES).select(
        "cmid", F.concat(F.lit("mod_"), F.col("module")).alias("component"),
        F.col("instance").alias("objectid"))
    log = lms.event_log
    views = (p.log_rows(log)
             .filter((F.col("action") == "viewed") & F.col("component").startswith("mod_")
                     & F.col("objectid").isNotNull())
             .groupBy("userid", "component", "objectid")
             .agg(F.count_distinct("id").alias("visitas"))
             .join(cat, ["component", "objectid"])
             .select("userid", "cmid", "visitas"))
    subs = submissions_with_activity(lms).filter(
        F.col("module").isin(list(config.REPORT_MODULES)))
    if kind == "visits":
        subs = subs.filter((F.col("module") != "quiz") | (F.col("status") == "finished"))
    subs = subs.withColumn("t", participation_time(kind))
    in_p = p.contains("t")
    stats = (subs.groupBy("userid", "cmid")
             .agg(F.count_if(in_p).alias("num_envios"),
                  F.max(F.when(in_p, F.col("t"))).alias("latest_in"),
                  F.max("t").alias("latest_all"),
                  F.max(F.col("module") == "quiz").alias("is_quiz")))
    stats = stats.select("userid", "cmid", "num_envios",
                         F.when(F.col("is_quiz"), F.col("latest_all"))
                         .otherwise(F.col("latest_in")).alias("ultima_fecha_envio"))
    grades = gradebook_lookup(lms).select("userid", "cmid", F.col("grade").alias("nota_final"),
                                          "has_feedback")
    # Each source has at most one row per (user, activity): union them and
    # reduce once, instead of two full outer joins.
    facts = (views.unionByName(stats, allowMissingColumns=True)
             .unionByName(grades, allowMissingColumns=True))
    return facts.groupBy("userid", "cmid").agg(
        *[F.max(c).alias(c) for c in ("visitas", "num_envios", "ultima_fecha_envio",
                                      "nota_final", "has_feedback")])


def activity_visits(lms: Catalog, p: Period | None = None,
                    courses: Iterable[int] | None = None,
                    roles: Iterable[int] = config.VISIT_ROLES) -> DataFrame:
    """Per (student, activity): views, submissions and the last one,
    final grade and feedback flag; unset dates take the course's."""
    p = p or term_period()
    g = _grid(lms, roles, courses, config.REPORT_MODULES)
    course = lms.lms_course.select(F.col("id").alias("courseid"), "startdate", "enddate")
    out = g.join(course, "courseid").join(visit_metrics(lms, p), ["userid", "cmid"], "left")
    return out.select(
        "assignment_id", F.col("username").alias("codigo"), F.col("firstname").alias("nombre"),
        F.col("lastname").alias("apellidos"), F.col("roleid").alias("rol"),
        F.col("email").alias("correo"), F.col("courseid").alias("id_curso"),
        F.col("fullname").alias("curso"), "cmid", F.col("label").alias("activity_type"),
        F.col("name").alias("activity_name"),
        unset_date("opentime", F.col("startdate")).alias("fecha_apertura"),
        unset_date("closetime", F.col("enddate")).alias("fecha_cierre"),
        "ultima_fecha_envio",
        F.coalesce("visitas", F.lit(0)).cast("bigint").alias("visitas"),
        F.coalesce("num_envios", F.lit(0)).cast("bigint").alias("num_envios"),
        "nota_final",
        yes_no(F.col("has_feedback")).alias("retroalimentada"),
    )


def activity_grades(lms: Catalog, p: Period | None = None,
                    courses: Iterable[int] | None = None,
                    roles: Iterable[int] = config.GRADE_ROLES) -> DataFrame:
    """Per (member, activity): dates as stored, and grade, grade time,
    feedback and rubric flags shown only when the member took part in the
    period (forum posts only in discussions named '...Momento...')."""
    p = p or term_period()
    g = _grid(lms, roles, courses, config.REPORT_MODULES)
    subs = (submissions_with_activity(lms)
            .filter((F.col("module") != "forum")
                    | F.coalesce(F.col("discussionname").contains("Momento"), F.lit(False)))
            .withColumn("t", participation_time("grades"))
            .filter(p.contains("t"))
            .select("userid", "cmid").distinct()
            .withColumn("took_part", F.lit(True)))
    grades = gradebook_lookup(lms).select("userid", "cmid", "grade", "grade_time",
                                          "has_feedback")
    out = (g.join(subs, ["userid", "cmid"], "left").join(grades, ["userid", "cmid"], "left"))
    part = F.coalesce(F.col("took_part"), F.lit(False))
    rubric = F.col("rubric") & F.col("module").isin("forum", "assign")
    return out.select(
        "assignment_id", F.col("username").alias("codigo"), F.col("firstname").alias("nombre"),
        F.col("lastname").alias("apellidos"), F.col("courseid").alias("id_curso"),
        F.col("fullname").alias("curso"), "cmid", F.col("label").alias("tipo_actividad"),
        F.col("name").alias("nombre_actividad"), F.col("opentime").alias("fecha_apertura"),
        F.col("closetime").alias("fecha_cierre"),
        F.when(part, F.coalesce("grade", F.lit(0).cast("decimal(10,5)")))
        .otherwise(F.lit(0).cast("decimal(10,5)")).cast("decimal(10,5)").alias("nota"),
        F.when(part, F.col("grade_time")).otherwise(F.lit(0)).cast("bigint")
        .alias("fecha_calificacion"),
        yes_no(part & F.coalesce("has_feedback", F.lit(False))).alias("retroalimentada"),
        yes_no(part & rubric).alias("retroalimentacion_rubrica"),
    )


def activity_weeks(lms: Catalog, term_start: dt.date = config.TERM_WEEK1,
                   courses: Iterable[int] | None = None,
                   roles: Iterable[int] = config.WEEK_REPORT_ROLES,
                   legacy_calendar: bool = False) -> DataFrame:
    """Term report per (student, activity) including manual grade items:
    valid submissions in weeks 1-16 and the week of the last one, the
    grade rounded to 2 places and its week, feedback and rubric flags.
    ``legacy_calendar`` labels weeks with the legacy, gapped calendar."""
    weeks = config.TERM_WEEKS
    p = period(term_start, term_start + dt.timedelta(days=7 * weeks - 1))
    m = members(lms, roles, courses, exclude_users=())
    course = lms.lms_course.select(F.col("id").alias("courseid"), "startdate", "enddate")
    cat = activity_catalog(lms).select(
        "courseid", F.concat(F.lit("cm:"), F.col("cmid").cast("string")).alias("item_key"),
        "cmid", F.lit(None).cast("bigint").alias("itemid"), "module", "label", "name",
        "opentime", "closetime", "rubric")
    manual = (lms.grade_grade.filter(F.col("itemtype") == "manual")
              .groupBy("courseid", "itemid").agg(F.min("itemname").alias("name"))
              .select("courseid", F.concat(F.lit("manual:"), F.col("itemid").cast("string"))
                      .alias("item_key"), F.lit(None).cast("bigint").alias("cmid"), "itemid",
                      F.lit(None).cast("string").alias("module"),
                      F.lit(config.MANUAL_ITEM_LABEL).alias("label"), "name",
                      F.lit(0).cast("bigint").alias("opentime"),
                      F.lit(0).cast("bigint").alias("closetime"), F.lit(False).alias("rubric")))
    items = cat.unionByName(manual)
    if courses is not None:
        items = items.filter(F.col("courseid").isin(list(courses)))
    valid = (F.when(F.col("module") == "quiz",
                    (F.col("status") == "finished") & (F.col("timemodified") > 0))
             .when(F.col("module") == "assign",
                   F.col("status").isin("submitted", "draft") | F.col("status").isNull())
             .otherwise(F.lit(True)))
    subs = (submissions_with_activity(lms).filter(valid)
            .withColumn("t", participation_time("weeks")).filter(p.contains("t"))
            .groupBy("userid", "cmid")
            .agg(F.count(F.lit(1)).alias("envios"), F.max("t").alias("fecha_presentacion")))
    mod_grades = gradebook_lookup(lms).select("userid", "cmid", "grade", "grade_time",
                                              "has_feedback")
    man_grades = (lms.grade_grade.filter(F.col("itemtype") == "manual")
                  .groupBy("userid", "itemid")
                  .agg(F.min_by(F.struct("finalgrade", "timemodified", "feedback"), "id")
                       .alias("g"))
                  .select("userid", "itemid", F.col("g.finalgrade").alias("m_grade"),
                          F.col("g.timemodified").alias("m_time"),
                          F.coalesce(F.col("g.feedback") != "", F.lit(False)).alias("m_fb")))
    out = (m.join(items, "courseid").join(course, "courseid")
           .join(subs, ["userid", "cmid"], "left")
           .join(mod_grades, ["userid", "cmid"], "left")
           .join(man_grades, ["userid", "itemid"], "left"))
    is_manual = F.col("itemid").isNotNull()
    shown = F.when(is_manual, F.col("m_time").isNotNull()).otherwise(F.col("envios").isNotNull())
    grade = F.when(is_manual, F.col("m_grade")).otherwise(F.col("grade"))
    gtime = F.when(is_manual, F.col("m_time")).otherwise(F.col("grade_time"))
    fb = F.when(is_manual, F.col("m_fb")).otherwise(F.col("has_feedback"))
    n = F.coalesce("envios", F.lit(0)).cast("bigint")
    return out.select(
        "assignment_id", F.col("username").alias("codigo"), F.col("courseid").alias("id_curso"),
        "item_key", F.col("label").alias("tipo_actividad"), F.col("name").alias("nombre_actividad"),
        unset_date("opentime", F.col("startdate")).alias("fecha_entrega"),
        unset_date("closetime", F.col("enddate")).alias("fecha_limite"),
        "fecha_presentacion",
        academic_week("fecha_presentacion", term_start, weeks, config.NOT_SUBMITTED,
                      legacy=legacy_calendar).alias("semana_presentacion"),
        n.alias("visitas"), n.alias("envios"),
        F.when(shown, F.round(F.coalesce(grade, F.lit(0).cast("decimal(10,5)")), 2))
        .otherwise(F.lit(0)).cast("decimal(10,2)").alias("nota"),
        F.when(shown, gtime).cast("bigint").alias("fecha_calificacion"),
        F.when(shown, academic_week(gtime, term_start, weeks, config.NOT_GRADED,
                                    legacy=legacy_calendar))
        .otherwise(F.lit(config.NOT_GRADED)).alias("semana_calificacion"),
        yes_no(shown & F.coalesce(fb, F.lit(False))).alias("retroalimentada"),
        yes_no(F.col("rubric") & F.col("module").isin("forum", "assign", "workshop"),
               yes=config.YES_PLAIN).alias("retroalimentacion_rubrica"),
    )


def completion_report(lms: Catalog, course: int = config.INDUCTION_COURSE,
                      quizzes: Iterable[int] | None = None) -> DataFrame:
    """Completion of one course per student: enrolment, first and last view,
    completion date and the pass verdict on the mean of the listed quizzes
    (a missing grade counts 0; rounded half up, 4.00 passes)."""
    ra = (lms.role_assignment
          .filter((F.col("roleid") == config.ROLE_STUDENT)
                  & (F.col("contextlevel") == config.CONTEXT_COURSE)
                  & (F.col("instanceid") == course))
          .select(F.col("id").alias("assignment_id"), "userid", "timemodified"))
    users = lms.lms_user.select(F.col("id").alias("userid"), "username", "firstname", "lastname",
                                "email")
    if quizzes is None:
        q = (lms.course_module.filter((F.col("course") == course) & (F.col("module") == "quiz"))
             .select(F.col("instance").alias("iteminstance")).distinct())
        n_quizzes = q.count()  # the quizzes of one course: a handful of rows
    else:
        listed = sorted({int(x) for x in quizzes})
        q = lms.spark.createDataFrame([(x,) for x in listed], "iteminstance bigint")
        n_quizzes = len(listed)
    grades = (lms.grade_grade
              .filter((F.col("itemtype") == "mod") & (F.col("itemmodule") == "quiz"))
              .join(q, "iteminstance")
              .groupBy("userid", "iteminstance")
              .agg(F.min_by(F.struct("finalgrade", "timemodified"), "itemid").alias("g"))
              .groupBy("userid")
              .agg(F.sum(F.coalesce("g.finalgrade", F.lit(0).cast("decimal(10,5)")))
                   .alias("total"),
                   F.max(F.when(F.col("g.finalgrade").isNotNull() & (F.col("g.timemodified") > 0),
                                F.col("g.timemodified"))).alias("done_at")))
    views = (lms.event_log.filter((F.col("action") == "viewed") & (F.col("courseid") == course))
             .groupBy("userid").agg(F.min("timecreated").alias("first"),
                                    F.max("timecreated").alias("last")))
    out = ra.join(users, "userid").join(views, "userid", "left").join(grades, "userid", "left")
    never = F.lit(config.NEVER)

    def day(c):
        return F.coalesce(F.date_format(epoch_to_local_date(c), "yyyy-MM-dd"), never)

    total = F.coalesce("total", F.lit(0).cast("decimal(10,5)"))
    mean = (F.round(total / F.lit(n_quizzes), 2) if n_quizzes else F.lit(None)).cast("decimal(10,2)")
    return out.select(
        "assignment_id", F.col("username").alias("documento"),
        F.col("firstname").alias("nombres"), F.col("lastname").alias("apellidos"),
        F.col("email").alias("correo"),
        F.date_format(epoch_to_local_date("timemodified"), "yyyy-MM-dd").alias("fecha_matricula"),
        day("first").alias("fecha_primer_acceso"), day("last").alias("fecha_ultimo_acceso"),
        day("done_at").alias("fecha_culminacion"),
        mean.alias("promedio"),
        grade_verdict(mean).alias("veredicto"),
    )


def activity_visits_report(spark: SparkSession, root: str) -> DataFrame:
    """Activity visits over the whole term, all courses."""
    return activity_visits(Catalog(spark, root))


def activity_grades_report(spark: SparkSession, root: str) -> DataFrame:
    """Activity grades over the whole term, all courses."""
    return activity_grades(Catalog(spark, root))


def activity_weeks_report(spark: SparkSession, root: str) -> DataFrame:
    """Academic-week report of the term, all courses."""
    return activity_weeks(Catalog(spark, root))


def completion_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Completion of the induction course, all of its quizzes."""
    return completion_report(Catalog(spark, root))
