"""Follow-up lists for support and teachers.

Where the registrar's roster and the platform's enrolments differ, which
existing account an unknown document may belong to, and what is waiting to
be graded.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow import config
from aulaflow.functions.text import strip
from aulaflow.operators.activities import (activity_catalog, gradebook_lookup, participation_time,
                                           submissions_with_activity)
from aulaflow.operators.lookups import unique_course_by_summary
from aulaflow.operators.membership import course_teacher
from aulaflow.sources.catalog import Catalog

GRADED_BY_HAND = ("assign", "forum", "workshop")


def enrolment_drift(lms: Catalog, prefix: str = config.TERM_PREFIX) -> DataFrame:
    """Listed and enrolled (document, group) pairs of a term, each with how
    the two sides agree; only groups that name exactly one course."""
    groups = unique_course_by_summary(lms).select("idgrupo", "courseid")
    listed = (lms.registrar_roster.filter(F.col("periodoacademico").startswith(prefix))
              .select(strip("numerodocumento").alias("username"), strip("idgrupo").alias("idgrupo"))
              .distinct().join(groups.select("idgrupo"), "idgrupo", "left_semi")
              .withColumn("listed", F.lit(True)))
    accounts = lms.lms_user.filter("deleted = 0").select(F.col("id").alias("userid"), "username")
    held = (lms.role_assignment
            .filter((F.col("contextlevel") == config.CONTEXT_COURSE)
                    & F.col("roleid").isin(*config.WITHDRAWABLE_ROLES, config.ROLE_WITHDRAWN))
            .select("userid", F.col("instanceid").alias("courseid"), "roleid")
            .join(accounts, "userid").join(groups, "courseid")
            .groupBy("username", "idgrupo")
            .agg(F.max(F.col("roleid") != config.ROLE_WITHDRAWN).alias("active")))
    known = accounts.select("username").distinct().withColumn("known", F.lit(True))
    state = (F.when(F.col("listed") & F.col("active"), "coincide")
             .when(F.col("listed") & ~F.col("active"), "retirado")
             .when(F.col("listed") & F.col("known"), "falta")
             .when(F.col("listed"), "sin cuenta").otherwise("sobra"))
    return (listed.join(held, ["username", "idgrupo"], "full").filter("listed OR active")
            .join(known, "username", "left").join(groups, "idgrupo")
            .select("username", "idgrupo", "courseid", state.alias("estado")))


def _accented() -> tuple[str, str]:
    """Characters that decompose into one character and combining marks, and
    that character, by the Unicode rules."""
    pairs = []
    for code in range(0x80, 0x3000):
        base = [c for c in unicodedata.normalize("NFD", chr(code)) if not unicodedata.combining(c)]
        if len(base) == 1 and base[0] != chr(code):
            pairs.append((chr(code), base[0]))
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def comparable_name(first: str, last: str) -> Column:
    """'first last' without case, accents and extra white space; NULL if
    either part is, or if nothing is left."""
    plain = F.translate(F.concat(F.col(first), F.lit(" "), F.col(last)), *_accented())
    plain = F.lower(F.regexp_replace(plain, r"\p{Mn}+", ""))
    return F.nullif(F.trim(F.regexp_replace(plain, r"[\s\p{Z}]+", " ")), F.lit(""))


def unknown_user_candidates(lms: Catalog) -> DataFrame:
    """For documents without an account, the live accounts of the same name."""
    named = [t.select(strip("numerodocumento").alias("documento"),
                      comparable_name("nombres", "apellidos").alias("name"))
             for t in (lms.registrar_roster, lms.registrar_change)]
    unknown = (named[0].unionByName(named[1]).filter("name IS NOT NULL").distinct()
               .join(lms.lms_user.select(F.col("username").alias("documento")), "documento",
                     "left_anti"))
    accounts = lms.lms_user.filter("deleted = 0").select(
        F.col("id").alias("userid"), "username", "email",
        comparable_name("firstname", "lastname").alias("name"))
    found = unknown.join(accounts, "name").select("documento", "userid", "username",
                                                  "email").distinct()
    counts = found.groupBy("documento").agg(F.count(F.lit(1)).alias("candidatos"))
    return found.join(counts, "documento")


def grading_backlog(lms: Catalog) -> DataFrame:
    """Per activity graded by hand that has a delivery: students who
    delivered, who were graded since, and who wait, with the earliest wait."""
    students = (lms.role_assignment
                .filter((F.col("contextlevel") == config.CONTEXT_COURSE)
                        & F.col("roleid").isin(*config.WITHDRAWABLE_ROLES))
                .select("userid", F.col("instanceid").alias("courseid")))
    delivered = (submissions_with_activity(lms)
                 .filter(F.col("module").isin(*GRADED_BY_HAND)
                         & ((F.col("module") != "assign") | (F.col("status") == "submitted")))
                 .withColumn("time", participation_time("interactions")).filter("time != 0")
                 .groupBy("userid", "courseid", "cmid").agg(F.max("time").alias("latest"))
                 .join(students, ["userid", "courseid"], "left_semi"))
    graded = F.coalesce(F.col("grade").isNotNull() & (F.col("grade_time") >= F.col("latest")),
                        F.lit(False))
    per_activity = (delivered.join(gradebook_lookup(lms), ["userid", "cmid"], "left")
                    .withColumn("graded", graded).groupBy("cmid").agg(
        F.count(F.lit(1)).alias("entregaron"), F.count_if("graded").alias("calificados"),
        F.count_if(F.col("graded") & F.col("has_feedback")).alias("con_retro"),
        F.count_if(~F.col("graded")).alias("pendientes"),
        F.min(F.when(~F.col("graded"), F.col("latest"))).alias("espera_desde")))
    return (activity_catalog(lms, GRADED_BY_HAND).join(per_activity, "cmid")
            .join(course_teacher(lms), "courseid", "left")
            .select("cmid", "courseid", "module", "name",
                    F.coalesce("teacher", F.lit("0")).alias("docente"), "entregaron",
                    "calificados", "con_retro", "pendientes", "espera_desde"))


def enrolment_drift_run(spark: SparkSession, root: str) -> DataFrame:
    """Roster against enrolments in the default term."""
    return enrolment_drift(Catalog(spark, root))


def unknown_user_candidates_run(spark: SparkSession, root: str) -> DataFrame:
    """Candidates for every unknown document of the roster and the change feed."""
    return unknown_user_candidates(Catalog(spark, root))


def grading_backlog_run(spark: SparkSession, root: str) -> DataFrame:
    """Grading backlog of every course."""
    return grading_backlog(Catalog(spark, root))
