"""Activity matrices of a course family, in long form.

A family is one subject's course groups built from a template course.  The
matrix has one row per member and template slot; a slot is matched in each
member's own course by position within type (``activity_matrix``) or by
name (``activity_matrix_by_name``).  The long form is the primary output;
``write_matrix`` pivots it into one wide table per family for export, with
the slot manifest naming the columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulaflow import config
from aulaflow.functions.report import effective_visits
from aulaflow.functions.text import yes_no
from aulaflow.functions.time import Period, epoch_to_local_date, term_period, unset_date
from aulaflow.operators.activities import (activity_catalog, activity_slots, families_of,
                                           glossary_dates, number_within_module,
                                           staff_response_flag)
from aulaflow.operators.membership import members, pivot_attributes
from aulaflow.plans.activity_reports import visit_metrics
from aulaflow.sources.catalog import Catalog

METRICS = ("fecha_apertura", "fecha_cierre", "visitas", "numero_envios", "nota_final",
           "retroalimentada")


def _family_members(lms: Catalog, fam: DataFrame, roles: Iterable[int] | None) -> DataFrame:
    return members(lms, roles, exclude_users=()).join(fam, "courseid")


def activity_matrix(lms: Catalog, groups: list[list[int]] | None = None,
                    p: Period | None = None,
                    roles: Iterable[int] = config.MATRIX_ROLES) -> DataFrame:
    """Matrix by position: activities numbered within type (by name, then
    id) in every course, aligned to the template's numbering.  Every member
    has exactly one row per template slot."""
    p = p or term_period()
    fam = families_of(lms, groups)
    numbered = number_within_module(activity_catalog(lms, config.REPORT_MODULES))
    slots = (numbered.join(fam.filter(F.col("courseid") == F.col("template")).select("courseid"),
                           "courseid")
             .select(F.col("courseid").alias("template"), F.col("module").alias("slot_type"),
                     "slot_number",
                     F.when(F.col("opentime") != 0, F.col("opentime")).alias("fecha_apertura"),
                     F.when(F.col("closetime") != 0, F.col("closetime")).alias("fecha_cierre")))
    own = numbered.select("courseid", F.col("module").alias("slot_type"), "slot_number", "cmid")
    m = _family_members(lms, fam, roles)
    metrics = visit_metrics(lms, p)
    out = (m.join(slots, "template")
           .join(own, ["courseid", "slot_type", "slot_number"], "left")
           .join(metrics, ["userid", "cmid"], "left"))
    matched = F.col("cmid").isNotNull()
    return out.select(
        "assignment_id", F.col("username").alias("codigo"), F.col("courseid").alias("id_curso"),
        F.col("roleid").alias("rol"), "institution", "department", "slot_type",
        F.col("slot_number").cast("int").alias("slot_number"), "fecha_apertura", "fecha_cierre",
        F.when(matched, F.coalesce("visitas", F.lit(0))).cast("bigint").alias("visitas"),
        F.when(matched, F.coalesce("num_envios", F.lit(0))).cast("bigint")
        .alias("numero_envios"),
        "nota_final",
        yes_no(matched & F.coalesce("has_feedback", F.lit(False))).alias("retroalimentada"),
    )


def _by_name(catalog: DataFrame) -> DataFrame:
    """One activity per (course, module, name): the highest id."""
    w = Window.partitionBy("courseid", "module", "name").orderBy(F.col("cmid").desc())
    return catalog.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def activity_matrix_by_name(lms: Catalog, groups: list[list[int]] | None = None,
                            p: Period | None = None,
                            roles: Iterable[int] = config.VISIT_ROLES) -> DataFrame:
    """Matrix by name: one slot per distinct (module, name) of the template;
    members' activities of the same module and name fill it, others are
    dropped.  Dates are the template's, unset ones defaulted to its course."""
    p = p or term_period()
    fam = families_of(lms, groups)
    cat = _by_name(activity_catalog(lms, config.REPORT_MODULES))
    course = lms.lms_course.select(F.col("id").alias("courseid"), "startdate", "enddate")
    slots = (cat.join(fam.filter(F.col("courseid") == F.col("template")).select("courseid"),
                      "courseid")
             .join(course, "courseid")
             .select(F.col("courseid").alias("template"), F.col("module").alias("slot_type"),
                     F.col("name").alias("slot_name"),
                     unset_date("opentime", F.col("startdate")).alias("fecha_apertura"),
                     unset_date("closetime", F.col("enddate")).alias("fecha_cierre")))
    own = cat.select("courseid", F.col("module").alias("slot_type"),
                     F.col("name").alias("slot_name"), "cmid")
    m = _family_members(lms, fam, roles)
    out = (m.join(slots, "template")
           .join(own, ["courseid", "slot_type", "slot_name"], "left")
           .join(visit_metrics(lms, p), ["userid", "cmid"], "left"))
    matched = F.col("cmid").isNotNull()
    return out.select(
        "assignment_id", F.col("username").alias("codigo"), F.col("courseid").alias("id_curso"),
        "slot_type", "slot_name", "fecha_apertura", "fecha_cierre",
        F.when(matched, F.col("ultima_fecha_envio")).alias("ultima_fecha_envio"),
        F.when(matched, F.coalesce("visitas", F.lit(0))).cast("bigint").alias("visitas"),
        F.when(matched, F.coalesce("num_envios", F.lit(0))).cast("bigint")
        .alias("numero_envios"),
        "nota_final",
        yes_no(matched & F.coalesce("has_feedback", F.lit(False))).alias("retroalimentada"),
    )


def feedback_matrix(lms: Catalog, groups: list[list[int]] | None = None,
                    p: Period | None = None) -> DataFrame:
    """Feedback matrix per course group, in long form.

    Every course-level role assignment of a family (no role or account
    filter) with the user's demographics, and per template slot (by
    position): opening and closing dates (local dates; glossaries read
    them from their description), visits (views or submissions, whichever
    is larger), submissions, grade (0 when missing) and whether feedback
    was given.  Metrics are filled only when the member took part in the
    activity during the period.  Feedback follows the activity type:
    forums and glossaries count a staff response, SCORM packages a staff
    comment or a grade comment, assignments, lessons and quizzes a grade
    comment that is not NULL ('' counts).
    """
    p = p or term_period()
    fam = families_of(lms, groups)
    numbered = number_within_module(activity_catalog(lms, config.REPORT_MODULES))
    gloss = glossary_dates(lms)

    def local_date_text(c):
        return F.when(F.col(c) > 0, F.date_format(epoch_to_local_date(c), "yyyy-MM-dd"))

    slots = (numbered.join(fam.filter(F.col("courseid") == F.col("template")).select("courseid"),
                           "courseid")
             .join(gloss, "cmid", "left")
             .select(F.col("courseid").alias("template"), F.col("module").alias("slot_type"),
                     "slot_number", F.col("name").alias("slot_name"),
                     F.when(F.col("module") == "glossary", F.col("apertura"))
                     .otherwise(local_date_text("opentime")).alias("fecha_apertura"),
                     F.when(F.col("module") == "glossary", F.col("cierre"))
                     .otherwise(local_date_text("closetime")).alias("fecha_cierre")))
    own = numbered.select("courseid", F.col("module").alias("slot_type"), "slot_number", "cmid")
    m = _family_members(lms, fam, None)
    # SCORM grade comments are judged below with the other grade comments.
    staff = staff_response_flag(lms, grade_feedback=False).select("userid", "cmid", "responded")
    comment = (lms.grade_grade
               .filter((F.col("itemtype") == "mod") & F.col("feedback").isNotNull())
               .select(F.col("itemmodule").alias("module"), F.col("iteminstance").alias("instance"),
                       "userid").distinct()
               .join(lms.course_module.select(F.col("id").alias("cmid"), "module", "instance"),
                     ["module", "instance"])
               .select("userid", "cmid", F.lit(True).alias("commented")))
    prof = pivot_attributes(lms)
    # One row per (user, activity) from the three fact sources, reduced by a
    # single aggregation; profile fields joined per member, before the
    # member x slot expansion.
    facts = (visit_metrics(lms, p, kind="interactions")
             .unionByName(staff, allowMissingColumns=True)
             .unionByName(comment, allowMissingColumns=True)
             .groupBy("userid", "cmid")
             .agg(*[F.max(c).alias(c) for c in ("visitas", "num_envios", "nota_final",
                                                 "responded", "commented")]))
    out = (m.join(prof, "userid", "left")
           .join(slots, "template")
           .join(own, ["courseid", "slot_type", "slot_number"], "left")
           .join(facts, ["userid", "cmid"], "left"))
    took_part = F.coalesce(F.col("num_envios") > 0, F.lit(False))
    t = F.col("slot_type")
    staff_said = F.coalesce("responded", F.lit(False))
    commented = F.coalesce("commented", F.lit(False))
    flag = (F.when(t.isin("forum", "glossary"), staff_said)
            .when(t == "scorm", staff_said | commented)
            .otherwise(commented))
    return out.select(
        "assignment_id", "userid", F.col("username").alias("codigo"),
        F.col("firstname").alias("nombre"), F.col("lastname").alias("apellidos"),
        F.col("roleid").alias("rol"), F.col("email").alias("correo"),
        F.col("courseid").alias("id_curso"), F.col("fullname").alias("curso"), "template",
        F.col("programa").alias("idprograma"), "institution",
        F.col("facultad").alias("idfacultad"), "department", "jornada", "edad", "genero",
        "celular", "estrato",
        "slot_type", F.col("slot_number").cast("int").alias("slot_number"), "slot_name",
        "fecha_apertura", "fecha_cierre",
        F.when(took_part, effective_visits("visitas", "num_envios")).cast("bigint")
        .alias("visitas"),
        F.when(took_part, F.col("num_envios")).cast("bigint").alias("numero_envios"),
        F.when(took_part, F.coalesce("nota_final", F.lit(0).cast("decimal(10,5)")))
        .alias("nota_final"),
        yes_no(took_part & flag).alias("retroalimentada"),
    )


def write_matrix(long: DataFrame, keys: list[str], slot_cols: list[str], metrics: list[str],
                 path: str, family: str = "template",
                 lines: DataFrame | None = None) -> list[str]:
    """Pivot a long matrix to one wide table per family, written as parquet
    partitioned by ``family``, with columns ``<type>_<n>_<metric>``.

    Slots are numbered within their type, so there are no more columns than
    the largest course has slots, however many families there are; those that
    a family lacks are NULL in its table.  Every metric is written as text.
    ``lines`` (keys and family) are written even without cells.  Returns the
    column names in order.
    """
    slot_key = F.concat_ws("_", *[F.col(c).cast("string") for c in slot_cols])
    cells = long.select(*keys, family, slot_key.alias("_slot"),
                        F.explode(F.arrays_zip(
                            F.array(*[F.lit(x) for x in metrics]).alias("metric"),
                            F.array(*[F.col(x).cast("string") for x in metrics]).alias("value")))
                        .alias("_c"))
    cells = cells.select(*keys, family,
                         F.concat_ws("_", "_slot", F.col("_c.metric")).alias("column_name"),
                         F.col("_c.value").alias("value"))
    names = sorted(r[0] for r in cells.select("column_name").distinct().collect())
    wide = cells.groupBy(*keys, family).pivot("column_name", names).agg(F.first("value"))
    if lines is not None:
        wide = lines.select(*keys, family).join(wide, [*keys, family], "left")
    wide.write.mode("errorifexists").partitionBy(family).parquet(path)
    return names


def export_activity_matrices(spark: SparkSession, root: str, out_dir: str,
                             p: Period | None = None) -> dict[str, list[str]]:
    """Write the three matrices of every course family (by position, by
    name, feedback): the long form partitioned by template course, one wide
    table per family, and the slot manifest.  Returns the wide column names
    of each matrix."""
    lms = Catalog(spark, root)
    fam = families_of(lms, None)
    manifest = activity_slots(lms).join(
        fam.filter(F.col("courseid") == F.col("template")).select("courseid"), "courseid")
    manifest.write.mode("errorifexists").parquet(f"{out_dir}/slots")
    names = {}
    keys = ["assignment_id", "codigo", "id_curso"]
    by_pos = activity_matrix(lms, None, p).join(fam.withColumnRenamed("courseid", "id_curso"),
                                                "id_curso")
    by_pos.write.mode("errorifexists").partitionBy("template").parquet(f"{out_dir}/position")
    names["position"] = write_matrix(by_pos, keys, ["slot_type", "slot_number"], list(METRICS),
                                     f"{out_dir}/position_wide")
    by_name = activity_matrix_by_name(lms, None, p).join(
        fam.withColumnRenamed("courseid", "id_curso"), "id_curso")
    by_name.write.mode("errorifexists").partitionBy("template").parquet(f"{out_dir}/name")
    name_metrics = ["fecha_apertura", "fecha_cierre", "ultima_fecha_envio", "visitas",
                    "numero_envios", "nota_final", "retroalimentada"]
    named = by_name.select("template", "slot_type", "slot_name").distinct().withColumn(
        "slot_number", F.row_number().over(
            Window.partitionBy("template", "slot_type").orderBy("slot_name")))
    named.write.mode("errorifexists").parquet(f"{out_dir}/name_slots")
    names["name"] = write_matrix(by_name.join(named, ["template", "slot_type", "slot_name"]), keys,
                                 ["slot_type", "slot_number"], name_metrics, f"{out_dir}/name_wide")
    feedback = feedback_matrix(lms, None, p)
    feedback.write.mode("errorifexists").partitionBy("template").parquet(f"{out_dir}/feedback")
    names["feedback"] = write_matrix(feedback, keys, ["slot_type", "slot_number"], list(METRICS),
                                     f"{out_dir}/feedback_wide")
    return names


def activity_matrix_run(spark: SparkSession, root: str) -> DataFrame:
    """Position matrix of every course family over the whole term."""
    return activity_matrix(Catalog(spark, root))


def activity_matrix_by_name_run(spark: SparkSession, root: str) -> DataFrame:
    """Name matrix of every course family over the whole term."""
    return activity_matrix_by_name(Catalog(spark, root))


def feedback_matrix_run(spark: SparkSession, root: str) -> DataFrame:
    """Feedback matrix of every course family over the whole term."""
    return feedback_matrix(Catalog(spark, root))


def activity_slots_run(spark: SparkSession, root: str) -> DataFrame:
    """Slot manifest of every course taken as a template."""
    return activity_slots(Catalog(spark, root)).select(
        "cmid", "module", F.col("slot_number").cast("int").alias("slot_number"),
        "activity_name", "metric", "column_name")
