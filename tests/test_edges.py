"""Boundary cases stated by the jobs, on small rows built here."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from aulaflow.plans.activity_reports import completion_report
from aulaflow.plans.change_feed import expire_ledger, skip_processed
from aulaflow.sources.catalog import Catalog
from aulaflow.sources.schemas import LEDGER_SCHEMA, SCHEMAS

T = dt.datetime


def _frame(spark, table, rows):
    """Rows of ``table`` given as dicts; missing columns are NULL."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows],
                                 schema)


def test_ledger_keys_compare_exactly(spark):
    # Made-up feed rows for the test: group 12 must not match group 112.
    feed = _frame(spark, "registrar_change", [
        {"seq": 1, "idgrupo": " 12", "numerodocumento": "900", "valortipo": "ADICIÓN",
         "fechacreacion": T(2025, 2, 1, 8)},
        {"seq": 2, "idgrupo": "112", "numerodocumento": "900", "valortipo": "ADICIÓN",
         "fechacreacion": T(2025, 2, 1, 8)},
        {"seq": 3, "idgrupo": "12", "numerodocumento": "900 ", "valortipo": "ADICIÓN",
         "fechacreacion": T(2025, 2, 1, 8)},
        {"seq": 4, "idgrupo": "13", "numerodocumento": "900", "valortipo": "ADICIÓN",
         "fechacreacion": T(2025, 2, 1, 8)},
    ])
    ledger = spark.createDataFrame(
        [("112", "900", "ADICIÓN", T(2025, 2, 1, 8), T(2025, 2, 1, 9))], LEDGER_SCHEMA)
    got = {r.seq: r.processed for r in skip_processed(feed, ledger).collect()}
    assert got == {1: False, 2: True, 3: True, 4: False}


def test_ledger_expiry_boundary(spark):
    now = T(2025, 2, 10, 12)
    rows = [("1", "a", "ADICIÓN", T(2025, 2, 1), now - dt.timedelta(days=7)),
            ("2", "a", "ADICIÓN", T(2025, 2, 1), now - dt.timedelta(days=7, seconds=1)),
            ("3", "a", "ADICIÓN", T(2025, 2, 1), now)]
    kept = expire_ledger(spark.createDataFrame(rows, LEDGER_SCHEMA), now)
    assert sorted(r.idgrupo for r in kept.collect()) == ["1", "3"]


def test_completion_rounds_half_up_at_the_pass_mark(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    z = dt.timezone(dt.timedelta(hours=-5))
    at = int(T(2025, 3, 3, 23, 30, tzinfo=z).timestamp())
    # Made-up course, students and grades for the test: two quizzes, means
    # 3.995 (passes), 3.994 (fails) and one missing grade counted as 0.
    lms = Catalog(spark, root)
    lms = lms.with_table("course_module", _frame(spark, "course_module", [
        {"id": 1, "course": 7, "module": "quiz", "instance": 70, "name": "Q1"},
        {"id": 2, "course": 7, "module": "quiz", "instance": 71, "name": "Q2"}]))
    lms = lms.with_table("role_assignment", _frame(spark, "role_assignment", [
        {"id": 10 + u, "roleid": 5, "contextlevel": 50, "instanceid": 7, "userid": u,
         "timemodified": at} for u in (1, 2, 3)]))
    lms = lms.with_table("lms_user", _frame(spark, "lms_user", [
        {"id": u, "username": f"00{u}", "firstname": "A", "lastname": "B"} for u in (1, 2, 3)]))
    grades = []
    for u, (a, b) in {1: ("3.99", "4.00"), 2: ("3.988", "4.00"), 3: ("5.00", None)}.items():
        for i, (inst, g) in enumerate(((70, a), (71, b))):
            grades.append({"id": 100 + 10 * u + i, "itemid": inst, "courseid": 7,
                           "itemtype": "mod", "itemmodule": "quiz", "iteminstance": inst,
                           "userid": u, "finalgrade": g, "timemodified": at})
    gg = _frame(spark, "grade_grade", [{**r, "finalgrade": None} for r in grades]).drop(
        "finalgrade").join(spark.createDataFrame(
            [(r["id"], r["finalgrade"]) for r in grades], "id bigint, g string"), "id") \
        .withColumn("finalgrade", F.col("g").cast("decimal(10,5)")).drop("g")
    lms = lms.with_table("grade_grade", gg)
    lms = lms.with_table("event_log", _frame(spark, "event_log", []))
    got = {r.documento: (str(r.promedio), r.veredicto, r.fecha_matricula, r.fecha_primer_acceso,
                         r.fecha_culminacion)
           for r in completion_report(lms, course=7).collect()}
    assert got == {"001": ("4.00", "APROBÓ", "2025-03-03", "NUNCA", "2025-03-03"),
                   "002": ("3.99", "NO APROBADO", "2025-03-03", "NUNCA", "2025-03-03"),
                   "003": ("2.50", "NO APROBADO", "2025-03-03", "NUNCA", "2025-03-03")}


def test_legacy_fold_keeps_the_legacy_outcomes(spark):
    from aulaflow.plans.change_feed import (apply_changes, apply_changes_legacy,
                                            apply_final_roles)
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    # Made-up course members and accepted changes for the test.  User 1 adds,
    # cancels and adds again; user 2, a student, is cancelled twice.
    lms = Catalog(spark, root).with_table("role_assignment", _frame(spark, "role_assignment", [
        {"id": 1, "roleid": 5, "contextid": 900, "contextlevel": 50, "instanceid": 9,
         "userid": 2, "timemodified": 0, "modifierid": 0, "component": "", "itemid": 0},
        {"id": 2, "roleid": 3, "contextid": 900, "contextlevel": 50, "instanceid": 9,
         "userid": 3, "timemodified": 0, "modifierid": 0, "component": "", "itemid": 0}]))
    ok = "Procesado OK"
    outcomes = spark.createDataFrame([
        (1, "ADICIÓN", 1, 9, T(2025, 2, 1, 8), ok),
        (2, "CANCELACIÓN", 1, 9, T(2025, 2, 2, 8), ok),
        (3, "ADICIÓN", 1, 9, T(2025, 2, 3, 8), ok),
        (4, "CANCELACIÓN", 2, 9, T(2025, 2, 1, 9), ok),
        (5, "CANCELACIÓN", 2, 9, T(2025, 2, 4, 9), ok)],
        "seq bigint, tipo string, userid bigint, courseid bigint, "
        "fecha_oracle timestamp_ntz, estado string")

    def roles(df):
        rows = df.filter("instanceid = 9 AND userid IN (1, 2)").collect()
        return sorted((r.userid, r.roleid) for r in rows)

    legacy = apply_changes_legacy(lms, outcomes, 0)
    assert roles(legacy) == [(1, 9), (2, 9), (2, 9)]
    fixed = apply_final_roles(lms, apply_changes(outcomes, lms), 0)
    assert roles(fixed) == [(1, 5), (2, 9)]
    ids = [r.id for r in legacy.collect()]
    assert len(ids) == len(set(ids))
