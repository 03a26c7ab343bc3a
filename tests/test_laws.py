"""Laws the reports must keep on a real snapshot."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from aulaflow.functions.time import period
from aulaflow.operators.views import active_days
from aulaflow.plans.change_feed import run_summary, _whole_feed_outcomes
from aulaflow.operators.activities import families_of
from aulaflow.plans.matrices import activity_matrix, activity_slots, write_matrix
from aulaflow.runtime import fresh_dir
from aulaflow.sources.catalog import Catalog
from aulaflow.sources.registrar import roster_count, scan_registrar

WEEK = period("2025-05-06", "2025-05-12")
KEY = ["userid", "courseid", "rol_id"]


def test_active_days_laws(spark, root):
    a = active_days(Catalog(spark, root).event_log, WEEK)
    assert a.filter((F.col("active_days") > F.col("views"))
                    | (F.col("active_days") > WEEK.days)).count() == 0
    assert a.count() > 0


def test_run_summary_totals(spark, root):
    out = _whole_feed_outcomes(Catalog(spark, root))
    s = run_summary(out)
    total = s.filter(F.col("tipo").isNull() & F.col("estado").isNull()).first()["n"]
    by_state = s.filter(F.col("tipo").isNull() & F.col("estado").isNotNull()).agg(F.sum("n"))
    assert total == out.count() == by_state.first()[0]


def test_roster_filter_partitions_the_table(spark, root):
    lms = Catalog(spark, root)
    kept = scan_registrar(lms).count()
    assert kept == roster_count(lms).first()["eligible"]
    from aulaflow.sources.registrar import term_filter
    failing = lms.registrar_roster.filter(~F.coalesce(term_filter("2025-1", "PREGRADO"),
                                                      F.lit(False))).count()
    assert kept + failing == lms.registrar_roster.count()


def test_matrix_has_one_row_per_member_and_slot(spark, root):
    lms = Catalog(spark, root)
    m = activity_matrix(lms)
    dup = m.groupBy("assignment_id", "slot_type", "slot_number").count().filter("count > 1")
    assert dup.count() == 0
    per_member = m.groupBy("assignment_id", "id_curso").count()
    slots = activity_slots(lms).select("courseid", "cmid").distinct().groupBy("courseid").count()
    # Each member has as many rows as the family's template course has slots.
    want = families_of(lms, None).join(slots.withColumnRenamed("courseid", "template"), "template")
    wrong = per_member.join(want.select(F.col("courseid").alias("id_curso"),
                                        F.col("count").alias("slots")), "id_curso").filter(
        "count != slots")
    assert per_member.count() > 0 and wrong.count() == 0


def test_matrix_pivot_round_trip(spark, root):
    lms = Catalog(spark, root)
    long = activity_matrix(lms).withColumn("template", F.col("id_curso"))
    keys = ["assignment_id", "codigo", "id_curso"]
    metrics = ["fecha_apertura", "fecha_cierre", "visitas", "numero_envios", "nota_final",
               "retroalimentada"]
    path = os.path.join(fresh_dir(spark, "test_matrix"), "wide")
    names = write_matrix(long, keys, ["slot_type", "slot_number"], metrics, path,
                         family="template")
    wide = spark.read.parquet(path)
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    back = (wide.selectExpr(*keys, f"stack({len(names)}, {stack}) as (column_name, value)")
            .filter(F.col("value").isNotNull()))
    cells = long.select(*keys, F.explode(F.array(*[
        F.struct(F.concat_ws("_", "slot_type", F.col("slot_number").cast("string"), F.lit(m))
                 .alias("column_name"), F.col(m).cast("string").alias("value"))
        for m in metrics])).alias("c")).select(*keys, "c.column_name", "c.value").filter(
        F.col("value").isNotNull())
    assert back.exceptAll(cells).count() == 0 and cells.exceptAll(back).count() == 0


def test_matrix_export_writes_every_family(spark, root):
    from aulaflow.plans.matrices import export_activity_matrices
    out = fresh_dir(spark, "test_export_matrices")
    names = export_activity_matrices(spark, root, out)
    wide = spark.read.parquet(f"{out}/position_wide")
    fams = Catalog(spark, root).lms_course.select(
        F.regexp_extract("shortname", r"^(.*)-G[^-]*$", 1).alias("f")).distinct().count()
    assert wide.select("template").distinct().count() == fams
    assert set(names["position"]) <= set(wide.columns)
    assert all(re.fullmatch(r"[a-z]+_\d+_[a-z_]+", c) for c in names["name"])
    slots = spark.read.parquet(f"{out}/slots")
    assert slots.select("column_name").distinct().count() >= len(names["position"])


def test_staff_of_any_course_only_adds_responses(spark, root):
    from aulaflow.operators.activities import staff_response_flag
    lms = Catalog(spark, root)
    own = staff_response_flag(lms)
    anyc = staff_response_flag(lms, any_course_staff=True).withColumnRenamed("responded", "r2")
    j = own.join(anyc, ["userid", "cmid", "module"])
    assert j.count() == own.count()
    assert j.filter(F.col("responded") & ~F.col("r2")).count() == 0
