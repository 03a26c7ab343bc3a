"""Ledger files and log lines round-trip; the outbox follows its routing
rules exactly."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from aulaflow import config
from aulaflow.plans.change_feed import TERM_NOW, _whole_feed_outcomes, ledger_from_feed, notification_outbox
from aulaflow.runtime import fresh_dir
from aulaflow.sources.audit import audit_lines, parse_audit_lines
from aulaflow.sources.catalog import Catalog
from aulaflow.sources.ledger import read_ledger, write_ledger
from compare import diff, duck_rows, spark_rows
from conftest import DATA_DIR, duck


def test_ledger_round_trip(spark, root):
    ledger = ledger_from_feed(Catalog(spark, root))
    path = fresh_dir(spark, "test_ledger")
    write_ledger(ledger, path)
    back = read_ledger(spark, path)
    assert back.exceptAll(ledger).count() == 0 and ledger.exceptAll(back).count() == 0


def test_daily_ledger_layout_drops_short_lines(spark):
    path = fresh_dir(spark, "test_daily_ledger")
    # Made-up ledger lines for the test: two complete, one cut short, one blank.
    lines = ["2025-02-02 10:00:00|1000000001|20001|CANCELACION",
             "2025-02-02 11:30:00|1000000002|20002|NO_ENCONTRADO",
             "2025-02-02 12:00:00|1000000003", ""]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    rows = read_ledger(spark, path, "withdrawals").orderBy("username").collect()
    assert [(r.username, r.idgrupo, r.action) for r in rows] == [
        ("1000000001", "20001", "CANCELACION"), ("1000000002", "20002", "NO_ENCONTRADO")]
    assert str(rows[0].processed_at) == "2025-02-02 10:00:00"


def test_log_lines_round_trip(spark, root):
    out = _whole_feed_outcomes(Catalog(spark, root))
    parsed = parse_audit_lines(audit_lines(out, TERM_NOW))
    done = out.filter(F.col("estado").isin(config.STATUS_OK, config.STATUS_REPORTED))
    refused = out.filter(F.col("estado").startswith("Error")
                         | (F.col("estado") == config.STATUS_UNKNOWN_TYPE))
    assert parsed.filter("tipo = 'Error'").count() == refused.count() > 0
    cols = ["username", "idgrupo", "fecha_oracle"]
    got = parsed.filter("tipo != 'Error'").select(*cols, F.col("asignatura").alias("curso"))
    want = done.select(*cols, F.coalesce("curso", F.lit("")).alias("curso"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert parsed.filter("tipo != 'Error' AND fecha_proceso IS NULL").count() == 0


def test_log_lines_with_commas_and_cut_lines(spark):
    # Log lines made up for the test: a comma in the course, one line cut short, two left out.
    lines = ["Adición procesada - Username: 12, Nombre: Ana, Email: , Curso: Arte, nivel 3, "
             "Asignatura: Arte, nivel 3, IDGRUPO: 7, Fecha Oracle: 2025-02-25 06:55:10, "
             "Fecha Proceso: 2025-02-25 09:42:48",
             "Cambio de grupo reportado - Documento: 13, ID Grupo: 8, Fecha Oracle: 2025-02",
             "[ERROR] Usuario no encontrado - Username: 14, IDGRUPO: 9", "[INFO] x - Username: 1", ""]
    rows = parse_audit_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    a, b, c = rows.orderBy("username").collect()
    assert (a.tipo, a.email, a.asignatura, a.idgrupo) == ("Adición", "", "Arte, nivel 3", "7")
    assert str(a.fecha_proceso) == "2025-02-25 09:42:48"
    assert (b.username, b.idgrupo, b.nombre, b.fecha_oracle, b.estado) == ("13", "8", None, None, "Reportado")
    assert (c.tipo, c.idgrupo, c.estado) == ("Error", "9", "Usuario no encontrado - Username: 14, IDGRUPO: 9")


OUTBOX = """
WITH rows AS (
  SELECT seq, regexp_replace(idgrupo, '^\\s+|\\s+$', '', 'g') AS idgrupo,
         regexp_replace(numerodocumento, '^\\s+|\\s+$', '', 'g') AS username,
         valortipo AS tipo, fechacreacion,
         row_number() OVER (PARTITION BY regexp_replace(idgrupo, '^\\s+|\\s+$', '', 'g'),
                            regexp_replace(numerodocumento, '^\\s+|\\s+$', '', 'g'), valortipo,
                            fechacreacion ORDER BY fechacreacion, seq) > 1 AS rep
  FROM registrar_change
  WHERE fechacreacion BETWEEN TIMESTAMP '2025-01-20 00:00:00' AND TIMESTAMP '2025-06-08 23:59:59'
),
courses AS (
  SELECT regexp_replace(summary, '^\\s+|\\s+$', '', 'g') AS idgrupo, MIN(id) AS courseid
  FROM lms_course GROUP BY 1 HAVING COUNT(*) = 1
),
users AS (SELECT username, MIN(id) AS userid FROM lms_user GROUP BY username),
o AS (
  SELECT r.seq, r.tipo, u.userid, c.courseid,
         CASE WHEN r.tipo NOT IN ('ADICIÓN', 'CANCELACIÓN', 'CAMBIO DE GRUPO') THEN 'x'
              WHEN r.tipo = 'CAMBIO DE GRUPO' THEN CASE WHEN r.rep THEN 'x' ELSE 'rep' END
              WHEN c.courseid IS NULL THEN 'nocourse'
              WHEN u.userid IS NULL THEN 'nouser'
              WHEN r.rep THEN 'x'
              ELSE 'ok' END AS e
  FROM rows r LEFT JOIN courses c ON c.idgrupo = r.idgrupo LEFT JOIN users u ON u.username = r.username
)
SELECT o.seq, o.tipo, 'student' AS recipient_kind, o.userid AS recipient_userid
FROM o WHERE e = 'ok'
UNION ALL
SELECT o.seq, o.tipo, 'teacher', t.userid
FROM o JOIN (SELECT DISTINCT instanceid, userid FROM role_assignment
             WHERE roleid = 3 AND contextlevel = 50) t ON t.instanceid = o.courseid
WHERE e = 'ok' AND o.tipo = 'CANCELACIÓN'
UNION ALL
SELECT o.seq, o.tipo, 'support', NULL
FROM o WHERE (e = 'nouser' AND o.tipo = 'ADICIÓN') OR e = 'rep'
"""


def test_outbox_routing(spark):
    root = os.path.join(DATA_DIR, "odd")
    lms = Catalog(spark, root)
    box = notification_outbox(lms, _whole_feed_outcomes(lms))
    cols = ["seq", "tipo", "recipient_kind", "recipient_userid"]
    a, b = diff(spark_rows(box, cols), duck_rows(duck(root), OUTBOX, cols))
    assert not a and not b, (a, b)
    test = notification_outbox(lms, _whole_feed_outcomes(lms), test_mode=True)
    assert test.filter(F.col("email") != config.TEST_EMAIL).count() == 0
    assert test.filter(~F.col("subject").startswith("[PRUEBA]")).count() == 0


def test_excluded_period_id_needs_a_known_other_one(spark):
    from aulaflow.sources.registrar import term_filter
    rows = spark.createDataFrame([("2025-1 PREGRADO", "1"), ("2025-1 Pregrado", "2"), ("2025-1 PREGRADO", None)],
                                 "periodoacademico string, idperiodoacademico string")
    assert rows.filter(term_filter("2025-1", "pregrado")).count() == 3
    assert [r[1] for r in rows.filter(term_filter("2025-1", "pregrado", "1")).collect()] == ["2"]
