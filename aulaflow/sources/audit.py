"""The change job's log lines, written and read back.

A line tells one outcome: what happened, `` - ``, then fields written as
``label: value`` and separated by commas.  The report keeps what was done,
reported or refused; lines that only inform or simulate are left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow import config
from aulaflow.functions.text import strip
from aulaflow.sources.catalog import Catalog

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Report column: labels under which lines give it, the preferred one first.
LABELS = {
    "username": ("Username", "Documento"),
    "nombre": ("Nombre",),
    "email": ("Email",),
    "idgrupo": ("IDGRUPO", "ID Grupo"),
    "asignatura": ("Asignatura", "Curso"),
    "fecha_oracle": ("Fecha Oracle",),
    "fecha_proceso": ("Fecha Proceso",),
}
# Outcomes as lines begin with them: type and state in the report.
OUTCOMES = {
    "Adición procesada": ("Adición", "Completado"),
    "Cancelación procesada": ("Cancelación", "Completado"),
    "Cambio de grupo reportado": ("Cambio de grupo", "Reportado"),
}
ERROR = "[ERROR]"


def audit_lines(outcomes: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Log lines (``line``) of a change-feed run, one per outcome."""
    e, tipo = F.col("estado"), F.col("tipo")

    def line(event: str | Column, **fields: str | Column) -> Column:
        """The event and its fields, each under its column's first label."""
        texts = [F.concat(F.lit(f"{LABELS[k][0]}: "),
                          F.coalesce(F.col(v) if isinstance(v, str) else v, F.lit("")))
                 for k, v in fields.items()]
        return F.concat(F.lit(event) if isinstance(event, str) else event, F.lit(" - "),
                        F.concat_ws(", ", *texts))

    who = {"username": "username", "nombre": "nombre", "email": "email", "idgrupo": "idgrupo",
           "asignatura": "curso", "fecha_oracle": F.date_format("fecha_oracle", TIME_FORMAT)}
    done = {**who, "fecha_proceso": F.lit(run_at.strftime("%Y-%m-%d %H:%M:%S"))}
    added, cancelled, moved = OUTCOMES
    return outcomes.select(
        F.when((e == config.STATUS_OK) & (tipo == config.CHANGE_ADD), line(added, **done))
        .when(e == config.STATUS_OK, line(cancelled, **done))
        .when(e == config.STATUS_REPORTED, line(moved, **done))
        .when(e == config.STATUS_SIMULATED, line(F.concat(F.lit("[SIMULACIÓN] "), tipo), **who))
        .when(e.startswith("Error") | (e == config.STATUS_UNKNOWN_TYPE),
              line(F.concat(F.lit(f"{ERROR} "), e), username="username", idgrupo="idgrupo"))
        .otherwise(line(F.concat(F.lit("[INFO] "), e), username="username", idgrupo="idgrupo"))
        .alias("line"))


def parse_audit_lines(lines: DataFrame) -> DataFrame:
    """Nine typed columns from log lines (``line``).

    A comma separates fields only where a known label follows, so values may
    hold commas.  Fields that a line lacks, or lost when it was cut short, are
    NULL, and so are times that cannot be read.  An error's state is the whole
    message after its mark.
    """
    labels = "|".join(label for names in LABELS.values() for label in names)
    fields = F.split("line", rf"(?:,| -) (?=(?:{labels}): )")

    def field(name: str) -> Column:
        found = [F.get(F.filter("fields", lambda f: f.startswith(f"{label}: ")), F.lit(0))
                 .substr(F.lit(len(label) + 3), F.length("line")) for label in LABELS[name]]
        return strip(F.coalesce(*found))

    def time(name: str) -> Column:
        return F.try_to_timestamp(field(name), F.lit(TIME_FORMAT)).cast("timestamp_ntz")

    event = strip(F.get("fields", F.lit(0)))
    error = F.col("line").startswith(ERROR)
    known = F.create_map(*[F.lit(x) for k, v in OUTCOMES.items() for x in (k, "\n".join(v))])
    kind = F.split(F.when(error, F.lit("Error\n")).otherwise(known[event]), "\n")
    return (lines.select("line", fields.alias("fields")).withColumn("kind", kind)
            .where("kind IS NOT NULL")
            .select(F.col("kind")[0].alias("tipo"),
                    *[field(c).alias(c) for c in ("username", "nombre", "email", "idgrupo",
                                                  "asignatura")],
                    *[time(c).alias(c) for c in ("fecha_oracle", "fecha_proceso")],
                    F.when(error, strip(F.col("line").substr(F.lit(len(ERROR) + 1),
                                                             F.length("line"))))
                    .otherwise(F.col("kind")[1]).alias("estado")))


def parse_audit_lines_run(spark: SparkSession, root: str) -> DataFrame:
    """The outcomes in the stored log lines of earlier change-job runs."""
    return parse_audit_lines(Catalog(spark, root).audit_line)
