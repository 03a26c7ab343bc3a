"""Declared schemas of the platform and registrar tables.

Reading with a declared schema keeps column types stable whatever the
files say, and lets the parquet reader prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "lms_user": _struct(
        ("id", L), ("username", S), ("idnumber", S), ("firstname", S), ("lastname", S),
        ("email", S), ("institution", S), ("department", S), ("firstaccess", L),
        ("lastaccess", L), ("deleted", L),
    ),
    "lms_course": _struct(
        ("id", L), ("category", L), ("fullname", S), ("shortname", S), ("idnumber", S),
        ("summary", S), ("startdate", L), ("enddate", L), ("visible", L),
    ),
    "role_assignment": _struct(
        ("id", L), ("roleid", L), ("contextid", L), ("contextlevel", L), ("instanceid", L),
        ("userid", L), ("timemodified", L), ("modifierid", L), ("component", S), ("itemid", L),
    ),
    "user_info_data": _struct(("id", L), ("userid", L), ("fieldid", L), ("data", S)),
    "course_module": _struct(
        ("id", L), ("course", L), ("module", S), ("instance", L), ("contextid", L),
        ("name", S), ("intro", S), ("opentime", L), ("closetime", L),
        ("gradingmethod", S), ("visible", L),
    ),
    "activity_submission": _struct(
        ("id", L), ("module", S), ("instance", L), ("userid", L), ("discussion", L),
        ("discussionname", S), ("status", S), ("element", S), ("timecreated", L),
        ("timemodified", L),
    ),
    "grade_grade": _struct(
        ("id", L), ("itemid", L), ("courseid", L), ("itemtype", S), ("itemmodule", S),
        ("iteminstance", L), ("itemname", S), ("userid", L),
        ("finalgrade", T.DecimalType(10, 5)), ("feedback", S), ("timemodified", L),
    ),
    "event_log": _struct(
        ("id", L), ("eventname", S), ("component", S), ("action", S), ("target", S),
        ("objectid", L), ("crud", S), ("contextid", L), ("contextlevel", L),
        ("contextinstanceid", L), ("userid", L), ("courseid", L), ("relateduserid", L),
        ("timecreated", L), ("origin", S), ("ip", S),
    ),
    "mail_message": _struct(
        ("id", L), ("courseid", L), ("subject", S), ("content", S), ("draft", L),
        ("time", L), ("reference", L),
    ),
    "mail_recipient": _struct(
        ("id", L), ("messageid", L), ("userid", L), ("role", L), ("unread", L), ("deleted", L),
    ),
    "registrar_roster": _struct(
        ("numerodocumento", S), ("nombres", S), ("apellidos", S), ("email", S),
        ("codigoasignatura", S), ("nombreasignatura", S), ("numerogrupo", S), ("idgrupo", S),
        ("idestrucfacultad", S), ("facultad", S), ("codigoprograma", S), ("programa", S),
        ("jornada", S), ("sexo", S), ("telefono", S), ("estratosocial", S),
        ("periodoacademico", S), ("semestredeubicacion", S),
        ("fechanacimiento", T.TimestampNTZType()),
    ),
    "registrar_change": _struct(
        ("seq", L), ("idgrupo", S), ("numerodocumento", S), ("valortipo", S), ("nombres", S),
        ("apellidos", S), ("nombreasignatura", S), ("periodoacademico", S),
        ("idperiodoacademico", S), ("codigoprograma", S), ("codigoasignatura", S),
        ("numerogrupo", S), ("fechacreacion", T.TimestampNTZType()),
    ),
    "ledger_line": _struct(("id", L), ("layout", S), ("line", S)),
    "audit_line": _struct(("id", L), ("line", S)),
}

# State tables written by the registrar jobs.
LEDGER_SCHEMA = _struct(
    ("idgrupo", S), ("username", S), ("tipo", S), ("event_time", T.TimestampNTZType()),
    ("processed_at", T.TimestampNTZType()),
)
DAILY_LEDGER_SCHEMA = _struct(
    ("processed_at", T.TimestampNTZType()), ("username", S), ("idgrupo", S), ("action", S),
)
