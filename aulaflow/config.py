"""Codes and labels of the learning platform and the registrar.

Everything a deployment may change is a module constant here and is passed
explicitly into the operators, which never read the clock.
"""

from __future__ import annotations

import datetime as _dt

# Time zone of the institution; every "day" in a report is a local day there.
TIME_ZONE = "America/Bogota"

# Role ids of the platform.
ROLE_TEACHER = 3
ROLE_NON_EDITING_TEACHER = 4
ROLE_STUDENT = 5
ROLE_WITHDRAWN = 9
ROLE_ADVISER = 11
ROLE_SPECIAL_A = 16
ROLE_SPECIAL_B = 17
STAFF_ROLES = (ROLE_TEACHER, ROLE_NON_EDITING_TEACHER)

# Context levels of the platform.
CONTEXT_SYSTEM = 10
CONTEXT_CATEGORY = 40
CONTEXT_COURSE = 50
CONTEXT_MODULE = 70

# Site support account that reports leave out.
SUPPORT_USER_ID = 2

# Announcements forum present in every course; not an activity.
ANNOUNCEMENTS_FORUM = "Avisos"

# Activity module types and their report labels, in report order.
MODULE_LABELS = {
    "forum": "Foro",
    "lesson": "Lección",
    "assign": "Tarea",
    "quiz": "Quiz",
    "glossary": "Glosario",
    "scorm": "SCORM",
    "workshop": "Taller",
}
MANUAL_ITEM_LABEL = "Calificación Manual"
# Types reported by the grade, visit and matrix reports (no workshops).
REPORT_MODULES = ("forum", "lesson", "assign", "quiz", "glossary", "scorm")
ALL_MODULES = tuple(MODULE_LABELS)

# Modules whose participation time is the last modification time.
MODIFIED_TIME_MODULES = ("quiz", "scorm", "workshop")

# Profile field ids of user_info_data and the column each becomes.
PROFILE_FIELDS = {
    1: "programa",
    2: "facultad",
    3: "edad",
    4: "genero",
    5: "celular",
    6: "jornada",
    7: "estrato",
}

# Report flag labels.
YES = "SÍ"
NO = "NO"
YES_PLAIN = "SI"

# Academic calendar labels.
WEEK_LABEL = "SEMANA {n}"
EXTRA_WEEK_LABEL = "SEMANA EXTRA"
TERM_WEEKS = 16
NOT_SUBMITTED = "NO PRESENTADO"
NOT_GRADED = "SIN CALIFICAR"
NEVER = "NUNCA"

# Completion verdicts and the passing grade on the 0-5 scale.
PASSED = "APROBÓ"
FAILED = "NO APROBADO"
PASS_GRADE = "4.00"

# Registrar change types.
CHANGE_ADD = "ADICIÓN"
CHANGE_CANCEL = "CANCELACIÓN"
CHANGE_GROUP = "CAMBIO DE GRUPO"
CHANGE_TYPES = (CHANGE_ADD, CHANGE_CANCEL, CHANGE_GROUP)

# Outcomes of the change-feed job.
STATUS_UNKNOWN_TYPE = "Tipo no reconocido"
STATUS_DONE_BEFORE = "Ya procesado"
STATUS_REPORTED = "Reportado"
STATUS_NO_COURSE = "Error: curso no encontrado"
STATUS_NO_USER = "Error: usuario no encontrado"
STATUS_OK = "Procesado OK"
STATUS_SIMULATED = "Simulado (modo prueba)"

# Outcomes of the roster enrolment job.
ROSTER_NO_USER = "Usuario no existe en Moodle"
ROSTER_NO_COURSE = "Curso no encontrado (IDGRUPO no coincide)"
ROSTER_ALREADY = "El usuario ya estaba matriculado"
ROSTER_ENROLLED = "Matriculado exitosamente"
ROSTER_VALIDATED = "Validación exitosa (se matricularía)"

# Outcome of the withdrawal job.
WITHDRAWN_OK = "Éxito"

# Mail texts.
NO_MAIL_SENT = "No ha enviado Mensaje"
NO_MAIL_SENT_CUMULATIVE = "No ha enviado mensajes"
SUPPORT_EMAIL = "soporte@example.edu"
TEST_EMAIL = "pruebas@example.edu"

# Ledger retention of the change-feed job.
LEDGER_RETENTION_DAYS = 7

# The term the platform's data covers; default reporting period of the jobs.

TERM_START = _dt.date(2025, 1, 20)
TERM_END = _dt.date(2025, 6, 8)
# First and last wall-clock moments of the term: the default window of the
# registrar jobs' whole-term runs.
TERM_CURSOR = _dt.datetime.combine(TERM_START, _dt.time())
TERM_NOW = _dt.datetime.combine(TERM_END, _dt.time(23, 59, 59))
# Monday on which academic week 1 starts.
TERM_WEEK1 = _dt.date(2025, 2, 3)
# Default run date of the weekly jobs.
RUN_DATE = _dt.date(2025, 5, 15)

# Roles of each report.
ACCESS_ROLES = (3, 5, 9)
AUDIT_ROLES = (3, 4, 5, 9, 16, 17)
ENGAGEMENT_ROLES = (3, 5, 9, 16)
GRADE_ROLES = (3, 5, 9, 16, 17)
WEEK_REPORT_ROLES = (5, 9, 16, 17)
VISIT_ROLES = (5, 9)
MATRIX_ROLES = (5, 9, 16)
MAILBOX_ROLES = (3, 5, 9, 16, 17)
CONVERSATION_ROLES = (3, 5, 9, 11, 16, 17)
WITHDRAWABLE_ROLES = (5, 16, 17)

# Roles the legacy access totals count (teachers read 0 there).
LEGACY_TOTAL_ROLES = (ROLE_STUDENT, ROLE_WITHDRAWN)

# Induction course of the completion report.
INDUCTION_COURSE = 101

# Registrar term and level of the enrolment jobs.
TERM_PREFIX = "2025-1"
TERM_LEVEL = "PREGRADO"
# Registrar period that the daily change job leaves out.
EXCLUDED_PERIOD_ID = "21896"
# Outcome of a change-job run without rows.
STATUS_NO_ROWS = "No se encontraron registros en este rango."

# Audiences of the weekly access report: name -> role ids (None = everyone).
ACCESS_AUDIENCES = {
    "docentes": (ROLE_TEACHER,),
    "estudiantes": (ROLE_STUDENT,),
    "retirados": (ROLE_WITHDRAWN,),
    "general": None,
}
