"""The feedback matrix against a brute-force statement of its rules."""

from __future__ import annotations

import os

from aulaflow.plans.matrices import feedback_matrix
from aulaflow.sources.catalog import Catalog
from compare import diff, duck_rows, spark_rows
from conftest import DATA_DIR, duck

# Every course-level assignment of a family, per template slot: submissions
# in the term (dated as participation is dated), and feedback by type.
BRUTE_FORCE = """
WITH fam AS (
  SELECT id AS courseid,
         MIN(id) OVER (PARTITION BY COALESCE(NULLIF(regexp_extract(shortname, '^(.*)-G[^-]*$', 1),
                                                    ''), shortname)) AS template
  FROM lms_course
),
cat AS (
  SELECT id AS cmid, course AS courseid, module, instance, name,
         row_number() OVER (PARTITION BY course, module ORDER BY name, id) AS n
  FROM course_module
  WHERE module IN ('forum', 'lesson', 'assign', 'quiz', 'glossary', 'scorm')
    AND NOT (module = 'forum' AND name = 'Avisos')
),
ra AS (
  SELECT ra.id AS assignment_id, ra.userid, ra.instanceid AS courseid, f.template
  FROM role_assignment ra
  JOIN lms_user u ON u.id = ra.userid
  JOIN fam f ON f.courseid = ra.instanceid
  WHERE ra.contextlevel = 50
),
slots AS (SELECT c.courseid AS template, c.module, c.n FROM cat c
          JOIN fam f ON f.courseid = c.courseid AND f.template = c.courseid),
subs AS (
  SELECT s.userid, c.cmid, COUNT(*) AS k
  FROM activity_submission s JOIN cat c ON c.module = s.module AND c.instance = s.instance
  WHERE CASE WHEN s.module IN ('quiz', 'scorm') THEN s.timemodified ELSE s.timecreated END
        BETWEEN 1737349200 AND 1749445199
  GROUP BY s.userid, c.cmid
),
staff AS (SELECT DISTINCT userid, instanceid AS courseid FROM role_assignment
          WHERE roleid IN (3, 4) AND contextlevel = 50),
parts AS (
  SELECT s.userid, c.cmid, c.courseid, c.module, s.discussion, s.element
  FROM activity_submission s JOIN cat c ON c.module = s.module AND c.instance = s.instance
),
responded AS (
  SELECT DISTINCT o.userid, o.cmid FROM parts o JOIN parts p
    ON p.module = o.module AND p.userid <> o.userid
   AND CASE o.module WHEN 'forum' THEN p.discussion = o.discussion
                     WHEN 'glossary' THEN p.cmid = o.cmid
                     WHEN 'scorm' THEN p.cmid = o.cmid AND p.element = 'cmi.comments'
                     ELSE false END
  JOIN staff st ON st.userid = p.userid AND st.courseid = p.courseid
),
commented AS (
  SELECT DISTINCT g.userid, c.cmid FROM grade_grade g
  JOIN cat c ON c.module = g.itemmodule AND c.instance = g.iteminstance
  WHERE g.itemtype = 'mod' AND g.feedback IS NOT NULL
)
SELECT ra.assignment_id, s.module AS slot_type, CAST(s.n AS INTEGER) AS slot_number,
       sb.k AS numero_envios,
       CASE WHEN sb.k > 0 AND (
              (s.module IN ('forum', 'glossary') AND rp.userid IS NOT NULL)
           OR (s.module = 'scorm' AND (rp.userid IS NOT NULL OR cm.userid IS NOT NULL))
           OR (s.module IN ('assign', 'lesson', 'quiz') AND cm.userid IS NOT NULL))
            THEN 'SÍ' ELSE 'NO' END AS retroalimentada
FROM ra
JOIN slots s ON s.template = ra.template
LEFT JOIN cat o ON o.courseid = ra.courseid AND o.module = s.module AND o.n = s.n
LEFT JOIN subs sb ON sb.userid = ra.userid AND sb.cmid = o.cmid
LEFT JOIN responded rp ON rp.userid = ra.userid AND rp.cmid = o.cmid
LEFT JOIN commented cm ON cm.userid = ra.userid AND cm.cmid = o.cmid
"""


def test_feedback_matrix_matches_brute_force(spark):
    root = os.path.join(DATA_DIR, "odd")
    df = feedback_matrix(Catalog(spark, root))
    cols = ["assignment_id", "slot_type", "slot_number", "numero_envios", "retroalimentada"]
    got = spark_rows(df, cols)
    want = duck_rows(duck(root), BRUTE_FORCE, cols)
    a, b = diff(got, want)
    assert not a and not b, (a, b)
