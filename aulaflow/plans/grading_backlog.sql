-- Students who delivered, were graded since their last delivery, or wait, per activity.
WITH d AS (
  SELECT s.userid, c.id AS cmid, c.course,
         max(CASE WHEN s.module = 'workshop' THEN s.timemodified ELSE s.timecreated END) AS latest
  FROM activity_submission s JOIN course_module c ON c.module = s.module AND c.instance = s.instance
  WHERE c.module IN ('assign', 'forum', 'workshop') AND NOT (c.module = 'forum' AND c.name = 'Avisos')
    AND (c.module <> 'assign' OR s.status = 'submitted')
    AND (CASE WHEN s.module = 'workshop' THEN s.timemodified ELSE s.timecreated END) <> 0
    AND EXISTS (SELECT 1 FROM role_assignment r WHERE r.contextlevel = 50 AND r.instanceid = c.course
                AND r.userid = s.userid AND r.roleid IN (5, 16, 17))
  GROUP BY ALL
),
g AS (
  SELECT g.userid, c.id AS cmid, g.finalgrade, g.timemodified, g.feedback
  FROM grade_grade g JOIN course_module c ON c.module = g.itemmodule AND c.instance = g.iteminstance
  WHERE g.itemtype = 'mod'
  QUALIFY row_number() OVER (PARTITION BY g.userid, c.id ORDER BY g.itemid) = 1
),
x AS (
  SELECT d.*, g.feedback, coalesce(g.finalgrade IS NOT NULL AND g.timemodified >= d.latest, false) AS ok
  FROM d LEFT JOIN g USING (userid, cmid)
),
t AS (
  SELECT r.instanceid AS course, arg_min(u.username, r.id) AS docente
  FROM role_assignment r JOIN lms_user u ON u.id = r.userid
  WHERE r.roleid = 3 AND r.contextlevel = 50 GROUP BY 1
)
SELECT c.id AS cmid, c.course AS courseid, c.module, c.name, coalesce(any_value(t.docente), '0') AS docente,
       count(*) AS entregaron, count(*) FILTER (ok) AS calificados,
       count(*) FILTER (ok AND x.feedback <> '') AS con_retro, count(*) FILTER (NOT ok) AS pendientes,
       min(x.latest) FILTER (NOT ok) AS espera_desde
FROM x JOIN course_module c ON c.id = x.cmid LEFT JOIN t ON t.course = c.course
GROUP BY c.id, c.course, c.module, c.name
