-- Position matrix of every course family (shortname before '-G'; template = lowest id).
-- Days are America/Bogota dates (UTC-5); the default period is the term,
-- 2025-01-20 to 2025-06-08.
WITH ra AS (
  SELECT ra.id AS assignment_id, ra.userid, ra.instanceid AS courseid, ra.roleid,
         u.username, u.firstname, u.lastname, u.email, u.institution, u.department,
         c.fullname, c.startdate, c.enddate
  FROM role_assignment ra
  JOIN lms_user u ON u.id = ra.userid
  JOIN lms_course c ON c.id = ra.instanceid
  WHERE ra.contextlevel = 50 AND ra.roleid IN (5, 9, 16)
),
cat AS (
  SELECT id AS cmid, course AS courseid, module, instance, name, opentime, closetime,
         COALESCE(gradingmethod = 'rubric', false) AS rubric,
         CASE module WHEN 'forum' THEN 'Foro' WHEN 'lesson' THEN 'Lección'
                     WHEN 'assign' THEN 'Tarea' WHEN 'quiz' THEN 'Quiz'
                     WHEN 'glossary' THEN 'Glosario' WHEN 'scorm' THEN 'SCORM'
                     WHEN 'workshop' THEN 'Taller' END AS label
  FROM course_module
  WHERE module IN ('forum', 'lesson', 'assign', 'quiz', 'glossary', 'scorm')
    AND NOT (module = 'forum' AND name = 'Avisos')
),
grade AS (
  SELECT userid, cmid, finalgrade AS grade, timemodified AS grade_time,
         COALESCE(feedback <> '', false) AS has_feedback
  FROM (SELECT g.*, cm.id AS cmid,
               row_number() OVER (PARTITION BY g.userid, cm.id ORDER BY g.itemid) AS r
        FROM grade_grade g
        JOIN course_module cm ON cm.module = g.itemmodule AND cm.instance = g.iteminstance
        WHERE g.itemtype = 'mod')
  WHERE r = 1
),
views AS (
  SELECT e.userid, cat.cmid, COUNT(DISTINCT e.id) AS visitas
  FROM event_log e JOIN cat ON e.component = 'mod_' || cat.module AND e.objectid = cat.instance
  WHERE e.action = 'viewed' AND e.timecreated >= 1737349200 AND e.timecreated < 1749445200
  GROUP BY e.userid, cat.cmid
),
subs AS (
  SELECT s.userid, cat.cmid, cat.module,
         CASE WHEN s.module IN ('quiz', 'scorm', 'assign') THEN s.timemodified
              ELSE s.timecreated END AS t
  FROM activity_submission s JOIN cat ON cat.module = s.module AND cat.instance = s.instance
  WHERE s.module <> 'quiz' OR s.status = 'finished'
),
st AS (
  SELECT userid, cmid,
         COUNT(*) FILTER (WHERE t >= 1737349200 AND t < 1749445200) AS num_envios,
         CASE WHEN MAX(module) = 'quiz' THEN MAX(t)
              ELSE MAX(CASE WHEN t >= 1737349200 AND t < 1749445200 THEN t END) END AS ultima
  FROM subs GROUP BY userid, cmid
),
fam AS (
  SELECT id AS courseid,
         MIN(id) OVER (PARTITION BY split_part(shortname, '-G', 1)) AS template
  FROM lms_course
),
num AS (
  SELECT *, row_number() OVER (PARTITION BY courseid, module ORDER BY name, cmid) AS slot_number
  FROM cat
),
slots AS (
  SELECT num.courseid AS template, num.module AS slot_type, num.slot_number,
         CASE WHEN opentime <> 0 THEN opentime END AS fecha_apertura,
         CASE WHEN closetime <> 0 THEN closetime END AS fecha_cierre
  FROM num JOIN fam ON fam.courseid = num.courseid AND fam.template = num.courseid
)
SELECT ra.assignment_id, ra.username AS codigo, ra.courseid AS id_curso, ra.roleid AS rol,
       ra.institution, ra.department, s.slot_type, CAST(s.slot_number AS INTEGER) AS slot_number,
       s.fecha_apertura, s.fecha_cierre,
       CASE WHEN o.cmid IS NOT NULL THEN COALESCE(v.visitas, 0) END AS visitas,
       CASE WHEN o.cmid IS NOT NULL THEN COALESCE(st.num_envios, 0) END AS numero_envios,
       g.grade AS nota_final,
       CASE WHEN o.cmid IS NOT NULL AND g.has_feedback THEN 'SÍ' ELSE 'NO' END AS retroalimentada
FROM ra
JOIN fam f ON f.courseid = ra.courseid
JOIN slots s ON s.template = f.template
LEFT JOIN num o ON o.courseid = ra.courseid AND o.module = s.slot_type
                AND o.slot_number = s.slot_number
LEFT JOIN views v ON v.userid = ra.userid AND v.cmid = o.cmid
LEFT JOIN st ON st.userid = ra.userid AND st.cmid = o.cmid
LEFT JOIN grade g ON g.userid = ra.userid AND g.cmid = o.cmid
