-- Grades per (member, activity), shown only with participation.
-- Days are America/Bogota dates (UTC-5); the default period is the term,
-- 2025-01-20 to 2025-06-08.
WITH ra AS (
  SELECT ra.id AS assignment_id, ra.userid, ra.instanceid AS courseid, ra.roleid,
         u.username, u.firstname, u.lastname, u.email, u.institution, u.department,
         c.fullname, c.startdate, c.enddate
  FROM role_assignment ra
  JOIN lms_user u ON u.id = ra.userid
  JOIN lms_course c ON c.id = ra.instanceid
  WHERE ra.contextlevel = 50 AND ra.roleid IN (3, 5, 9, 16, 17)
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
part AS (
  SELECT DISTINCT s.userid, cat.cmid
  FROM activity_submission s JOIN cat ON cat.module = s.module AND cat.instance = s.instance
  WHERE (s.module <> 'forum' OR COALESCE(contains(s.discussionname, 'Momento'), false))
    AND CASE WHEN s.module IN ('quiz', 'scorm') THEN s.timemodified ELSE s.timecreated END >= 1737349200 AND CASE WHEN s.module IN ('quiz', 'scorm') THEN s.timemodified ELSE s.timecreated END < 1749445200
)
SELECT ra.assignment_id, ra.username AS codigo, ra.firstname AS nombre, ra.lastname AS apellidos,
       ra.courseid AS id_curso, ra.fullname AS curso, cat.cmid, cat.label AS tipo_actividad,
       cat.name AS nombre_actividad, cat.opentime AS fecha_apertura, cat.closetime AS fecha_cierre,
       CAST(CASE WHEN p.userid IS NOT NULL THEN COALESCE(g.grade, 0) ELSE 0 END AS DECIMAL(10, 5))
         AS nota,
       CASE WHEN p.userid IS NOT NULL THEN g.grade_time ELSE 0 END AS fecha_calificacion,
       CASE WHEN p.userid IS NOT NULL AND g.has_feedback THEN 'SÍ' ELSE 'NO' END
         AS retroalimentada,
       CASE WHEN p.userid IS NOT NULL AND cat.rubric AND cat.module IN ('forum', 'assign')
            THEN 'SÍ' ELSE 'NO' END AS retroalimentacion_rubrica
FROM ra
JOIN cat ON cat.courseid = ra.courseid
LEFT JOIN part p ON p.userid = ra.userid AND p.cmid = cat.cmid
LEFT JOIN grade g ON g.userid = ra.userid AND g.cmid = cat.cmid
