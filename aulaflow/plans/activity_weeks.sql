-- Term report per (student, activity or manual grade item); week 1 starts
-- 2025-02-03 (America/Bogota), the period is weeks 1-16.
WITH ra AS (
  SELECT ra.id AS assignment_id, ra.userid, ra.instanceid AS courseid, ra.roleid,
         u.username, u.firstname, u.lastname, u.email, u.institution, u.department,
         c.fullname, c.startdate, c.enddate
  FROM role_assignment ra
  JOIN lms_user u ON u.id = ra.userid
  JOIN lms_course c ON c.id = ra.instanceid
  WHERE ra.contextlevel = 50 AND ra.roleid IN (5, 9, 16, 17)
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
items AS (
  SELECT course AS courseid, 'cm:' || id AS item_key, id AS cmid, CAST(NULL AS BIGINT) AS itemid,
         module,
         CASE module WHEN 'forum' THEN 'Foro' WHEN 'lesson' THEN 'Lección'
                     WHEN 'assign' THEN 'Tarea' WHEN 'quiz' THEN 'Quiz'
                     WHEN 'glossary' THEN 'Glosario' WHEN 'scorm' THEN 'SCORM'
                     WHEN 'workshop' THEN 'Taller' END AS label,
         name, opentime, closetime, COALESCE(gradingmethod = 'rubric', false) AS rubric
  FROM course_module
  WHERE module IN ('forum', 'lesson', 'assign', 'quiz', 'glossary', 'scorm', 'workshop')
    AND NOT (module = 'forum' AND name = 'Avisos')
  UNION ALL
  SELECT courseid, 'manual:' || itemid, NULL, itemid, NULL, 'Calificación Manual',
         MIN(itemname), 0, 0, false
  FROM grade_grade WHERE itemtype = 'manual' GROUP BY courseid, itemid
),
subs AS (
  SELECT s.userid, cm.id AS cmid, COUNT(*) AS envios, MAX(t) AS ultima
  FROM (SELECT *, CASE WHEN module IN ('quiz', 'assign', 'scorm', 'workshop') THEN timemodified
                       ELSE timecreated END AS t
        FROM activity_submission) s
  JOIN course_module cm ON cm.module = s.module AND cm.instance = s.instance
  WHERE CASE WHEN s.module = 'quiz' THEN s.status = 'finished' AND s.timemodified > 0
             WHEN s.module = 'assign' THEN s.status IN ('submitted', 'draft') OR s.status IS NULL
             ELSE true END
    AND t >= 1738558800 AND t < 1748235600
  GROUP BY s.userid, cm.id
),
man AS (
  SELECT userid, itemid, arg_min_null(finalgrade, id) AS grade, arg_min_null(timemodified, id) AS grade_time,
         arg_min_null(COALESCE(feedback <> '', false), id) AS has_feedback
  FROM grade_grade WHERE itemtype = 'manual' GROUP BY userid, itemid
),
x AS (
  SELECT ra.*, i.item_key, i.cmid, i.itemid, i.module, i.label, i.name, i.opentime, i.closetime,
         i.rubric, s.envios, s.ultima,
         CASE WHEN i.itemid IS NOT NULL THEN mg.grade_time IS NOT NULL
              ELSE s.envios IS NOT NULL END AS shown,
         CASE WHEN i.itemid IS NOT NULL THEN mg.grade ELSE g.grade END AS gr,
         CASE WHEN i.itemid IS NOT NULL THEN mg.grade_time ELSE g.grade_time END AS gt,
         CASE WHEN i.itemid IS NOT NULL THEN mg.has_feedback ELSE g.has_feedback END AS fb
  FROM ra
  JOIN items i ON i.courseid = ra.courseid
  LEFT JOIN subs s ON s.userid = ra.userid AND s.cmid = i.cmid
  LEFT JOIN grade g ON g.userid = ra.userid AND g.cmid = i.cmid
  LEFT JOIN man mg ON mg.userid = ra.userid AND mg.itemid = i.itemid
)
SELECT assignment_id, username AS codigo, courseid AS id_curso, item_key, label AS tipo_actividad,
       name AS nombre_actividad,
       CASE WHEN opentime > 0 THEN opentime ELSE startdate END AS fecha_entrega,
       CASE WHEN closetime > 0 THEN closetime ELSE enddate END AS fecha_limite,
       ultima AS fecha_presentacion,
       CASE WHEN ultima IS NULL OR ultima <= 0 THEN 'NO PRESENTADO'
            WHEN CAST(floor(((DATE '1970-01-01' + CAST(floor((ultima - 18000) / 86400) AS INTEGER)) - DATE '2025-02-03') / 7) AS INTEGER) + 1 BETWEEN 1 AND 16
              THEN 'SEMANA ' || (CAST(floor(((DATE '1970-01-01' + CAST(floor((ultima - 18000) / 86400) AS INTEGER)) - DATE '2025-02-03') / 7) AS INTEGER) + 1)
            WHEN CAST(floor(((DATE '1970-01-01' + CAST(floor((ultima - 18000) / 86400) AS INTEGER)) - DATE '2025-02-03') / 7) AS INTEGER) + 1 = 17
              THEN 'SEMANA EXTRA'
            ELSE 'NO PRESENTADO' END AS semana_presentacion,
       COALESCE(envios, 0) AS visitas, COALESCE(envios, 0) AS envios,
       CAST(CASE WHEN shown THEN round(COALESCE(gr, 0), 2) ELSE 0 END AS DECIMAL(10, 2)) AS nota,
       CASE WHEN shown THEN gt END AS fecha_calificacion,
       CASE WHEN shown THEN CASE WHEN gt IS NULL OR gt <= 0 THEN 'SIN CALIFICAR'
            WHEN CAST(floor(((DATE '1970-01-01' + CAST(floor((gt - 18000) / 86400) AS INTEGER)) - DATE '2025-02-03') / 7) AS INTEGER) + 1 BETWEEN 1 AND 16
              THEN 'SEMANA ' || (CAST(floor(((DATE '1970-01-01' + CAST(floor((gt - 18000) / 86400) AS INTEGER)) - DATE '2025-02-03') / 7) AS INTEGER) + 1)
            WHEN CAST(floor(((DATE '1970-01-01' + CAST(floor((gt - 18000) / 86400) AS INTEGER)) - DATE '2025-02-03') / 7) AS INTEGER) + 1 = 17
              THEN 'SEMANA EXTRA'
            ELSE 'SIN CALIFICAR' END ELSE 'SIN CALIFICAR' END
         AS semana_calificacion,
       CASE WHEN shown AND COALESCE(fb, false) THEN 'SÍ' ELSE 'NO' END AS retroalimentada,
       CASE WHEN rubric AND module IN ('forum', 'assign', 'workshop') THEN 'SI' ELSE 'NO' END
         AS retroalimentacion_rubrica
FROM x
