-- Activities of the seven types, without announcement forums.
SELECT id AS cmid, course AS courseid, module,
       CASE module WHEN 'forum' THEN 'Foro' WHEN 'lesson' THEN 'Lección'
                   WHEN 'assign' THEN 'Tarea' WHEN 'quiz' THEN 'Quiz'
                   WHEN 'glossary' THEN 'Glosario' WHEN 'scorm' THEN 'SCORM'
                   WHEN 'workshop' THEN 'Taller' END AS label,
       instance, name, opentime, closetime,
       COALESCE(gradingmethod = 'rubric', false) AS rubric
FROM course_module
WHERE module IN ('forum', 'lesson', 'assign', 'quiz', 'glossary', 'scorm', 'workshop')
  AND NOT (module = 'forum' AND name = 'Avisos')
