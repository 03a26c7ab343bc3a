-- Slot manifest of every course taken as a template.
WITH num AS (
  SELECT id AS cmid, module, name,
         CAST(row_number() OVER (PARTITION BY course, module ORDER BY name, id) AS INTEGER)
           AS slot_number
  FROM course_module
  WHERE module IN ('forum', 'lesson', 'assign', 'quiz', 'glossary', 'scorm')
    AND NOT (module = 'forum' AND name = 'Avisos')
),
per_metric AS (
  SELECT *, unnest(['fecha_apertura', 'fecha_cierre', 'visitas', 'numero_envios', 'nota_final',
                    'retroalimentada']) AS metric
  FROM num
)
SELECT cmid, module, slot_number, name AS activity_name, metric,
       module || '_' || slot_number || '_' || metric AS column_name
FROM per_metric
