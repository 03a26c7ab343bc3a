-- Views, users and participation per course and calendar period, by comparing every row with
-- every period.
WITH periods AS (
    SELECT 'SEMANA ' || i AS etiqueta,
        DATE '2025-02-03' + CAST(7 * (i - 1 + CASE WHEN i > 10 THEN 1 ELSE 0 END) AS INTEGER) AS desde
    FROM range(1, 17) t(i)
    UNION ALL SELECT 'RECESO', DATE '2025-04-14'
    UNION ALL SELECT 'SEMANA EXTRA', DATE '2025-06-02'
), calendar AS (
    SELECT etiqueta, desde, desde + 6 AS hasta FROM periods
    UNION ALL SELECT 'PERIODO', DATE '2025-02-03', DATE '2025-06-08'
), views AS (
    SELECT courseid, etiqueta, count(DISTINCT userid) AS usuarios, count(DISTINCT id) AS vistas
    FROM event_log JOIN calendar
        ON CAST(to_timestamp(timecreated) AT TIME ZONE 'America/Bogota' AS DATE) BETWEEN desde AND hasta
    WHERE action = 'viewed' AND target IN ('course', 'course_module')
    GROUP BY ALL
), interactions AS (
    SELECT m.course AS courseid,
        CASE WHEN s.module IN ('quiz', 'scorm', 'workshop') THEN s.timemodified ELSE s.timecreated END AS t
    FROM activity_submission s JOIN course_module m USING (module, instance)
), taken AS (
    SELECT courseid, etiqueta, count(*) AS participaciones
    FROM interactions JOIN calendar
        ON CAST(to_timestamp(t) AT TIME ZONE 'America/Bogota' AS DATE) BETWEEN desde AND hasta
    WHERE t <> 0
    GROUP BY ALL
)
SELECT c.id AS courseid, calendar.etiqueta, desde, hasta, coalesce(usuarios, 0) AS usuarios,
    coalesce(vistas, 0) AS vistas, coalesce(participaciones, 0) AS participaciones
FROM lms_course c CROSS JOIN calendar
LEFT JOIN views v ON v.courseid = c.id AND v.etiqueta = calendar.etiqueta
LEFT JOIN taken t ON t.courseid = c.id AND t.etiqueta = calendar.etiqueta
