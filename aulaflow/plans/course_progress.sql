-- Every student against every activity that closed before 2025-05-15 in Bogota.
WITH due AS (
    SELECT id AS cmid, course, module, instance, closetime FROM course_module
    WHERE closetime > 0 AND closetime < 1747285200 AND NOT (module = 'forum' AND name = 'Avisos')
), delivered AS (
    SELECT userid, module, instance,
        min(CASE WHEN module IN ('quiz', 'scorm', 'workshop') THEN timemodified ELSE timecreated END) AS t
    FROM activity_submission
    WHERE (module <> 'assign' OR status IS NULL OR status IN ('submitted', 'draft'))
        AND CASE WHEN module IN ('quiz', 'scorm', 'workshop') THEN timemodified ELSE timecreated END
            NOT IN (0) AND CASE WHEN module IN ('quiz', 'scorm', 'workshop') THEN timemodified
            ELSE timecreated END < 1747285200
    GROUP BY ALL
), grades AS (
    SELECT userid, itemmodule AS module, iteminstance AS instance, arg_min_null(finalgrade, itemid) AS grade
    FROM grade_grade WHERE itemtype = 'mod' GROUP BY ALL
), seen AS (
    SELECT userid, courseid, max(timecreated) AS t FROM event_log
    WHERE action = 'viewed' AND timecreated < 1747285200 GROUP BY ALL
)
SELECT r.id AS assignment_id, u.username AS codigo, r.instanceid AS id_curso, count(cmid) AS vencidas,
    count(*) FILTER (WHERE d.t <= closetime) AS a_tiempo, count(*) FILTER (WHERE d.t > closetime) AS tarde,
    count(cmid) - count(d.t) FILTER (WHERE cmid IS NOT NULL) AS pendientes,
    CAST(floor(CAST(sum(grade) * 100 AS DECIMAL(38, 5)) / count(grade) + 0.5) / 100 AS DECIMAL(10, 2)) AS promedio,
    any_value(seen.t) AS ultimo_acceso
FROM role_assignment r JOIN lms_user u ON u.id = r.userid JOIN lms_course c ON c.id = r.instanceid
LEFT JOIN due ON due.course = c.id
LEFT JOIN delivered d ON d.userid = r.userid AND d.module = due.module AND d.instance = due.instance
LEFT JOIN grades g ON g.userid = r.userid AND g.module = due.module AND g.instance = due.instance
LEFT JOIN seen ON seen.userid = r.userid AND seen.courseid = c.id
WHERE r.contextlevel = 50 AND r.roleid IN (5, 16, 17)
GROUP BY r.id, u.username, r.instanceid
