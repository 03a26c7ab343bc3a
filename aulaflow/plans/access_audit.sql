-- Access audit per (user, course, role).
-- Days are America/Bogota dates (UTC-5); the default period is the term,
-- 2025-01-20 to 2025-06-08.
WITH m AS (
  SELECT DISTINCT ra.userid, ra.instanceid AS courseid, ra.roleid
  FROM role_assignment ra
  JOIN lms_user u ON u.id = ra.userid
  JOIN lms_course c ON c.id = ra.instanceid
  WHERE ra.contextlevel = 50 AND ra.roleid IN (3, 4, 5, 9, 16, 17) AND ra.userid <> 2
),
v AS (
  SELECT DISTINCT userid, courseid, target, (DATE '1970-01-01' + CAST(floor((timecreated - 18000) / 86400) AS INTEGER)) AS d
  FROM event_log
  WHERE action = 'viewed' AND target IN ('course', 'course_module')
    AND timecreated >= 1737349200 AND timecreated < 1749445200
),
agg AS (
  SELECT userid, courseid,
         COUNT(DISTINCT CASE WHEN target = 'course' THEN d END) AS course_days,
         COUNT(DISTINCT d) AS any_days,
         string_agg(DISTINCT CASE WHEN target = 'course' THEN strftime(d, '%Y-%m-%d') END, ','
                    ORDER BY CASE WHEN target = 'course' THEN strftime(d, '%Y-%m-%d') END)
           AS access_dates
  FROM v GROUP BY userid, courseid
)
SELECT m.userid, u.username AS codigo, m.roleid AS rol_id, u.firstname AS nombre,
       u.lastname AS apellidos, u.email AS correo, m.courseid, c.fullname AS curso,
       COALESCE(a.course_days, 0) AS course_days, COALESCE(a.any_days, 0) AS any_days,
       CASE WHEN COALESCE(a.course_days, 0) > 0 THEN a.access_dates END AS access_dates,
       COALESCE(a.course_days, 0) <> COALESCE(a.any_days, 0) AS mismatch
FROM m
JOIN lms_user u ON u.id = m.userid
JOIN lms_course c ON c.id = m.courseid
LEFT JOIN agg a ON a.userid = m.userid AND a.courseid = m.courseid
