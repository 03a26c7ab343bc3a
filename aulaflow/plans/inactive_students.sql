-- Students (role 5, support account excluded) with no course or activity view in the
-- week before run date 2025-05-15 (2025-05-06 to 2025-05-12, America/Bogota), with
-- the last day they viewed the course before the week ended (NULL if never).
WITH m AS (
  SELECT DISTINCT ra.userid, ra.instanceid AS courseid
  FROM role_assignment ra
  JOIN lms_user u ON u.id = ra.userid
  JOIN lms_course c ON c.id = ra.instanceid
  WHERE ra.contextlevel = 50 AND ra.roleid = 5 AND ra.userid <> 2
),
last AS (
  SELECT userid, courseid,
         MAX(DATE '1970-01-01' + CAST(floor((timecreated - 18000) / 86400) AS INTEGER))
           AS ultimo_acceso
  FROM event_log
  WHERE action = 'viewed' AND target IN ('course', 'course_module') AND courseid <> 0
    AND timecreated < 1747112400
  GROUP BY userid, courseid
)
SELECT m.userid, u.username AS codigo, u.firstname AS nombre, u.lastname AS apellidos,
       u.email AS correo, m.courseid, c.fullname AS curso, l.ultimo_acceso
FROM m
JOIN lms_user u ON u.id = m.userid
JOIN lms_course c ON c.id = m.courseid
LEFT JOIN last l ON l.userid = m.userid AND l.courseid = m.courseid
WHERE l.ultimo_acceso IS NULL OR l.ultimo_acceso < DATE '2025-05-06'
