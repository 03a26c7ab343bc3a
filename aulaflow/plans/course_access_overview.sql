-- Per course: students (role 5, support account excluded), those with a view in the
-- term, and their active days and views. Days are America/Bogota dates (UTC-5).
WITH m AS (
  SELECT DISTINCT ra.userid, ra.instanceid AS courseid
  FROM role_assignment ra
  JOIN lms_user u ON u.id = ra.userid
  JOIN lms_course c ON c.id = ra.instanceid
  WHERE ra.contextlevel = 50 AND ra.roleid = 5 AND ra.userid <> 2
),
v AS (
  SELECT userid, courseid,
         COUNT(DISTINCT (DATE '1970-01-01' + CAST(floor((timecreated - 18000) / 86400) AS INTEGER)))
           AS days,
         COUNT(DISTINCT id) AS views
  FROM event_log
  WHERE action = 'viewed' AND target IN ('course', 'course_module') AND courseid <> 0
    AND timecreated >= 1737349200 AND timecreated < 1749445200
  GROUP BY userid, courseid
)
SELECT m.courseid, c.fullname AS curso, COUNT(*) AS members,
       COUNT(*) FILTER (WHERE v.days > 0) AS active_members,
       CAST(COALESCE(SUM(v.days), 0) AS BIGINT) AS active_days_total,
       CAST(COALESCE(SUM(v.views), 0) AS BIGINT) AS views
FROM m
JOIN lms_course c ON c.id = m.courseid
LEFT JOIN v ON v.userid = m.userid AND v.courseid = m.courseid
GROUP BY m.courseid, c.fullname
