-- Views per user, course and Bogota day over the whole log.
SELECT userid, courseid, (DATE '1970-01-01' + CAST(floor((timecreated - 18000) / 86400) AS INTEGER)) AS day, COUNT(DISTINCT id) AS views
FROM event_log
WHERE action = 'viewed' AND target IN ('course', 'course_module') AND courseid <> 0
GROUP BY userid, courseid, day
