-- Course-page access dates per user and course.
-- Days are America/Bogota dates (UTC-5); the default period is the term,
-- 2025-01-20 to 2025-06-08.
SELECT userid, courseid,
       string_agg(strftime(d, '%Y-%m-%d'), ',' ORDER BY d) AS dates,
       COUNT(*) AS n_dates
FROM (SELECT DISTINCT userid, courseid, (DATE '1970-01-01' + CAST(floor((timecreated - 18000) / 86400) AS INTEGER)) AS d
      FROM event_log
      WHERE action = 'viewed' AND target = 'course' AND courseid <> 0
        AND timecreated >= 1737349200 AND timecreated < 1749445200)
GROUP BY userid, courseid
