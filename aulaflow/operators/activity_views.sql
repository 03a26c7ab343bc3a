-- Views of each activity object per user and course.
-- Days are America/Bogota dates (UTC-5); the default period is the term,
-- 2025-01-20 to 2025-06-08.
SELECT userid, courseid, component, target, objectid, COUNT(DISTINCT id) AS views
FROM event_log
WHERE action = 'viewed' AND component LIKE 'mod\_%' ESCAPE '\' AND objectid IS NOT NULL
  AND timecreated >= 1737349200 AND timecreated < 1749445200
GROUP BY userid, courseid, component, target, objectid
