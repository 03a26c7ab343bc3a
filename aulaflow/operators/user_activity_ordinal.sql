-- Ordinal of each activity a user took part in.
-- Days are America/Bogota dates (UTC-5); the default period is the term,
-- 2025-01-20 to 2025-06-08.
SELECT userid, cmid, course, module,
       CAST(row_number() OVER (PARTITION BY userid, course, module ORDER BY name, cmid) AS INTEGER)
         AS ordinal
FROM (SELECT DISTINCT s.userid, cm.id AS cmid, cm.course, cm.module, cm.name
      FROM activity_submission s
      JOIN course_module cm ON cm.module = s.module AND cm.instance = s.instance
      WHERE s.timecreated >= 1737349200 AND s.timecreated < 1749445200)
