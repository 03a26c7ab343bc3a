-- Participation per user and activity in the period.
-- Days are America/Bogota dates (UTC-5); the default period is the term,
-- 2025-01-20 to 2025-06-08.
SELECT userid, cmid, COUNT(DISTINCT submission_id) AS submissions, MAX(time) AS latest
FROM (SELECT s.id AS submission_id, s.userid, cm.id AS cmid,
             CASE WHEN s.module IN ('quiz', 'scorm', 'workshop') THEN s.timemodified
                  ELSE s.timecreated END AS time
      FROM activity_submission s
      JOIN course_module cm ON cm.module = s.module AND cm.instance = s.instance)
WHERE time <> 0 AND time >= 1737349200 AND time < 1749445200
GROUP BY userid, cmid
