-- Participation rows with their activity; time 0 left out.
SELECT s.id AS submission_id, s.userid, cm.course AS courseid, cm.id AS cmid, s.module,
       CASE WHEN s.module IN ('quiz', 'scorm', 'workshop') THEN s.timemodified
            ELSE s.timecreated END AS time
FROM activity_submission s
JOIN course_module cm ON cm.module = s.module AND cm.instance = s.instance
WHERE CASE WHEN s.module IN ('quiz', 'scorm', 'workshop') THEN s.timemodified
           ELSE s.timecreated END <> 0
