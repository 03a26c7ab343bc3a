-- Grade per user and activity; the lowest matching item id wins.
SELECT userid, cmid, itemid, finalgrade AS grade, timemodified AS grade_time,
       COALESCE(feedback <> '', false) AS has_feedback
FROM (SELECT g.*, cm.id AS cmid,
             row_number() OVER (PARTITION BY g.userid, cm.id ORDER BY g.itemid) AS r
      FROM grade_grade g
      JOIN course_module cm ON cm.module = g.itemmodule AND cm.instance = g.iteminstance
      WHERE g.itemtype = 'mod')
WHERE r = 1
