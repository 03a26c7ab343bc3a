-- Weekly (Tuesday-Monday, Bogota) active days and views; a row counts when its time
-- is at most 7 days behind the greatest time among rows of smaller id.
WITH r AS (
  SELECT *, MAX(timecreated) OVER (ORDER BY id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              AS prior_max
  FROM event_log
),
v AS (
  SELECT id, userid, courseid, (DATE '1970-01-01' + CAST(floor((timecreated - 18000) / 86400) AS INTEGER)) AS day
  FROM r
  WHERE (prior_max IS NULL OR timecreated >= prior_max - 604800)
    AND action = 'viewed' AND target IN ('course', 'course_module') AND courseid <> 0
)
SELECT userid, courseid,
       day - CAST((dayofweek(day) - 2 + 7) % 7 AS INTEGER) AS week_start,
       COUNT(DISTINCT day) AS active_days, COUNT(DISTINCT id) AS views
FROM v
GROUP BY userid, courseid, week_start
