-- Seconds, events and sessions per user, course and local day, from gaps of at most 1800 s.
WITH e AS (
  SELECT DISTINCT id, userid, courseid, timecreated FROM event_log
),
g AS (
  SELECT *, lead(timecreated) OVER w - timecreated AS after,
         timecreated - lag(timecreated) OVER w AS before
  FROM e WINDOW w AS (PARTITION BY userid ORDER BY timecreated, id)
),
s AS (
  SELECT *, sum(CASE WHEN before <= 1800 THEN 0 ELSE 1 END)
              OVER (PARTITION BY userid ORDER BY timecreated, id) AS session
  FROM g
)
SELECT userid, courseid, CAST(to_timestamp(timecreated - 18000) AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(sum(CASE WHEN after <= 1800 THEN after ELSE 0 END) AS BIGINT) AS duration,
       count(*) AS events, count(DISTINCT session) AS sessions
FROM s WHERE courseid <> 0 GROUP BY ALL
