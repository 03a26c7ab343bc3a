-- Active days per user and course in each Tuesday-to-Monday week and since the term's start.
WITH days AS (
    SELECT DISTINCT userid, courseid,
        CAST(to_timestamp(timecreated) AT TIME ZONE 'America/Bogota' AS DATE) AS day
    FROM event_log
    WHERE action = 'viewed' AND target IN ('course', 'course_module') AND courseid <> 0
), mondays AS (
    SELECT CAST(m AS DATE) AS period_end
    FROM generate_series(TIMESTAMP '2025-02-10', TIMESTAMP '2025-06-09', INTERVAL 7 DAY) t(m)
)
SELECT userid, courseid, period_end,
    count(*) FILTER (WHERE day > period_end - 7) AS semana,
    count(*) AS acumulado,
    max(day) AS ultimo_dia
FROM days JOIN mondays ON day BETWEEN DATE '2025-02-03' AND period_end
GROUP BY ALL
