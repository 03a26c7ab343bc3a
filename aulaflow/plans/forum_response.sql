-- Students' forum posts, each with the earliest later post of the course's staff.
WITH people AS (
    SELECT userid, instanceid AS courseid, bool_or(roleid IN (3, 4)) AS staff
    FROM role_assignment WHERE contextlevel = 50 AND roleid IN (3, 4, 5, 16, 17) GROUP BY ALL
), posts AS (
    SELECT s.id, courseid, s.instance, discussion, s.timecreated AS t, staff
    FROM activity_submission s
    JOIN course_module m ON m.module = 'forum' AND m.instance = s.instance AND m.name <> 'Avisos'
    JOIN people p ON p.userid = s.userid AND p.courseid = m.course
    WHERE s.module = 'forum'
), waits AS (
    SELECT a.id, a.courseid, min(b.t) - a.t AS wait
    FROM posts a LEFT JOIN posts b ON b.staff AND b.courseid = a.courseid AND b.instance = a.instance
        AND b.discussion = a.discussion AND b.t > a.t
    WHERE NOT a.staff GROUP BY a.id, a.courseid, a.t
)
SELECT courseid, count(*) AS publicaciones, count(wait) AS respondidas, count(*) - count(wait) AS sin_respuesta,
    CAST(median(wait) AS DOUBLE) AS mediana_espera, max(wait) AS mayor_espera
FROM waits GROUP BY courseid
