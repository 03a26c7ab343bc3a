-- Counted additions with the first counted view in their week, over whole tables at once.
WITH feed AS (
    SELECT DISTINCT seq, valortipo, fechacreacion, regexp_replace(idgrupo, '^\s+|\s+$', '', 'g') AS g,
        regexp_replace(numerodocumento, '^\s+|\s+$', '', 'g') AS username
    FROM registrar_change
), changes AS (
    SELECT *, max(fechacreacion) OVER (ORDER BY seq) AS top,
        row_number() OVER (PARTITION BY g, username, valortipo, fechacreacion ORDER BY seq) AS n
    FROM feed
), courses AS (
    SELECT regexp_replace(summary, '^\s+|\s+$', '', 'g') AS g, min(id) AS courseid
    FROM lms_course GROUP BY ALL HAVING count(*) = 1
), users AS (
    SELECT username, min(id) AS userid FROM lms_user GROUP BY username
), added AS (
    SELECT seq, userid, courseid, fechacreacion AS agregado
    FROM changes JOIN courses USING (g) JOIN users USING (username)
    WHERE valortipo = 'ADICIÓN' AND n = 1 AND fechacreacion >= top - INTERVAL 7 DAY
), log AS (
    SELECT *, max(timecreated) OVER (ORDER BY id) AS top
    FROM (SELECT DISTINCT id, userid, courseid, timecreated, action, target FROM event_log)
), views AS (
    SELECT userid, courseid, TIMESTAMP '1970-01-01' + to_seconds(timecreated - 18000) AS t FROM log
    WHERE action = 'viewed' AND target IN ('course', 'course_module') AND timecreated >= top - 604800
)
SELECT seq, a.userid, a.courseid, agregado, min(t) AS primer_ingreso
FROM added a LEFT JOIN views v ON v.userid = a.userid AND v.courseid = a.courseid
    AND t BETWEEN agregado AND agregado + INTERVAL 7 DAY
GROUP BY ALL
