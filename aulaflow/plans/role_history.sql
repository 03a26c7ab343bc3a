-- Roles by the change feed as ranges, with every view compared with every range.
WITH courses AS (
    SELECT regexp_replace(summary, '^\s+|\s+$', '', 'g') AS g, min(id) AS courseid
    FROM lms_course GROUP BY ALL HAVING count(*) = 1
), users AS (
    SELECT username, min(id) AS userid FROM lms_user GROUP BY username
), accepted AS (
    SELECT userid, courseid, fechacreacion AS desde,
        arg_max(CASE valortipo WHEN 'ADICIÓN' THEN 5 ELSE 9 END, seq) AS roleid
    FROM registrar_change
    JOIN courses ON g = regexp_replace(idgrupo, '^\s+|\s+$', '', 'g')
    JOIN users ON username = regexp_replace(numerodocumento, '^\s+|\s+$', '', 'g')
    WHERE valortipo IN ('ADICIÓN', 'CANCELACIÓN')
    GROUP BY userid, courseid, fechacreacion
), began AS (
    SELECT * FROM accepted
    QUALIFY coalesce(lag(roleid) OVER (PARTITION BY userid, courseid ORDER BY desde) <> roleid, true)
    UNION ALL SELECT DISTINCT userid, courseid, NULL, NULL FROM accepted
), ranges AS (
    SELECT *, lead(desde) OVER (PARTITION BY userid, courseid ORDER BY desde NULLS FIRST) AS hasta FROM began
), views AS (
    SELECT DISTINCT userid, courseid, id, TIMESTAMP '1970-01-01' + to_seconds(timecreated - 18000) AS t
    FROM event_log WHERE action = 'viewed'
)
SELECT r.userid, r.courseid, desde, hasta, roleid, count(id) AS vistas, max(t) AS ultima_vista
FROM ranges r LEFT JOIN views v ON v.userid = r.userid AND v.courseid = r.courseid
    AND (desde IS NULL OR t >= desde) AND (hasta IS NULL OR t < hasta)
GROUP BY ALL
