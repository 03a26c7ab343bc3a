-- Roster pairs of the term against the platform's enrolments, both ways.
WITH g AS (
  SELECT regexp_replace(summary, '^\s+|\s+$', '', 'g') AS idgrupo, min(id) AS courseid
  FROM lms_course GROUP BY 1 HAVING count(*) = 1
),
l AS (
  SELECT DISTINCT regexp_replace(numerodocumento, '^\s+|\s+$', '', 'g') AS username,
         regexp_replace(idgrupo, '^\s+|\s+$', '', 'g') AS idgrupo
  FROM registrar_roster WHERE periodoacademico LIKE '2025-1%'
),
r AS (
  SELECT u.username, g.idgrupo, bool_or(a.roleid <> 9) AS active
  FROM role_assignment a JOIN lms_user u ON u.id = a.userid AND u.deleted = 0
  JOIN g ON g.courseid = a.instanceid
  WHERE a.contextlevel = 50 AND a.roleid IN (5, 9, 16, 17) GROUP BY 1, 2
)
SELECT username, idgrupo, g.courseid, 'sobra' AS estado
FROM r JOIN g USING (idgrupo)
WHERE active AND (username, idgrupo) NOT IN (SELECT (username, idgrupo) FROM l)
UNION ALL
SELECT l.username, l.idgrupo, g.courseid,
       CASE WHEN r.active THEN 'coincide' WHEN NOT r.active THEN 'retirado'
            WHEN l.username IN (SELECT username FROM lms_user WHERE deleted = 0) THEN 'falta'
            ELSE 'sin cuenta' END
FROM l JOIN g USING (idgrupo) LEFT JOIN r ON r.username = l.username AND r.idgrupo = l.idgrupo
