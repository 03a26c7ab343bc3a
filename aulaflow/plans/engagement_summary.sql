-- Engagement per role assignment.
-- Days are America/Bogota dates (UTC-5); the default period is the term,
-- 2025-01-20 to 2025-06-08.
WITH ra AS (
  SELECT ra.id AS assignment_id, ra.userid, ra.instanceid AS courseid, ra.roleid
  FROM role_assignment ra
  JOIN lms_user u ON u.id = ra.userid
  JOIN lms_course c ON c.id = ra.instanceid
  WHERE ra.contextlevel = 50 AND ra.roleid IN (3, 5, 9, 16)
),
cv AS (
  SELECT userid, contextinstanceid AS courseid,
         COUNT(DISTINCT (DATE '1970-01-01' + CAST(floor((timecreated - 18000) / 86400) AS INTEGER))) AS ingresos, COUNT(DISTINCT id) AS vistas
  FROM event_log
  WHERE action = 'viewed' AND target = 'course' AND contextlevel = 50
    AND timecreated >= 1737349200 AND timecreated < 1749445200
  GROUP BY userid, contextinstanceid
),
box AS (
  SELECT r.messageid, r.userid, r.role, r.unread, m.time
  FROM mail_recipient r JOIN mail_message m ON m.id = r.messageid
  WHERE m.draft = 0 AND m.time >= 1737349200 AND m.time < 1749445200
),
rd AS (SELECT userid, COUNT(*) AS n FROM box WHERE role IN (2, 3) AND unread = 0 GROUP BY userid),
su AS (
  SELECT s.userid,
         COUNT(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM box x WHERE x.messageid = s.messageid
                                           AND x.role IN (2, 3) AND x.unread = 1)
                             THEN s.messageid END) AS sin_leer,
         MAX(s.time) AS last_sent
  FROM box s WHERE s.role = 1 GROUP BY s.userid
)
SELECT ra.assignment_id, u.username AS codigo, u.firstname AS nombre, u.lastname AS apellidos,
       ra.roleid AS rol_id, u.email AS correo, ra.courseid AS id_curso, c.fullname AS curso,
       COALESCE(cv.ingresos, 0) AS ingresos, COALESCE(cv.vistas, 0) AS interacciones_en_aula,
       COALESCE(rd.n, 0) AS mensajes_recibidos_leidos,
       COALESCE(su.sin_leer, 0) AS mensajes_enviados_sin_leer,
       COALESCE(strftime(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(su.last_sent - 18000), '%Y-%m-%d %H:%M:%S'), 'No ha enviado Mensaje') AS ultimo_mensaje_enviado
FROM ra
JOIN lms_user u ON u.id = ra.userid
JOIN lms_course c ON c.id = ra.courseid
LEFT JOIN cv ON cv.userid = ra.userid AND cv.courseid = ra.courseid
LEFT JOIN rd ON rd.userid = ra.userid
LEFT JOIN su ON su.userid = ra.userid
