-- Mailbox figures per (user, course, role) over all time.
WITH m AS (
  SELECT DISTINCT ra.userid, ra.instanceid AS courseid, ra.roleid
  FROM role_assignment ra
  JOIN lms_user u ON u.id = ra.userid JOIN lms_course c ON c.id = ra.instanceid
  WHERE ra.contextlevel = 50 AND ra.roleid IN (3, 5, 9, 16, 17)
),
box AS (
  SELECT r.messageid, r.userid, r.role, r.unread, mm.time, mm.subject
  FROM mail_recipient r JOIN mail_message mm ON mm.id = r.messageid
  WHERE mm.draft = 0
),
cnt AS (
  SELECT userid, COUNT(DISTINCT CASE WHEN role = 1 THEN messageid END) AS sent,
         COUNT(*) FILTER (WHERE unread = 1) AS unread, COUNT(*) FILTER (WHERE unread = 0) AS rd
  FROM box GROUP BY userid
),
snd AS (SELECT messageid, MIN(userid) AS sender FROM box WHERE role = 1 GROUP BY messageid),
lat AS (
  SELECT * FROM (
    SELECT DISTINCT userid, messageid, time, subject,
           dense_rank() OVER (PARTITION BY userid ORDER BY time DESC, messageid DESC) AS k
    FROM box) WHERE k = 1
),
ls AS (
  SELECT * FROM (
    SELECT DISTINCT userid, messageid, time,
           dense_rank() OVER (PARTITION BY userid ORDER BY time DESC, messageid DESC) AS k
    FROM box WHERE role = 1) WHERE k = 1
),
firstto AS (SELECT messageid, MIN(userid) AS to_user FROM box WHERE role = 2 GROUP BY messageid)
SELECT m.userid, u.username, u.firstname AS nombres, u.lastname AS apellidos, u.email AS correo,
       m.roleid AS rol, m.courseid AS id_curso, c.fullname AS nombre_curso,
       COALESCE(cnt.sent, 0) AS total_mensajes_enviados,
       COALESCE(cnt.unread, 0) AS mensajes_sin_leer, COALESCE(cnt.rd, 0) AS mensajes_leidos,
       strftime(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(lat.time - 18000), '%Y-%m-%d %H:%M:%S') AS fecha_ultimo_mensaje, lat.subject AS asunto_ultimo_mensaje,
       CASE WHEN snd.sender IS NOT NULL THEN (COALESCE(su.firstname, '') || ' ' || COALESCE(su.lastname, '')) END AS ultimo_remitente,
       CASE WHEN ft.to_user IS NOT NULL
            THEN CASE WHEN tu.id IS NOT NULL THEN (COALESCE(tu.firstname, '') || ' ' || COALESCE(tu.lastname, '')) || ' - ' ELSE '' END
                 || strftime(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ls.time - 18000), '%Y-%m-%d %H:%M:%S') END AS ultimo_destinatario_con_fecha
FROM m
JOIN lms_user u ON u.id = m.userid
JOIN lms_course c ON c.id = m.courseid
LEFT JOIN cnt ON cnt.userid = m.userid
LEFT JOIN lat ON lat.userid = m.userid
LEFT JOIN snd ON snd.messageid = lat.messageid
LEFT JOIN lms_user su ON su.id = snd.sender
LEFT JOIN ls ON ls.userid = m.userid
LEFT JOIN firstto ft ON ft.messageid = ls.messageid
LEFT JOIN lms_user tu ON tu.id = ft.to_user
