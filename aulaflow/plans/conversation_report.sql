-- Conversations with course mates per (user, course, role).
-- Days are America/Bogota dates (UTC-5); the default period is the term,
-- 2025-01-20 to 2025-06-08.
WITH m AS (
  SELECT DISTINCT ra.userid, ra.instanceid AS courseid, ra.roleid
  FROM role_assignment ra
  JOIN lms_user u ON u.id = ra.userid JOIN lms_course c ON c.id = ra.instanceid
  WHERE ra.contextlevel = 50 AND ra.roleid IN (3, 5, 9, 11, 16, 17)
),
box AS (
  SELECT r.messageid, r.userid, r.role, r.unread, mm.time
  FROM mail_recipient r JOIN mail_message mm ON mm.id = r.messageid
  WHERE mm.draft = 0 AND mm.time >= 1737349200 AND mm.time < 1749445200
),
snd AS (SELECT DISTINCT messageid, userid AS sender, time FROM box WHERE role = 1),
rcv AS (SELECT messageid, userid AS recipient, MAX(unread) AS unread
        FROM box WHERE role IN (2, 3) GROUP BY messageid, userid),
mem AS (SELECT DISTINCT userid, instanceid AS courseid FROM role_assignment WHERE contextlevel = 50),
e AS (
  SELECT s.messageid, s.sender, r.recipient, ms.courseid, s.time, r.unread
  FROM snd s
  JOIN rcv r ON r.messageid = s.messageid AND r.recipient <> s.sender
  JOIN mem ms ON ms.userid = s.sender
  JOIN mem mr ON mr.userid = r.recipient AND mr.courseid = ms.courseid
),
sent AS (
  SELECT sender AS userid, courseid, COUNT(DISTINCT messageid) AS enviados
  FROM e GROUP BY sender, courseid
),
lastsent AS (
  SELECT * FROM (
    SELECT sender AS userid, courseid, time, recipient,
           row_number() OVER (PARTITION BY sender, courseid
                              ORDER BY time DESC, messageid DESC, recipient ASC) AS k
    FROM e WHERE recipient <> 2) WHERE k = 1
),
got AS (
  SELECT recipient AS userid, courseid, messageid, MAX(unread) AS unread, MIN(time) AS time,
         MIN(sender) AS sender
  FROM e GROUP BY recipient, courseid, messageid
),
recv AS (
  SELECT userid, courseid, COUNT(*) AS recibidos, COUNT(*) FILTER (WHERE unread = 1) AS sin_leer,
         MAX(time) AS ultimo_recibido
  FROM got GROUP BY userid, courseid
),
lastread AS (
  SELECT * FROM (
    SELECT userid, courseid, time, sender,
           row_number() OVER (PARTITION BY userid, courseid ORDER BY time DESC, messageid DESC) AS k
    FROM got WHERE unread = 0) WHERE k = 1
)
SELECT m.userid, u.username AS codigo, u.firstname AS nombre, u.lastname AS apellido,
       m.roleid AS rol, u.email AS correo, m.courseid AS id_curso, c.fullname AS curso,
       CASE WHEN m.userid = 2 THEN 0 ELSE COALESCE(s.enviados, 0) END AS mensajes_enviados,
       CASE WHEN m.userid = 2 THEN 0 ELSE COALESCE(r.recibidos, 0) END AS mensajes_recibidos,
       CASE WHEN m.userid = 2 THEN 0 ELSE COALESCE(r.sin_leer, 0) END AS mensajes_sin_leer,
       CASE WHEN m.userid <> 2 THEN ls.time END AS ultimo_enviado,
       CASE WHEN m.userid <> 2 THEN r.ultimo_recibido END AS ultimo_recibido,
       CASE WHEN m.userid <> 2 THEN lr.time END AS ultimo_leido,
       CASE WHEN m.userid <> 2 AND tu.id IS NOT NULL THEN (COALESCE(tu.firstname, '') || ' ' || COALESCE(tu.lastname, '')) END AS ultimo_enviado_a,
       CASE WHEN m.userid <> 2 AND fu.id IS NOT NULL THEN (COALESCE(fu.firstname, '') || ' ' || COALESCE(fu.lastname, '')) END AS ultimo_leido_de
FROM m
JOIN lms_user u ON u.id = m.userid
JOIN lms_course c ON c.id = m.courseid
LEFT JOIN sent s ON s.userid = m.userid AND s.courseid = m.courseid
LEFT JOIN lastsent ls ON ls.userid = m.userid AND ls.courseid = m.courseid
LEFT JOIN recv r ON r.userid = m.userid AND r.courseid = m.courseid
LEFT JOIN lastread lr ON lr.userid = m.userid AND lr.courseid = m.courseid
LEFT JOIN lms_user tu ON tu.id = ls.recipient
LEFT JOIN lms_user fu ON fu.id = lr.sender
