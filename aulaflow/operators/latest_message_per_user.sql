-- Each user's latest message by (time, id), with sender and own role.
WITH per AS (
  SELECT r.userid, r.messageid, MIN(r.role) AS own_role, MIN(m.time) AS time,
         MIN(m.subject) AS subject
  FROM mail_recipient r JOIN mail_message m ON m.id = r.messageid
  WHERE m.draft = 0
  GROUP BY r.userid, r.messageid
),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY userid ORDER BY time DESC, messageid DESC) AS k
  FROM per
),
snd AS (
  SELECT r.messageid, MIN(r.userid) AS sender
  FROM mail_recipient r JOIN mail_message m ON m.id = r.messageid
  WHERE m.draft = 0 AND r.role = 1 GROUP BY r.messageid
)
SELECT l.userid, l.messageid, l.time, l.subject, s.sender, l.own_role
FROM latest l LEFT JOIN snd s ON s.messageid = l.messageid
WHERE l.k = 1
