-- Messages sent, received and unread per user in the period.
-- Days are America/Bogota dates (UTC-5); the default period is the term,
-- 2025-01-20 to 2025-06-08.
WITH per AS (
  SELECT r.userid, r.messageid, MIN(m.time) AS time,
         bool_or(r.role = 1) AS is_sender,
         bool_or(r.role IN (2, 3)) AS is_rcpt,
         MIN(CASE WHEN r.role IN (2, 3) THEN r.unread END) AS u
  FROM mail_recipient r JOIN mail_message m ON m.id = r.messageid
  WHERE m.draft = 0 AND m.time >= 1737349200 AND m.time < 1749445200
  GROUP BY r.userid, r.messageid
),
f AS (SELECT *, is_rcpt AND NOT is_sender AS got FROM per)
SELECT userid,
       COUNT(*) FILTER (WHERE is_sender) AS sent,
       COUNT(*) FILTER (WHERE got) AS received,
       COUNT(*) FILTER (WHERE got AND u = 1) AS unread,
       MAX(CASE WHEN is_sender THEN time END) AS last_sent,
       MAX(CASE WHEN got THEN time END) AS last_received,
       MAX(CASE WHEN got AND u = 0 THEN time END) AS last_read
FROM f
GROUP BY userid
HAVING COUNT(*) FILTER (WHERE is_sender) > 0 OR COUNT(*) FILTER (WHERE got) > 0
