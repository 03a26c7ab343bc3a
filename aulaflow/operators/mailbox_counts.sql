-- Mailbox totals per user over all time.
SELECT r.userid,
       COUNT(DISTINCT CASE WHEN r.role = 1 THEN r.messageid END) AS sent,
       COUNT(*) FILTER (WHERE r.unread = 1) AS unread,
       COUNT(*) FILTER (WHERE r.unread = 0) AS read,
       MAX(m.time) AS latest
FROM mail_recipient r JOIN mail_message m ON m.id = r.messageid
WHERE m.draft = 0
GROUP BY r.userid
