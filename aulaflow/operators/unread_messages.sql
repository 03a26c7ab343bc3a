-- Received mail the reader has not opened.
SELECT r.messageid, r.userid, MIN(m.time) AS time, MIN(m.subject) AS subject
FROM mail_recipient r JOIN mail_message m ON m.id = r.messageid
WHERE m.draft = 0 AND r.role IN (2, 3)
GROUP BY r.messageid, r.userid
HAVING MIN(r.unread) = 1
