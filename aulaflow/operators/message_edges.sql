-- Sender -> recipient edges, once per course both belong to.
WITH box AS (
  SELECT r.messageid, r.userid, r.role, r.unread, m.time
  FROM mail_recipient r JOIN mail_message m ON m.id = r.messageid
  WHERE m.draft = 0
),
snd AS (SELECT DISTINCT messageid, userid AS sender, time FROM box WHERE role = 1),
rcv AS (SELECT messageid, userid AS recipient, CAST(MAX(unread) AS INTEGER) AS unread
        FROM box WHERE role IN (2, 3) GROUP BY messageid, userid),
mem AS (SELECT DISTINCT userid, instanceid AS courseid FROM role_assignment WHERE contextlevel = 50)
SELECT s.messageid, s.sender, r.recipient, ms.courseid, s.time, r.unread
FROM snd s
JOIN rcv r ON r.messageid = s.messageid AND r.recipient <> s.sender
JOIN mem ms ON ms.userid = s.sender
JOIN mem mr ON mr.userid = r.recipient AND mr.courseid = ms.courseid
