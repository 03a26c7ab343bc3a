-- Threads found from their roots down; for references without circles.
WITH RECURSIVE m AS (
    SELECT a.id, a.courseid, a.subject, a.time, b.id AS parent
    FROM mail_message a LEFT JOIN mail_message b ON b.id = a.reference AND b.draft = 0
    WHERE a.draft = 0
), t AS (
    SELECT id, id AS root, 0 AS depth, time FROM m WHERE parent IS NULL
    UNION ALL
    SELECT m.id, t.root, t.depth + 1, m.time FROM m JOIN t ON m.parent = t.id
), people AS (
    SELECT root, count(DISTINCT userid) AS participantes,
        min(time) FILTER (WHERE role = 1 AND userid NOT IN (
            SELECT s.userid FROM mail_recipient s WHERE s.messageid = t.root AND s.role = 1)) AS first
    FROM t JOIN mail_recipient r ON r.messageid = t.id
    GROUP BY root
)
SELECT t.root AS rootid, any_value(m.courseid) AS courseid, any_value(m.subject) AS asunto,
    count(*) AS mensajes, max(depth) AS profundidad, coalesce(any_value(participantes), 0) AS participantes,
    any_value(p.first) AS primera_respuesta, max(t.time) AS ultimo_mensaje
FROM t JOIN m ON m.id = t.root LEFT JOIN people p ON p.root = t.root
GROUP BY t.root
