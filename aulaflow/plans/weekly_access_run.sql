-- Rows the weekly job writes for run date 2025-05-15 (week 2025-05-06 to 2025-05-12):
-- detail is members x 7 days, summary one row per member; 'general' takes every row.
WITH m AS (
  SELECT DISTINCT ra.userid, ra.instanceid AS courseid, ra.roleid
  FROM role_assignment ra
  JOIN lms_user u ON u.id = ra.userid JOIN lms_course c ON c.id = ra.instanceid
  WHERE ra.contextlevel = 50 AND ra.roleid IN (3, 5, 9) AND ra.userid <> 2
),
aud AS (
  SELECT * FROM (VALUES ('docentes', 3), ('estudiantes', 5), ('retirados', 9)) t(audience, roleid)
),
counts AS (
  SELECT a.audience, COUNT(m.userid) AS n
  FROM aud a LEFT JOIN m ON m.roleid = a.roleid GROUP BY a.audience
  UNION ALL
  SELECT 'general', COUNT(*) FROM m
)
SELECT 'detalle' AS report, audience, DATE '2025-05-06' AS period_start,
       DATE '2025-05-12' AS period_end, CAST(n * 7 AS BIGINT) AS rows_written
FROM counts
UNION ALL
SELECT 'resumen', audience, DATE '2025-05-06', DATE '2025-05-12', CAST(n AS BIGINT) FROM counts
