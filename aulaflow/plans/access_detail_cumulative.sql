-- Cumulative daily access grid per (user, course, role, day).
-- Days are America/Bogota dates (UTC-5); the period runs from the start of week 1
-- to the Monday before run date 2025-05-15: 2025-02-03 to 2025-05-12.
WITH m AS (
  SELECT DISTINCT ra.userid, ra.instanceid AS courseid, ra.roleid
  FROM role_assignment ra
  JOIN lms_user u ON u.id = ra.userid
  JOIN lms_course c ON c.id = ra.instanceid
  WHERE ra.contextlevel = 50 AND ra.roleid IN (3, 5, 9) AND ra.userid <> 2
),
vd AS (
  SELECT DISTINCT userid, courseid, (DATE '1970-01-01' + CAST(floor((timecreated - 18000) / 86400) AS INTEGER)) AS fecha
  FROM event_log
  WHERE action = 'viewed' AND target IN ('course', 'course_module')
    AND timecreated >= 1738558800 AND timecreated < 1747112400
),
tot AS (SELECT userid, courseid, COUNT(*) AS days FROM vd GROUP BY userid, courseid),
prof AS (
  SELECT userid,
         MAX(CASE WHEN fieldid = 1 THEN data END) AS programa,
         MAX(CASE WHEN fieldid = 2 THEN data END) AS facultad,
         MAX(CASE WHEN fieldid = 3 THEN data END) AS edad,
         MAX(CASE WHEN fieldid = 4 THEN data END) AS genero,
         MAX(CASE WHEN fieldid = 5 THEN data END) AS celular,
         MAX(CASE WHEN fieldid = 7 THEN data END) AS estrato
  FROM user_info_data GROUP BY userid
),
teacher AS (
  SELECT ra.instanceid AS courseid, arg_min_null(u.username, ra.id) AS nrodoc
  FROM role_assignment ra JOIN lms_user u ON u.id = ra.userid
  WHERE ra.roleid = 3 AND ra.contextlevel = 50
  GROUP BY ra.instanceid
)
SELECT m.userid, COALESCE(NULLIF(u.username, ''), '0') AS codigo, COALESCE(NULLIF(u.firstname, ''), '0') AS nombre,
       COALESCE(NULLIF(u.lastname, ''), '0') AS apellidos, COALESCE(NULLIF(u.email, ''), '0') AS correo, m.courseid,
       COALESCE(NULLIF(c.fullname, ''), '0') AS curso, m.roleid AS rol_id,
       COALESCE(NULLIF(p.programa, ''), '0') AS programa, COALESCE(NULLIF(p.facultad, ''), '0') AS facultad,
       COALESCE(NULLIF(p.edad, ''), '0') AS edad, COALESCE(NULLIF(p.genero, ''), '0') AS genero, COALESCE(NULLIF(p.celular, ''), '0') AS celular, COALESCE(NULLIF(p.estrato, ''), '0') AS estrato,
       m.fecha, CAST(CASE WHEN vd.userid IS NULL THEN 0 ELSE 1 END AS INTEGER) AS ingreso_dia,
       COALESCE(t.days, 0) AS total_ingresos, COALESCE(NULLIF(te.nrodoc, ''), '0') AS nrodoc
FROM (SELECT *, CAST(unnest(generate_series(DATE '2025-02-03', DATE '2025-05-12', INTERVAL 1 DAY)) AS DATE)
               AS fecha
      FROM m) m
JOIN lms_user u ON u.id = m.userid
JOIN lms_course c ON c.id = m.courseid
LEFT JOIN vd ON vd.userid = m.userid AND vd.courseid = m.courseid AND vd.fecha = m.fecha
LEFT JOIN tot t ON t.userid = m.userid AND t.courseid = m.courseid
LEFT JOIN prof p ON p.userid = m.userid
LEFT JOIN teacher te ON te.courseid = m.courseid
