-- Completion of the induction course 101 over all of its quizzes.
WITH st AS (
  SELECT ra.id AS assignment_id, ra.userid, ra.timemodified
  FROM role_assignment ra
  WHERE ra.roleid = 5 AND ra.contextlevel = 50 AND ra.instanceid = 101
),
q AS (SELECT DISTINCT instance FROM course_module WHERE course = 101 AND module = 'quiz'),
g AS (
  SELECT userid, iteminstance, arg_min_null(finalgrade, itemid) AS grade,
         arg_min_null(timemodified, itemid) AS t
  FROM grade_grade
  WHERE itemtype = 'mod' AND itemmodule = 'quiz' AND iteminstance IN (SELECT instance FROM q)
  GROUP BY userid, iteminstance
),
gs AS (
  SELECT userid, SUM(COALESCE(grade, 0)) AS total,
         MAX(CASE WHEN grade IS NOT NULL AND t > 0 THEN t END) AS done_at
  FROM g GROUP BY userid
),
v AS (
  SELECT userid, MIN(timecreated) AS first, MAX(timecreated) AS last
  FROM event_log WHERE action = 'viewed' AND courseid = 101 GROUP BY userid
),
x AS (
  SELECT st.assignment_id, u.username, u.firstname, u.lastname, u.email, st.timemodified,
         v.first, v.last, gs.done_at,
         CAST(round(CAST(COALESCE(gs.total, 0) AS DECIMAL(18, 5)) / (SELECT COUNT(*) FROM q), 2) AS DECIMAL(10, 2))
           AS promedio
  FROM st JOIN lms_user u ON u.id = st.userid
  LEFT JOIN v ON v.userid = st.userid
  LEFT JOIN gs ON gs.userid = st.userid
)
SELECT assignment_id, username AS documento, firstname AS nombres, lastname AS apellidos,
       email AS correo, strftime((DATE '1970-01-01' + CAST(floor((timemodified - 18000) / 86400) AS INTEGER)), '%Y-%m-%d') AS fecha_matricula,
       COALESCE(strftime((DATE '1970-01-01' + CAST(floor((first - 18000) / 86400) AS INTEGER)), '%Y-%m-%d'), 'NUNCA') AS fecha_primer_acceso,
       COALESCE(strftime((DATE '1970-01-01' + CAST(floor((last - 18000) / 86400) AS INTEGER)), '%Y-%m-%d'), 'NUNCA') AS fecha_ultimo_acceso,
       COALESCE(strftime((DATE '1970-01-01' + CAST(floor((done_at - 18000) / 86400) AS INTEGER)), '%Y-%m-%d'), 'NUNCA') AS fecha_culminacion,
       promedio,
       CASE WHEN promedio >= 4.00 THEN 'APROBÓ' ELSE 'NO APROBADO' END AS veredicto
FROM x
